"""Tests for the distribution, determinism and decoding of sampled SentencePiece encodings."""

import math
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from playlake.llm import inputs, queries
from playlake.llm.piece_sampling import PieceModel, decode_pieces, sample_pieces
from tests.compare import explain_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_docs,
    generate_prose,
    with_clashing_columns,
)

TOY_PIECES = {
    " ": 0.1,
    "a": 0.2,
    "b": 0.1,
    " a": 0.15,
    "ab": 0.25,
    "ba": 0.05,
    "aba": 0.15,
}


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return queries.load_piece_model()


def toy_model() -> PieceModel:
    vocab = [piece.encode() for piece in TOY_PIECES] + [
        bytes([code]) for code in range(256)
    ]
    log_probs = dict(enumerate(map(math.log, TOY_PIECES.values())))
    return PieceModel(vocab, log_probs, list(range(len(TOY_PIECES), len(vocab))))


def enumerate_segmentations(text: str) -> dict[tuple[int, ...], float]:
    if not text:
        return {(): 1.0}
    return {
        (piece_id, *suffix_ids): TOY_PIECES[piece] * suffix_prob
        for piece_id, piece in enumerate(TOY_PIECES)
        if text.startswith(piece)
        for suffix_ids, suffix_prob in enumerate_segmentations(
            text[len(piece) :]
        ).items()
    }


@pytest.mark.parametrize("alpha", [0.0, 0.5, 1.0, 50.0])
def test_sampled_segmentations_match_expected_distribution(spark, alpha):
    num_samples = 20_000
    encoded = sample_pieces(
        make_docs(spark, ["abab aba"] * num_samples), toy_model(), alpha
    )
    observed = Counter(map(tuple, collect_column(encoded, "piece_ids")))
    weights = {
        ids: prob**alpha for ids, prob in enumerate_segmentations(" abab aba").items()
    }
    assert observed.keys() <= weights.keys()
    for ids, weight in weights.items():
        expected = num_samples * weight / sum(weights.values())
        assert abs(observed[ids] - expected) <= 4.5 * math.sqrt(expected) + 1


def test_encode_decode_round_trip(spark, model):
    texts = [*EDGE_CASE_TEXTS, "<s> </s> <unk> <0x41>", generate_prose(1, 700_000)]
    texts += ["a" * 2_000_000, "ла" * 5_000, " " * 5_000]
    decoded = decode_pieces(
        sample_pieces(make_docs(spark, texts), model), model
    ).toArrow()
    decoded = decoded.sort_by("doc_id").to_pydict()
    assert decoded["decoded"] == [text or "" for text in texts]
    reference = SentencePieceProcessor(
        str(inputs.resolve_tokenizer_path(queries.PIECE_MODEL_FILE))
    )
    assert [reference.decode(ids) for ids in decoded["piece_ids"]] == decoded["decoded"]
    assert decoded["piece_ids"][:2] == [[], []]


def test_sampling_is_deterministic_per_key_and_seed(spark, model):
    docs = make_docs(spark, [generate_prose(doc_id % 2, 200) for doc_id in range(12)])
    baseline = collect_column(sample_pieces(docs.coalesce(1), model), "piece_ids")
    assert (
        collect_column(sample_pieces(docs.repartition(5), model), "piece_ids")
        == baseline
    )
    assert len(set(map(tuple, baseline))) == 12
    reseeded = collect_column(sample_pieces(docs, model, seed=1), "piece_ids")
    assert all(a != b for a, b in zip(baseline, reseeded))


def test_duplicates_and_null_keys_are_preserved_and_encoded_consistently(spark, model):
    docs = with_clashing_columns(
        make_docs(
            spark, [(7, generate_prose(0, 50)), (None, generate_prose(0, 50))] * 2
        )
    )
    decoded = decode_pieces(sample_pieces(docs, model), model)
    assert decoded.columns == docs.columns
    a, b, c, d = collect_column(decoded, "piece_ids")
    assert a == b != c == d


def test_invalid_and_special_ids_decode_to_empty_string_or_replacement_character(
    spark, model
):
    lead_byte_id = int(model.byte_ids[0xC3])
    rows = [(0, None), (1, [1, None, -5, 10**6, 2]), (2, [lead_byte_id])]
    ids_df = spark.createDataFrame(rows, "doc_id long, piece_ids array<int>")
    assert collect_column(decode_pieces(ids_df, model), "decoded") == ["", "", "\ufffd"]


def test_empty_input_returns_no_rows(spark, model):
    assert (
        decode_pieces(sample_pieces(make_docs(spark, []), model), model).collect() == []
    )


def test_query_is_lossless_and_does_not_shuffle(spark, sample_data):
    result = queries.sampled_pieces(spark, sample_data)
    assert "Exchange" not in explain_plan(result)
    assert collect_sorted_rows(result.select("lossless").distinct()) == [(True,)]
