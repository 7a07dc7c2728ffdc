"""Test token counts against encoding each full text with the reference tokenizer."""

import random

import pytest
from tokenizers import Tokenizer

from playlake.llm import inputs, queries
from playlake.llm.token_counts import count_tokens
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_docs,
    generate_prose,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return inputs.resolve_tokenizer_path(queries.BYTE_TOKENIZER_FILE)


def encoded_counts(tokenizer_path, texts) -> list[tuple[int, int, int]]:
    texts = [text or "" for text in texts]
    encodings = Tokenizer.from_file(str(tokenizer_path)).encode_batch(
        texts, add_special_tokens=False
    )
    return [
        (doc_id, len(texts[doc_id].encode()), len(encoding))
        for doc_id, encoding in enumerate(encodings)
    ]


@pytest.mark.parametrize("max_common", [0, 20, 500_000])
def test_counts_match_tokenizer_regardless_of_max_common(
    cluster_like, vocabulary, max_common
):
    fragments = [
        "it",
        "'s",
        "'ll",
        "'S",
        "'",
        " ",
        "  ",
        "\n",
        "\t",
        "\u00a0",
        "\u0085",
        "\x1c",
    ]
    fragments += ["\u180e", "42", "½", "!?", "é", "漢", "😀"]
    fragments += ["<|endoftext|>", "<|endof", "_", "\U0001e4d0"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 100_000),
        "ab" * 20_000,
        *["-" * 100] * 200,
    ]
    counts_df = count_tokens(make_docs(cluster_like, texts), vocabulary, max_common)
    assert collect_sorted_rows(counts_df) == encoded_counts(vocabulary, texts)


def test_character_classification_matches_tokenizer(spark, vocabulary):
    chars = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [f"a{char}'s 1{char}!  {char}" for char in chars]
    counts_df = count_tokens(make_docs(spark, texts), vocabulary)
    assert collect_sorted_rows(counts_df) == encoded_counts(vocabulary, texts)


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark, vocabulary):
    docs = with_clashing_columns(
        make_docs(spark, [(1, "a b"), (1, "a b"), (1, "a"), (None, "b")])
    )
    expected = [(None, 1, 1), (1, 1, 1), (1, 3, 2), (1, 3, 2)]
    assert collect_sorted_rows(count_tokens(docs, vocabulary, max_common=1)) == expected
    assert count_tokens(make_docs(spark, []), vocabulary).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            make_docs(spark, []), inputs.resolve_tokenizer_path("word_bpe_49k.json")
        )


def test_query_flags_documents_exceeding_context_length(spark, vocabulary, sample_data):
    texts = collect_column(inputs.documents(spark, sample_data), "text")
    expected = [
        (*counts[1:], counts[2] > 1024) for counts in encoded_counts(vocabulary, texts)
    ]
    assert [
        row[1:] for row in collect_sorted_rows(queries.token_counts(spark, sample_data))
    ] == expected
