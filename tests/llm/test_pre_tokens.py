"""Test pre-tokenization against ByteLevel. All texts, including malformed ones, are synthetic."""

import random
from itertools import product

import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from playlake.llm import inputs, queries, token_counts
from playlake.llm.pre_tokens import pre_tokens
from playlake.scratch import materialize
from tests.compare import explain_plan, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs


def own_split(text: str) -> list[str]:
    tokens_with_offsets = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    return [text[start:end] for _, (start, end) in tokens_with_offsets]


def test_batch_pre_tokenization_matches_reference_tokenizer():
    alphabet = "'srel1! \n \u0085é½😀"
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(alphabet, repeat=length)
    ]
    rng = random.Random(0)
    texts += [
        "".join(rng.choices(f"{alphabet}''tvmdS\x1c\x00", k=30)) for _ in range(3000)
    ]
    texts += [text or "" for text in EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    assert pre_tokens(pa.array(texts)[1:]).to_pylist() == list(
        map(own_split, texts[1:])
    )
    assert pre_tokens(pa.array(["", ""])).to_pylist() == [[], []]


def test_added_tokens_use_longest_match_within_text_boundaries():
    texts = pa.array(["a  <é>'s <é> x", "<é", "> '<é>s"])
    assert pre_tokens(texts, ["<é>", "<é> x"]).to_pylist() == [
        ["a", "  ", "<é>", "'s", " ", "<é> x"],
        ["<", "é"],
        [">", " '", "<é>", "s"],
    ]


def test_vocabulary_is_counted_without_explode_or_regexp(spark, monkeypatch):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(explain_plan(df))
        return materialize(df)

    monkeypatch.setattr(token_counts, "materialize", capture_plan_and_materialize)
    tokenizer_path = inputs.resolve_tokenizer_path(queries.BYTE_TOKENIZER_FILE)
    counts_df = token_counts.count_tokens(
        make_docs(spark, [" the" * 1000]), tokenizer_path
    )
    assert collect_sorted_rows(counts_df) == [(0, 4000, 1000)]
    assert plans and not any("explode" in plan or "regexp" in plan for plan in plans)


def test_invalid_utf8_byte_counts_as_replacement_character(spark):
    tokenizer_path = inputs.resolve_tokenizer_path(queries.BYTE_TOKENIZER_FILE)
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    expected = Tokenizer.from_file(str(tokenizer_path)).encode(
        "a�b", add_special_tokens=False
    )
    assert collect_sorted_rows(token_counts.count_tokens(docs, tokenizer_path)) == [
        (1, 3, len(expected))
    ]
