"""Tests that compare scaled sketches with exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from playlake.llm.fingerprints import (
    ScaledSketch,
    as_hex,
    containment,
    estimate_jaccard,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_docs,
    generate_prose,
    with_clashing_columns,
)

EIGHTH = ScaledSketch(1 / 8)
WHOLE = ScaledSketch(1)


def shingles(text: str) -> set[tuple[str, ...]]:
    words = text.lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def compute_sketches(spark, sketch: ScaledSketch, texts) -> list[list[int]]:
    return collect_column(
        make_docs(spark, texts).withColumn("sketch", sketch.of("text")), "sketch"
    )


def compute_similarity(
    spark, sketch: ScaledSketch, left: str | None, right: str | None
) -> tuple:
    pair_df = spark.createDataFrame([(left, right)], "left string, right string")
    pair_df = pair_df.select(
        sketch.of("left").alias("a"), sketch.of("right").alias("b")
    )
    return tuple(
        pair_df.select(containment("a", "b"), estimate_jaccard("a", "b")).first()
    )


def test_sketch_contains_all_hashes_below_threshold(spark):
    texts = [generate_prose(seed, 10**seed) for seed in range(6)] + [
        "the same five words again " * 50
    ]
    unscaled = compute_sketches(spark, WHOLE, texts)
    scaled = compute_sketches(spark, EIGHTH, texts)
    for text, hashes, sketch in zip(texts, unscaled, scaled):
        assert len(hashes) == len(shingles(text))
        assert sketch == ([value for value in hashes if value < 2**60] or hashes[:1])


def test_unscaled_sketches_give_exact_containment_and_jaccard(spark):
    left = f"{generate_prose(1, 60)} {generate_prose(2, 40)}"
    right = f"{generate_prose(1, 60).upper()}\n{generate_prose(3, 200)}"
    a, b = shingles(left), shingles(right)
    assert compute_similarity(spark, WHOLE, left, right) == (
        len(a & b) / len(a),
        len(a & b) / len(a | b),
    )


def test_containment_detects_passage_in_much_longer_text(spark):
    passage = generate_prose(1, 1000)
    book = f"{generate_prose(2, 100_000)} {passage} {generate_prose(3, 100_000)}"
    full_containment, jaccard = compute_similarity(spark, EIGHTH, passage, book)
    assert full_containment == 1 and jaccard < 0.01
    partial_containment, _ = compute_similarity(
        spark, EIGHTH, f"{passage} {generate_prose(4, 1000)}", book
    )
    assert partial_containment == pytest.approx(0.5, abs=0.1)


def test_merged_sketch_equals_sketch_of_shingle_union(spark):
    pairs = [
        (generate_prose(seed, 3 + seed**2), generate_prose(-seed, 6))
        for seed in range(1, 20)
    ]
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    null_sketch = F.lit(None).cast("array<long>")
    merged = EIGHTH.merged(EIGHTH.of("a"), null_sketch, EIGHTH.of("b"))
    for sketch, a, b in pairs_df.select(merged, WHOLE.of("a"), WHOLE.of("b")).collect():
        hashes = sorted({*a, *b})
        assert sketch == ([value for value in hashes if value < 2**60] or hashes[:1])


def test_computes_containment_in_pooled_corpus_sketch(cluster_like):
    corpus = [generate_prose(1, 300), generate_prose(2, 300), None]
    excerpt = " ".join(corpus[0].split()[100:150])
    mixed = f"{excerpt} {generate_prose(3, 200)} {corpus[1]}"
    rows = [*[(1, excerpt)] * 100, (None, mixed), (2, generate_prose(4, 50)), (3, None)]
    docs = with_clashing_columns(make_docs(cluster_like, rows))
    corpus_sketch = WHOLE.pooled(make_docs(cluster_like, corpus))
    overlap = shingles(mixed) & (shingles(corpus[0]) | shingles(corpus[1]))
    expected = [
        (None, len(overlap) / len(shingles(mixed))),
        *[(1, 1.0)] * 100,
        (2, 0.0),
        (3, None),
    ]
    assert collect_sorted_rows(WHOLE.containment_in(docs, corpus_sketch)) == expected
    assert WHOLE.containment_in(docs.limit(0), corpus_sketch).collect() == []


def test_sketch_is_empty_only_for_null_or_blank_text(spark):
    sketches = compute_sketches(spark, EIGHTH, EDGE_CASE_TEXTS)
    assert sketches[:4] == [[]] * 4
    assert all(sketches[4:]) and len(set(map(tuple, sketches[4:]))) == len(sketches[4:])
    assert compute_similarity(spark, EIGHTH, None, "") == (1, 1)
    assert (
        compute_similarity(spark, EIGHTH, None, "one")
        == compute_similarity(spark, EIGHTH, "one", None)
        == (0, 0)
    )


def test_handles_duplicates_column_collisions_and_empty_input(spark):
    docs = with_clashing_columns(make_docs(spark, [(None, "one")] * 2))
    (first,), (second,) = collect_sorted_rows(docs.select(as_hex(EIGHTH.of("text"))))
    assert first == second == f"{compute_sketches(spark, EIGHTH, ['one'])[0][0]:016x}"
    assert compute_sketches(spark, EIGHTH, []) == []


def test_rejects_zero_fraction():
    with pytest.raises(ValueError, match="fraction"):
        ScaledSketch(0)
