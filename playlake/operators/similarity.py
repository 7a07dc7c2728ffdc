"""Set similarity search using MinHash LSH, with exact Jaccard verification of the candidates.

Sets are never collected into a single row: signatures are aggregates, and intersections are counted
with a join. Identical sets are deduplicated before the search.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.keys import FINGERPRINT_COLUMNS, fingerprint
from playlake.operators.joins import fanout_join, lookup_join
from playlake.scratch import materialize

HASHES_PER_BAND = 4


def similar_sets(
    df: DataFrame,
    owner_col: str,
    item_col: str,
    min_jaccard: float,
    min_size: int = 1,
    false_negative_rate: float = 0.002,
) -> DataFrame:
    """Return pairs `owner_a` < `owner_b` with their `shared` element count and `jaccard` score.

    Every returned pair meets `min_jaccard`. A pair exactly at the threshold is missed with
    probability at most `false_negative_rate`, and more similar pairs far less often. Sets with
    fewer than `min_size` elements are ignored.
    """
    elements = df.select(
        F.col(owner_col).alias("owner"), F.col(item_col).alias("element")
    ).distinct()
    # Co-locate each owner's rows so that signatures reduce to one row per band before the shuffle.
    elements = materialize(elements.hint("rebalance", "owner"))
    owners = _group_identical_sets(elements, min_size)
    representatives = owners.filter(F.col("owner") == F.col("leader")).select(
        "owner", "size"
    )
    deduped = lookup_join(elements, representatives, ["owner"])
    candidates = _candidate_pairs(
        deduped, _bands(min_jaccard, false_negative_rate), min_jaccard
    )
    pairs = _compute_jaccard(candidates, elements).filter(
        F.col("jaccard") >= min_jaccard
    )
    self_pairs = owners.filter(F.col("owner") != F.col("leader")).select(
        F.col("leader").alias("a"), F.col("leader").alias("b"), "size", F.lit(1.0)
    )
    return _expand_representative_pairs(
        materialize(pairs.union(self_pairs.distinct())), owners
    )


def _bands(min_jaccard: float, false_negative_rate: float) -> int:
    """Return the number of LSH bands needed to stay within `false_negative_rate`."""
    band_miss_prob = 1 - min_jaccard**HASHES_PER_BAND
    return (
        math.ceil(math.log(false_negative_rate, band_miss_prob))
        if band_miss_prob
        else 1
    )


def _group_identical_sets(elements: DataFrame, min_size: int) -> DataFrame:
    """Return each owner's set `size` and `leader`, the lowest owner id with an identical set."""
    owners = materialize(
        elements.select("owner", *fingerprint(["element"]))
        .groupBy("owner")
        .agg(
            F.count("*").alias("size"),
            *(F.bit_xor(c).alias(c) for c in FINGERPRINT_COLUMNS)
        )
        .filter(F.col("size") >= min_size)
    )
    representatives = owners.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.min("owner").alias("leader")
    )
    return materialize(
        lookup_join(owners, representatives, FINGERPRINT_COLUMNS).drop(
            *FINGERPRINT_COLUMNS
        )
    )


def _candidate_pairs(
    elements: DataFrame, num_bands: int, min_jaccard: float
) -> DataFrame:
    """Pair owners that share an LSH bucket and have a set size ratio of at least `min_jaccard`."""
    minhashes = [
        F.min(F.xxhash64("code", "band", F.lit(seed)))
        for seed in range(HASHES_PER_BAND)
    ]
    buckets = materialize(
        elements.withColumn("code", F.xxhash64("element"))
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .groupBy("owner", "size", "band")
        .agg(F.xxhash64(*minhashes).alias("bucket"))
        .select("bucket", "owner", "size")
    )
    left = buckets.toDF("bucket", "a", "size_a")
    right = buckets.toDF("bucket", "b", "size_b")
    size_ratio = F.least("size_a", "size_b") / F.greatest("size_a", "size_b")
    return materialize(
        fanout_join(left, right, ["bucket"])
        .filter((F.col("a") < F.col("b")) & (size_ratio >= min_jaccard))
        .drop("bucket")
        .distinct()
    )


def _compute_jaccard(candidates: DataFrame, elements: DataFrame) -> DataFrame:
    left_elements = fanout_join(candidates, elements.toDF("a", "element"), ["a"])
    return (
        lookup_join(left_elements, elements.toDF("b", "element"), ["b", "element"])
        .groupBy("a", "b", "size_a", "size_b")
        .agg(F.count("*").alias("shared"))
        .withColumn("jaccard", F.expr("shared / (size_a + size_b - shared)"))
        .drop("size_a", "size_b")
    )


def _expand_representative_pairs(pairs: DataFrame, owners: DataFrame) -> DataFrame:
    members = owners.select("leader", "owner")
    pairs = fanout_join(pairs, members.toDF("a", "first"), ["a"])
    pairs = fanout_join(pairs, members.toDF("b", "second"), ["b"])
    return pairs.filter(
        (F.col("a") != F.col("b")) | (F.col("first") < F.col("second"))
    ).select(
        F.least("first", "second").alias("owner_a"),
        F.greatest("first", "second").alias("owner_b"),
        "shared",
        "jaccard",
    )
