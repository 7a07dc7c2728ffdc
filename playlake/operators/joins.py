"""Skew-aware joins that distribute the rows of a hot key across many tasks.

The right side is broadcast if its measured size is within Spark's broadcast threshold, which avoids
partitioning by join key. Otherwise, these joins count the keys first and salt the hot ones:
adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and
it ignores output size.

Counting reads only the key columns but still evaluates the input, so pass a materialized DataFrame
or a cheap `key_source` with a similar key distribution. Results always match those of a plain join.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.keys import hash_bucket, salt
from playlake.operators.sizing import (
    fits_broadcast,
    is_estimated_broadcastable,
    repartition_small_input,
)

# Maximum output rows per key per task; the session setting overrides the default.
TILE_ROWS_SETTING = "spark.playlake.join.tileRows"
DEFAULT_TILE_ROWS = 100_000
MAX_TILES = 20_000
# Any key beyond this limit produces under 0.1% of the output and is joined unsalted.
MAX_HOT_KEYS = 1_000
# Maximum 64-bit words that `bloom_prefilter` broadcasts. Three million keys set ~10% of the bits.
BLOOM_FILTER_WORDS = 2**19
# Number of hash buckets used to detect heavily duplicated rows, which show up as oversized buckets.
DEDUP_BUCKETS = 1_024

# Maps each hot key's hash to its number of (left, right) salt buckets.
Grids = dict[int, tuple[int, int]]


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` (inner, left, semi or anti) to a `lookup` that has only a few rows per key."""
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)
    return salted_join(
        rows, _prevent_broadcast(lookup), on, how, hot_keys(key_source or rows, on)
    )


def bloom_prefilter(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Drop most rows whose join key is not in `keys`, without shuffling `rows`.

    Uses a broadcast single-hash Bloom filter. It has no false negatives but allows false positives,
    so an exact join must follow. The key columns must have the same types on both sides.
    """
    key_hash = F.xxhash64(*on)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(BLOOM_FILTER_WORDS))
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys.groupBy(word_index.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    is_set = (word_index == F.col("_word")) & (bit.bitwiseAND(F.col("_bits")) != 0)
    return rows.join(F.broadcast(bitmap), is_set, "semi")


def fanout_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Run a many-to-many inner join, keeping each task's output bounded."""
    if fits_broadcast(right):
        return repartition_small_input(left).join(F.broadcast(right), list(on))
    return tiled_join(left, right, on, key_source)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Run a `fanout_join` whose right side is known to be too large to broadcast."""
    grids = hot_keys(key_source or left, on, right)
    return salted_join(left, _prevent_broadcast(right), on, "inner", grids)


def distinct_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], probe: Sequence[str]
) -> DataFrame:
    """Run a `tiled_join` that deduplicates `left` within the join's own shuffle.

    If a row has too many duplicates for one task, `left` is deduplicated first, at the cost of an
    extra shuffle. Such rows are detected using the `probe` columns, which should be cheap to read
    and distinguish most rows.
    """
    grids = hot_keys(left, on, right)
    if grids and _has_hot_value(left, probe):
        return salted_join(
            left.distinct(), _prevent_broadcast(right), on, "inner", grids
        )
    return salted_join(
        left, _prevent_broadcast(right), on, "inner", grids, distinct=True
    )


def rows_per_tile(rows: DataFrame) -> int:
    """Return the maximum number of output rows per key per task."""
    return int(rows.sparkSession.conf.get(TILE_ROWS_SETTING, str(DEFAULT_TILE_ROWS)))


def hot_keys(
    left: DataFrame, on: Sequence[str], right: DataFrame | None = None
) -> Grids:
    """Find skewed join keys and return their salt grids. Without `right`, only `left` is split."""
    tile_rows = rows_per_tile(left)
    key_hash = F.xxhash64(*on).alias("key")
    keys = left.select(key_hash, F.lit(True).alias("is_left"))
    if right is not None:
        keys = keys.union(right.select(key_hash, F.lit(False)))
    counts = keys.groupBy("key").agg(
        F.greatest(F.count_if("is_left"), F.lit(1)).alias("left"),
        F.greatest(F.count_if(~F.col("is_left")), F.lit(1)).alias("right"),
    )
    output_rows = F.col("left").cast("double") * F.col("right")
    hottest = (
        counts.filter(output_rows > tile_rows)
        .orderBy(output_rows.desc())
        .take(MAX_HOT_KEYS)
    )
    return {
        row.key: _choose_grid_shape(row.left, row.right, tile_rows) for row in hottest
    }


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    grids: Grids,
    distinct: bool = False,
) -> DataFrame:
    """Join with each hot key salted into a grid of tiles; each row pair matches in exactly one.

    With `distinct`, duplicate left rows hash to the same tiles and are deduplicated there.
    """
    if not grids:
        return (_deduplicate_for_join(left, on) if distinct else left).join(
            right, list(on), how
        )
    if how != "inner" and any(width > 1 for _, width in grids.values()):
        raise ValueError(f"A {how} join cannot cut its right side")
    height = _salt_count(on, {key: grid[0] for key, grid in grids.items()})
    width = _salt_count(on, {key: grid[1] for key, grid in grids.items()})
    salted_left = left.select(
        "*",
        (hash_bucket if distinct else salt)(left.columns, height).alias("_tile_row"),
        F.explode(F.sequence(F.lit(0), width - 1)).alias("_tile_column"),
    )
    salted_right = right.select(
        "*",
        F.explode(F.sequence(F.lit(0), height - 1)).alias("_tile_row"),
        salt(right.columns, width).alias("_tile_column"),
    )
    salt_cols = ["_tile_row", "_tile_column"]
    if distinct:
        salted_left = _deduplicate_for_join(salted_left, [*on, *salt_cols])
    # Force a sort-merge join: Spark's size estimate ignores replicated rows, so it might broadcast.
    return salted_left.join(salted_right.hint("merge"), [*on, *salt_cols], how).drop(
        *salt_cols
    )


def _deduplicate_for_join(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows using the same shuffle and sort that a sort-merge join on `keys` needs."""
    non_key_cols = [name for name in rows.columns if name not in keys]
    row_num = F.row_number().over(
        Window.partitionBy(*keys, *non_key_cols).orderBy(*keys)
    )
    return (
        rows.repartition(*keys)
        .withColumn("_copy", row_num)
        .filter("_copy = 1")
        .drop("_copy")
    )


def _has_hot_value(rows: DataFrame, columns: Sequence[str]) -> bool:
    """Return whether a hash bucket exceeds the mean bucket size by over max(mean, tile size)."""
    counts = rows.groupBy(hash_bucket(columns, DEDUP_BUCKETS)).count()
    mean_count = F.sum("count") / DEDUP_BUCKETS
    is_hot = F.max("count") - mean_count > F.greatest(
        mean_count, F.lit(rows_per_tile(rows))
    )
    return bool(counts.agg(is_hot).first()[0])


def _prevent_broadcast(rows: DataFrame) -> DataFrame:
    """Prevent Spark from auto-broadcasting a DataFrame that is known to be too large."""
    return rows.hint("merge") if is_estimated_broadcastable(rows) else rows


def _choose_grid_shape(
    left_rows: int, right_rows: int, tile_rows: int
) -> tuple[int, int]:
    """Choose a grid whose tiles are as square as possible, to minimize row replication."""
    num_tiles = min(math.ceil(left_rows * right_rows / tile_rows), MAX_TILES)
    width = min(max(math.isqrt(num_tiles * right_rows // left_rows), 1), num_tiles)
    return math.ceil(num_tiles / width), width


def _salt_count(on: Sequence[str], buckets_by_key: dict[int, int]) -> Column:
    entries = ", ".join(
        f"{key}L, {num_buckets}" for key, num_buckets in buckets_by_key.items()
    )
    return F.coalesce(
        F.try_element_at(F.expr(f"map({entries})"), F.xxhash64(*on)), F.lit(1)
    )
