"""Mine small frequent itemsets with exact support counts.

As in Apriori, itemsets grow one item at a time, and only from frequent itemsets. Two further
optimizations reduce the number of candidates without affecting the result:

* Items are added in ascending order of support, so a common item is never extended by the many
  rare items that co-occur with it.
* The largest baskets, which would dominate pair generation, are encoded as one bit each in a
  per-item bitmask and counted with a bitwise AND. An item generates candidates in such a basket
  only if it occurs in enough larger ones for an itemset to be frequent in these baskets alone.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.operators.joins import lookup_join, rows_per_tile, bloom_prefilter
from playlake.operators.sizing import fits_broadcast, repartition_small_input
from playlake.scratch import materialize, release, materialize_and_release

# The number of bits in a bigint, excluding the sign bit.
MASKED_BASKETS = 63


def find_frequent_itemsets(
    basket_items: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    min_baskets: int,
    sizes: Sequence[int],
) -> DataFrame:
    """Find all itemsets of the given `sizes` (2 or more) found in at least `min_baskets` baskets.

    Returns `baskets` (the support count), `all_baskets` (the total basket count) and `members`: an
    array, sorted by item, of structs of each `item` and its own support count, `baskets`.
    Duplicate rows in `basket_items` are counted once.
    """
    basket_items = materialize(
        basket_items.select(*basket_cols, F.col(item_col).alias("item")).distinct()
    )
    basket_sizes = basket_items.groupBy(*basket_cols).count()
    basket_bits = _assign_basket_bits(basket_sizes, basket_cols)
    with_bits = basket_items.join(F.broadcast(basket_bits), [*basket_cols], "left")
    frequent_items = materialize(
        with_bits.groupBy("item")
        .agg(F.count("*").alias("baskets"), F.zeroifnull(F.bit_or("bit")).alias("mask"))
        .filter(F.col("baskets") >= min_baskets)
        .orderBy("baskets", "item")
        .withColumn("rank", F.monotonically_increasing_id())
    )
    num_larger_baskets = F.bit_count(F.col("mask").bitwiseAND(F.col("bit") - 1))
    occurrences = (
        lookup_join(with_bits, frequent_items, ["item"], key_source=basket_items)
        .filter(F.col("bit").isNull() | (num_larger_baskets >= min_baskets - 1))
        .select(
            *basket_cols,
            F.isnull("bit").alias("counts"),
            F.col("rank").alias("rank_1"),
            "mask",
        )
    )

    results, checkpoint = [], occurrences
    for size in range(2, max(sizes) + 1):
        rank_cols = [f"rank_{i}" for i in range(1, size + 1)]
        checkpoint = materialize_and_release(
            checkpoint, _group_by_prefix(occurrences, basket_cols, rank_cols)
        )
        candidates = _generate_candidates(checkpoint, basket_cols, rank_cols)
        frequent = materialize(
            candidates.groupBy(*rank_cols, "mask")
            .agg((F.count_if("counts") + F.bit_count("mask")).alias("set_baskets"))
            .filter(F.col("set_baskets") >= min_baskets)
        )
        if size in sizes:
            results.append(
                frequent.select(F.array(*rank_cols).alias("ranks"), "set_baskets")
            )
        if size < max(sizes):
            occurrences = _filter_frequent(candidates, frequent.select(*rank_cols))
    release(checkpoint, basket_bits)

    itemsets = _resolve_members(reduce(DataFrame.union, results), frequent_items)
    return itemsets.withColumn("all_baskets", basket_sizes.agg(F.count("*")).scalar())


def _assign_basket_bits(
    basket_sizes: DataFrame, basket_cols: Sequence[str]
) -> DataFrame:
    """Assign a bit to each of the `MASKED_BASKETS` largest baskets; the largest gets bit 0."""
    order = [F.desc("count"), *basket_cols]
    largest = basket_sizes.orderBy(*order).limit(MASKED_BASKETS)
    indexed = largest.withColumn(
        "index", F.row_number().over(Window.orderBy(*order)) - 1
    )
    return materialize(
        indexed.select(*basket_cols, F.expr("shiftleft(1L, index)").alias("bit"))
    )


def _group_by_prefix(
    occurrences: DataFrame, basket_cols: Sequence[str], rank_cols: list[str]
) -> DataFrame:
    """Group each basket's itemsets by prefix and collect their last items as sorted `endings`."""
    *prefix_cols, last_col, _ = rank_cols
    keys = [*basket_cols, "counts", *prefix_cols]
    suffixes = F.sort_array(
        F.collect_list(F.struct(F.col(last_col).alias("rank"), "mask"))
    )
    # Repartition first to skip map-side aggregation: collect_list would not shrink the shuffle.
    prefix_groups = (
        occurrences.repartition(*keys).groupBy(*keys).agg(suffixes.alias("endings"))
    )
    return prefix_groups.filter(F.size("endings") > 1)


def _tiles(prefix_groups: DataFrame) -> DataFrame:
    """Split groups into tiles, each covering the pairs that begin in its first `starts` suffixes.

    A group with more pairs than fit in a tile becomes several rows, repartitioned across tasks.
    """
    length = F.size("endings")
    num_starts = F.col("starts")
    groups = prefix_groups.withColumn(
        "starts", F.ceil(rows_per_tile(prefix_groups) / length).cast("int")
    )
    offsets = F.explode(F.sequence(F.lit(1), length - 1, num_starts))
    tiles = groups.filter(num_starts < length).withColumn("first", offsets)
    tiles = tiles.withColumn(
        "endings", F.slice("endings", F.col("first"), length)
    ).drop("first")
    parallelism = prefix_groups.sparkSession.sparkContext.defaultParallelism
    return repartition_small_input(groups.filter(num_starts >= length)).union(
        tiles.repartition(parallelism)
    )


def _generate_candidates(
    prefix_groups: DataFrame, basket_cols: Sequence[str], rank_cols: list[str]
) -> DataFrame:
    """Merge each pair of itemsets in a prefix group within its partition, without a self-join."""
    *prefix_cols, last_col, new_col = rank_cols
    left_items = F.posexplode(F.slice("endings", 1, F.col("starts"))).alias(
        "index", "left"
    )
    right_items = F.explode(
        F.slice("endings", F.col("index") + 2, F.size("endings"))
    ).alias("right")
    pairs = _tiles(prefix_groups).select("*", left_items)
    pairs = pairs.select(*basket_cols, "counts", *prefix_cols, "left", right_items)
    return pairs.select(
        *basket_cols,
        "counts",
        *prefix_cols,
        F.col("left.rank").alias(last_col),
        F.col("right.rank").alias(new_col),
        F.col("left.mask").bitwiseAND(F.col("right.mask")).alias("mask"),
    )


def _filter_frequent(candidates: DataFrame, frequent: DataFrame) -> DataFrame:
    """Keep only frequent candidates. Most are infrequent and are dropped before any shuffle."""
    if fits_broadcast(frequent):
        return candidates.join(F.broadcast(frequent), frequent.columns, "semi")
    prefiltered = bloom_prefilter(candidates, frequent, frequent.columns)
    return lookup_join(prefiltered, frequent, frequent.columns, "semi")


def _resolve_members(itemsets: DataFrame, items: DataFrame) -> DataFrame:
    members = lookup_join(
        itemsets.withColumn("rank", F.explode("ranks")), items, ["rank"]
    )
    return (
        members.groupBy("ranks", "set_baskets")
        .agg(F.sort_array(F.collect_list(F.struct("item", "baskets"))).alias("members"))
        .select("members", F.col("set_baskets").alias("baskets"))
    )
