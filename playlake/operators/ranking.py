"""Top-N selection and row numbering without sorting a whole table or group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions import ColumnOrName
from playlake.functions.keys import row_position_columns
from playlake.scratch import materialize

COPIES_PER_BLOCK = 10_000


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by `order_by`. Nulls sort lowest; other columns break ties.

    Partial aggregation reduces each partition to one row per key before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_row")
    )
    return max_rows.select(*keys, "_row.*").select(*df.columns)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], size: int
) -> DataFrame:
    """Return the first `size` rows of each group, numbered from 1 in `position`.

    For sizes up to 1,000, Spark applies the group limit within each partition before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= size)


def top_shares(
    df: DataFrame, group_col: str, member_col: str, count: str, size: int
) -> DataFrame:
    """Return each group's top `size` members by `count`, with their `share` of the group total."""
    totals = df.groupBy(group_col).agg(F.sum(count).alias("_total"))
    top = top_per_group(df, [group_col], [F.desc(count), member_col], size)
    share = (F.col(count) / F.col("_total")).alias("share")
    return top.join(totals, group_col).select(
        group_col, "position", member_col, count, share
    )


def number_rows(df: DataFrame, name: str) -> DataFrame:
    """Add a bigint column of consecutive row numbers from 1. Sort first to get a ranking.

    Rows are numbered within each partition, materialized, then offset by the row counts of the
    preceding partitions. Only those counts, one row per partition, are shuffled and broadcast.
    """
    numbered = materialize(df.withColumns(row_position_columns()))
    offset = F.sum("count").over(Window.orderBy("_task")) - F.col("count")
    offsets = numbered.groupBy("_task").count().select("_task", offset.alias("_offset"))
    row_number = F.col("_offset") + F.col("_row") + 1
    return numbered.join(F.broadcast(offsets), "_task").select(
        *df.columns, row_number.alias(name)
    )


def number_duplicates(df: DataFrame, name: str) -> DataFrame:
    """Add a bigint column that numbers identical rows from 1, making every row unique.

    Duplicates are counted and then expanded in blocks to avoid skew from heavily repeated rows.
    """
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    block_start = F.explode(F.sequence(F.lit(1), "_copies", F.lit(COPIES_PER_BLOCK)))
    blocks = counts.withColumn("_first", block_start).repartition(*df.columns, "_first")
    block_end = F.least("_copies", F.col("_first") + COPIES_PER_BLOCK - 1)
    return blocks.select(
        *df.columns, F.explode(F.sequence("_first", block_end)).alias(name)
    )
