"""Skew-resistant window operations that avoid processing all rows of a key in one task.

`Window.partitionBy(key)` sorts a key's whole history in one task. These operators split it into
chunks of `chunk_width` along a numeric position column, such as one hour of `ts`. Chunks are
processed in parallel, and only one or two rows per chunk are shuffled to combine the results. Keys
and positions must not be null.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions import ColumnOrName


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], chunk_width: int
) -> DataFrame:
    """Add `previous`, a struct of the preceding row's non-key columns (null for a key's first row).

    The first column of `order_by` is the position, and `order_by` must be unique within a key.
    """
    values = F.struct(*(name for name in df.columns if name not in keys))
    window = Window.partitionBy(
        *keys, F.floor(F.col(order_by[0]) / chunk_width)
    ).orderBy(*order_by)
    lagged = df.select(
        "*",
        F.lag(values).over(window).alias("previous"),
        F.lead(order_by[0]).over(window).isNull().alias("_is_last"),
    )
    is_first = F.col("previous").isNull()
    boundary_rows = lagged.filter(is_first | F.col("_is_last"))
    cross_chunk_lag = F.lag(values).over(Window.partitionBy(*keys).orderBy(*order_by))
    first_rows = boundary_rows.withColumn("_earlier", cross_chunk_lag).filter(is_first)
    remaining_rows = lagged.filter(~is_first).select(*df.columns, "previous")
    return remaining_rows.union(first_rows.select(*df.columns, "_earlier"))


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a key's preceding or following rows. Build it with the functions below."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False
    strict: bool = False


def running_sum(value: ColumnOrName, strict: bool = False) -> RunningAggregate:
    """Define a cumulative sum, 0 for an empty frame. `strict` excludes the current position."""
    return RunningAggregate(
        value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b), strict=strict
    )


def running_max(value: ColumnOrName, strict: bool = False) -> RunningAggregate:
    """Define a cumulative maximum.

    For a struct whose first field is the position, this gives the latest value.
    """
    return RunningAggregate(value, F.max, F.greatest, strict=strict)


def reverse_running_min(value: ColumnOrName, strict: bool = False) -> RunningAggregate:
    """Define a minimum over the current and following positions.

    For a struct whose first field is the position, this gives the next value.
    """
    return RunningAggregate(value, F.min, F.least, looks_ahead=True, strict=strict)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    chunk_width: float,
    **specs: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate. Rows at the same position get the same values.

    `df` is scanned twice, so materialize it first. Strict aggregates require integer positions.
    """
    chunk_key = [*keys, "_chunk"]
    chunked = df.withColumn("_chunk", F.floor(F.col(position) / chunk_width))
    total_exprs = []
    carry_exprs = []
    local_exprs = []
    result_exprs = []
    for name, spec in specs.items():
        direction = F.desc if spec.looks_ahead else F.asc
        carry_window = Window.partitionBy(*keys).orderBy(direction("_chunk"))
        carry_window = carry_window.rowsBetween(Window.unboundedPreceding, -1)
        local_window = Window.partitionBy(*chunk_key).orderBy(direction(position))
        local_window = local_window.rangeBetween(
            Window.unboundedPreceding, -1 if spec.strict else 0
        )
        total_col = f"_total_{name}"
        carry_col = f"_other_{name}"
        local_col = f"_own_{name}"
        total_exprs.append(spec.aggregate(spec.value).alias(total_col))
        carry_exprs.append(
            spec.aggregate(total_col).over(carry_window).alias(carry_col)
        )
        local_exprs.append(
            spec.aggregate(spec.value).over(local_window).alias(local_col)
        )
        result_exprs.append(
            spec.combine(F.col(carry_col), F.col(local_col)).alias(name)
        )
    carry_df = (
        chunked.groupBy(*chunk_key).agg(*total_exprs).select(*chunk_key, *carry_exprs)
    )
    joined = chunked.select("*", *local_exprs).join(carry_df, chunk_key)
    return joined.select(*df.columns, *result_exprs)


def fill_missing_dates(df: DataFrame, date_col: str) -> DataFrame:
    """Add a null-filled row for each missing date between the first and last dates.

    The input must have at most one row per date.
    """
    range_end = F.date_sub(F.lead(date_col).over(Window.orderBy(date_col)), 1)
    ranges = df.withColumn("_until", F.coalesce(range_end, date_col))
    dates = ranges.withColumn("_date", F.explode(F.sequence(date_col, "_until")))
    is_original = F.col("_date") == F.col(date_col)
    values = (
        F.when(is_original, F.col(c)).alias(c) for c in df.columns if c != date_col
    )
    return dates.select(F.col("_date").alias(date_col), *values)
