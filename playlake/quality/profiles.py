"""Column and key profiling: completeness, cardinality and skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, FractionalType, IntegralType, StructField

from playlake.functions.text import all_non_empty


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Compute each column's null, empty-string and distinct counts, and its top value's frequency.

    All counts are exact. The table is scanned once, with partial aggregation before the shuffle.
    """
    cells = [_to_typed_cell(index, field) for index, field in enumerate(df.schema)]
    value_counts = (
        df.select(F.inline(F.array(*cells)))
        .groupBy("id", "whole", "real", "text")
        .count()
    )
    frequency = F.col("count")
    is_null = F.col("whole").isNull() & F.col("real").isNull() & F.col("text").isNull()
    metrics = {
        "row_count": F.sum(frequency),
        "null_count": F.sum(F.when(is_null, frequency)),
        "empty_count": F.sum(F.when(F.col("text") == "", frequency)),
        "distinct_count": F.count_if(~is_null),
        "top_count": F.max(F.when(~is_null, frequency)),
    }
    profiles = value_counts.groupBy("id").agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    column_ids = df.sparkSession.range(len(cells), numPartitions=1)
    return column_ids.join(profiles, "id", "left").select(
        F.lit(table_name).alias("table_name"),
        F.lit(df.columns)[F.col("id")].alias("column_name"),
        *(F.zeroifnull(name).alias(name) for name in metrics),
    )


def audit_key(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Return one row of completeness and uniqueness metrics for `key`."""
    rows_per_key = F.col("count")
    has_key = all_non_empty(F.col(key).cast("string"))
    return (
        df.groupBy(key)
        .count()
        .agg(
            F.lit(table_name).alias("table_name"),
            F.zeroifnull(F.sum(rows_per_key)).alias("row_count"),
            F.zeroifnull(F.sum(F.when(~has_key, rows_per_key))).alias("missing_keys"),
            F.count_if(has_key).alias("distinct_keys"),
            F.count_if(has_key & (rows_per_key > 1)).alias("repeated_keys"),
            F.zeroifnull(F.max(F.when(has_key, rows_per_key))).alias(
                "max_rows_per_key"
            ),
        )
    )


def _to_typed_cell(index: int, field: StructField) -> Column:
    """Wrap a value in a struct with one field per type, so that numbers compare numerically."""
    value = F.col(field.name)
    typed_values = {"whole": F.lit(None), "real": F.lit(None), "text": F.lit(None)}
    if isinstance(field.dataType, DateType):
        typed_values["whole"] = F.unix_date(value)
    elif isinstance(field.dataType, IntegralType):
        typed_values["whole"] = value
    elif isinstance(field.dataType, FractionalType):
        typed_values["real"] = value
    else:
        typed_values["text"] = value
    return F.struct(
        F.lit(index).alias("id"),
        typed_values["whole"].cast("bigint").alias("whole"),
        typed_values["real"].cast("double").alias("real"),
        typed_values["text"].cast("string").alias("text"),
    )
