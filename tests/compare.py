"""Helpers to inspect results, query plans and data files, and to compare results with DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INPUT_TABLES = (
    "listen_log",
    "song_catalog",
    "catalog_updates",
    "log_lines",
    "song_files",
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the input tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps as naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        column.cast(_normalize_type(column.type)).to_pylist()
        for column in table.columns
    ]
    return sort_rows(zip(*columns))


def sort_rows(rows) -> list[tuple]:
    """Sort tuples with nulls first, matching the order of `collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, within a floating-point tolerance."""
    assert _normalized_schema(actual) == _normalized_schema(expected)
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def explain_plan(df: DataFrame) -> str:
    """Return the `explain("formatted")` output. Unlike capturing stdout, this is thread-safe."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    counts_df = df.groupBy(F.spark_partition_id()).count()
    return counts_df.agg(F.max("count") / F.sum("count")).first()[0]


def data_files(folder: str) -> set[str]:
    """Return the relative paths of all Parquet files under `folder`."""
    return {str(file.relative_to(folder)) for file in Path(folder).rglob("*.parquet")}


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type


def _normalized_schema(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, _normalize_type(field.type)) for field in table.schema]


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9)
    return actual == expected
