"""Registry for looking up the built-in queries and their reference SQL by name."""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "plans",
    "quality",
    "matching",
    "reports",
    "discovery",
    "models",
    "streaming",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of every package's `queries` module."""
    modules = (
        import_module(f"playlake.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def expected_sql(query: Query) -> str | None:
    """Return the DuckDB SQL that computes a query's expected result from the input tables, if any.

    The file is in the `sql` directory next to the query module and omits nondeterministic columns.
    """
    package = query.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
