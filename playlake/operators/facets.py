"""Aggregate over multiple grouping sets in a single pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_facets(
    df: DataFrame,
    keys: Sequence[str],
    facets: Mapping[str, Sequence[str]],
    *measures: Column
) -> DataFrame:
    """Compute `count` and any extra `measures`, grouped by `keys` plus each facet's columns.

    The `facet` column names each row's grouping set; columns outside that set are null.
    A second aggregation by `keys` can then derive distinct counts and modes without joining the
    grouping sets to each other.
    """
    columns = list(dict.fromkeys(name for facet in facets.values() for name in facet))

    def grouping_id(facet: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, name in enumerate(reversed(columns)) if name not in facet
        )

    names = (
        F.when(F.grouping_id() == grouping_id(facet), name)
        for name, facet in facets.items()
    )
    grouped = df.groupingSets(
        [[*keys, *facet] for facet in facets.values()], *keys, *columns
    )
    return grouped.agg(
        F.coalesce(*names).alias("facet"), F.count("*").alias("count"), *measures
    )
