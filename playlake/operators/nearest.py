"""Exact k-nearest-neighbour search on geographic coordinates.

A fixed-size grid would compare all pairs in a city, so the search radius is adaptive: for each
location, it is the diagonal of the smallest enclosing grid cell with enough neighbours. The radius
ranges from a few metres in dense areas to the maximum distance in sparse ones, and the number of
comparisons grows linearly with the number of locations.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.geo import cartesian_m, haversine_distance_m
from playlake.operators.joins import fanout_join, lookup_join
from playlake.operators.ranking import top_per_group
from playlake.scratch import materialize

_AXES = ("x", "y", "z")
# A cell at level n is a cube with a side length of 2**n metres.
_CELL_KEY = ("level", *(f"cell_{axis}" for axis in _AXES))
# Distances are rounded to metres, so a point up to a metre farther can still win the id tie-break.
_ROUNDING_MARGIN_M = 1.01


def nearest_neighbours(points: DataFrame, k: int, max_distance_m: int) -> DataFrame:
    """Find up to `k` nearest neighbours within `max_distance_m` of each point.

    `points` must have a unique `id` and a `place` struct. Returns `id`, `position`, `neighbour_id`
    and `distance_m` in whole metres. Ties are broken by the lowest id. Points at the same location
    share one search.
    """
    # Fetch one extra neighbour, because the results for a location include the point itself.
    k_with_self = k + 1
    places = materialize(
        top_per_group(points, ["place"], ["id"], k_with_self)
        .groupBy("place")
        .agg(F.array_sort(F.collect_list("id")).alias("ids"))
        .withColumns(cartesian_m(F.col("place")))
    )
    pairs = _candidate_pairs(places, k_with_self, max_distance_m)
    distance = F.round(haversine_distance_m(F.col("place"), F.col("other_place"))).cast(
        "bigint"
    )
    candidates = (
        pairs.withColumn("distance_m", distance)
        .filter(F.col("distance_m") <= max_distance_m)
        .select("place", "distance_m", F.explode("ids").alias("neighbour_id"))
    )
    order_by = ["distance_m", "neighbour_id"]
    nearest = materialize(
        top_per_group(candidates, ["place"], order_by, k_with_self)
        .groupBy("place")
        .agg(F.array_sort(F.collect_list(F.struct(*order_by))).alias("nearest"))
    )
    neighbours = F.slice(
        F.filter("nearest", lambda x: x.neighbour_id != F.col("id")), 1, k
    )
    return (
        lookup_join(points, nearest, ["place"])
        .select("id", F.posexplode(neighbours).alias("index", "near"))
        .withColumn("position", F.col("index") + 1)
        .select("id", "position", "near.neighbour_id", "near.distance_m")
    )


def _candidate_pairs(
    places: DataFrame, min_points: int, max_distance_m: int
) -> DataFrame:
    """Pair each location with those in the cells its search radius overlaps (at most 27 cells)."""
    num_levels = math.ceil(math.log2(max_distance_m + _ROUNDING_MARGIN_M)) + 1
    cells = places.withColumn("level", F.explode(F.lit(list(range(num_levels)))))
    cells = cells.withColumns(
        {f"cell_{axis}": _cell_index(F.col(axis)) for axis in _AXES}
    )

    # Cells are nested, so the number of sparse levels equals a location's first dense level.
    population = F.sum(F.size("ids")).over(Window.partitionBy(*_CELL_KEY))
    sparse_level_counts = (
        top_per_group(cells, _CELL_KEY, _AXES, min_points)
        .withColumn("population", population)
        .filter(F.col("population") < min_points)
        .groupBy("place")
        .count()
    )
    dense_cell_diagonal = math.sqrt(3) * F.pow(F.lit(2), F.zeroifnull("count"))
    radius = F.least(dense_cell_diagonal, F.lit(max_distance_m)) + _ROUNDING_MARGIN_M
    queries = materialize(
        places.join(sparse_level_counts, "place", "left")
        .select("place", *_AXES, radius.alias("radius"))
        .withColumn("level", F.ceil(F.log2("radius")).cast("int"))
    )
    query_levels = queries.agg(F.collect_set("level")).first()[0]
    for axis in _AXES:
        first, last = (
            _cell_index(F.col(axis) + sign * F.col("radius")) for sign in (-1, 1)
        )
        queries = queries.withColumn(f"cell_{axis}", F.explode(F.sequence(first, last)))
    candidates = cells.filter(F.col("level").isin(query_levels))
    candidates = candidates.select(
        *_CELL_KEY, F.col("place").alias("other_place"), "ids"
    )
    return fanout_join(queries.select(*_CELL_KEY, "place"), candidates, _CELL_KEY)


def _cell_index(coordinate: Column) -> Column:
    return F.floor(coordinate / F.pow(F.lit(2), F.col("level")))
