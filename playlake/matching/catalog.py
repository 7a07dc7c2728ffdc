"""Entity resolution for artists and recordings in the catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.geo import has_valid_coordinates
from playlake.functions.text import all_non_empty, normalize_text
from playlake.operators.facets import count_facets
from playlake.operators.graphs import connected_components
from playlake.operators.joins import fanout_join, lookup_join
from playlake.scratch import materialize

_COORDINATE_COLUMNS = ("artist_latitude", "artist_longitude")
_VARIANT_COLUMNS = ("artist_name", "artist_location", *_COORDINATE_COLUMNS)


def resolve_artists(catalog: DataFrame) -> DataFrame:
    """Return the most frequent name, location and coordinates for each artist ID.

    Exact duplicates count once, empty and invalid values are ignored, and ties go to the smallest
    value.
    """
    facets = {
        "name": ["artist_name"],
        "location": ["artist_location"],
        "place": _COORDINATE_COLUMNS,
        "songs": ["song_id"],
        "variants": _VARIANT_COLUMNS,
    }
    facet_counts = count_facets(
        catalog.filter(all_non_empty("artist_id")).distinct(), ["artist_id"], facets
    )

    def get_mode(facet: str, is_valid: Column) -> Column:
        sort_key = F.struct(-F.col("count"), *facets[facet])
        return F.min(F.when((F.col("facet") == facet) & is_valid, sort_key))

    coordinates = get_mode("place", has_valid_coordinates(*_COORDINATE_COLUMNS))
    return facet_counts.groupBy("artist_id").agg(
        get_mode("name", all_non_empty("artist_name")).artist_name.alias("name"),
        get_mode("location", all_non_empty("artist_location")).artist_location.alias(
            "location"
        ),
        coordinates.artist_latitude.alias("latitude"),
        coordinates.artist_longitude.alias("longitude"),
        F.count("song_id").alias("songs"),
        F.count_if(F.col("facet") == "variants").alias("variants"),
    )


def link_artists(catalog: DataFrame) -> DataFrame:
    """Cluster artist IDs that are transitively linked by shared names, as merge candidates."""
    names = catalog.filter(all_non_empty("artist_id"))
    names = names.select(
        "artist_id", normalize_text("artist_name").alias("name")
    ).distinct()
    names = materialize(names)
    valid_names = names.filter(all_non_empty("name"))
    # Linking each ID to the minimum ID for its name gives the same components as linking all pairs.
    min_ids = valid_names.groupBy("name").agg(F.min("artist_id").alias("least_id"))
    edges = (
        lookup_join(valid_names, min_ids, ["name"])
        .select("artist_id", "least_id")
        .toDF("a", "b")
    )
    components = connected_components(edges).toDF("artist_id", "component")
    cluster_id = F.coalesce("component", "artist_id").alias("cluster_id")
    artist_ids = names.select("artist_id").distinct()
    members = materialize(
        artist_ids.join(components, "artist_id", "left").select("artist_id", cluster_id)
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    return lookup_join(members, cluster_sizes, ["cluster_id"]).select(
        *members.columns, "cluster_size"
    )


def find_duplicate_recordings(
    catalog: DataFrame, max_gap_seconds: float = 2.0
) -> DataFrame:
    """Return song ID pairs with the same artist and title and durations within `max_gap_seconds`.

    Durations are bucketed by that tolerance, and only the same or adjacent buckets are compared.
    """
    valid_songs = catalog.dropna(subset=["song_id", "title"])
    valid_songs = valid_songs.filter(
        all_non_empty("artist_id") & (F.col("duration") > 0)
    )
    # Widen the buckets slightly so floating-point error cannot put a matching pair two buckets apart.
    duration_bucket = F.floor(F.col("duration") / (max_gap_seconds + 0.001)).alias(
        "band"
    )
    recordings = valid_songs.select(
        "artist_id",
        normalize_text("title").alias("title"),
        duration_bucket,
        "song_id",
        "duration",
    )
    recordings = materialize(recordings.distinct())
    candidate_buckets = F.array("band", F.try_add("band", F.lit(1)))
    shorter = recordings.withColumn("band", F.explode(candidate_buckets))
    longer = recordings.withColumnsRenamed(
        {"song_id": "other_id", "duration": "other_duration"}
    )
    duration_gap = F.col("other_duration") - F.col("duration")
    return (
        fanout_join(shorter, longer, ["artist_id", "title", "band"])
        .filter(
            (F.col("song_id") != F.col("other_id"))
            & duration_gap.between(0, max_gap_seconds)
        )
        .groupBy(
            F.least("song_id", "other_id").alias("song_id_a"),
            F.greatest("song_id", "other_id").alias("song_id_b"),
        )
        .agg(F.min(duration_gap).alias("duration_gap"))
    )
