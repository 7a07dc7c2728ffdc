"""Estimate a song's release year from other songs by the same artist."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.text import null_if_empty, normalize_text
from playlake.operators.joins import lookup_join
from playlake.plans.star import release_year
from playlake.scratch import materialize

# Grouping columns in fallback order, most informative first.
_GROUP_COLUMNS = ("artist_id", "artist_name")


def estimate_years(catalog: DataFrame) -> DataFrame:
    """Estimate each song's year as the mean by artist ID, falling back to name, then all songs.

    Every mean excludes the song's own year, so songs with a known year can validate the estimates.
    """
    songs = materialize(
        catalog.filter(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(
            F.max(release_year()).alias("known_year"),
            F.min(null_if_empty("artist_id")).alias("artist_id"),
            F.min(null_if_empty(normalize_text("artist_name"))).alias("artist_name"),
        )
    )
    year_stats = F.struct(
        F.sum("known_year").alias("years"), F.count("known_year").alias("songs")
    )
    with_stats = songs.withColumn("overall_tally", songs.agg(year_stats).scalar())
    for group in _GROUP_COLUMNS:
        group_stats = songs.groupBy(group).agg(year_stats.alias(f"{group}_tally"))
        with_stats = lookup_join(
            with_stats, group_stats, [group], "left", key_source=songs
        )
    means = (
        _leave_one_out_mean(F.col(f"{group}_tally"))
        for group in (*_GROUP_COLUMNS, "overall")
    )
    return with_stats.select(
        "song_id", "known_year", F.coalesce(*means).alias("estimated_year")
    )


def _leave_one_out_mean(year_stats: Column) -> Column:
    own_count = F.col("known_year").isNotNull().cast("int")
    return F.try_divide(
        year_stats.years - F.zeroifnull("known_year"), year_stats.songs - own_count
    )
