"""Reports on unmatched plays and join fan-out caused by matching on title alone.

Plays and catalog records are aggregated by title before joining, so the fact table is never built.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.calendar import utc_day
from playlake.functions.text import all_non_empty
from playlake.operators.joins import lookup_join
from playlake.plans.events import listener, deduplicate_plays
from playlake.scratch import materialize


def daily_match_rates(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Reconcile the log with the fact table: daily counts of plays with zero, one or many matches."""
    play_counts = (
        deduplicate_plays(log, utc_day("ts").alias("day"), "song", copies=F.count("*"))
        .groupBy("day", "song")
        .agg(F.sum("copies").alias("log_rows"), F.count("*").alias("plays"))
    )
    title_counts = catalog.groupBy(F.col("title").alias("song")).agg(
        F.count("*").alias("records")
    )
    match_count = F.zeroifnull("records")

    def count_plays_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("plays")).otherwise(0))

    return (
        play_counts.join(title_counts, "song", "left")
        .groupBy("day")
        .agg(
            F.sum("log_rows").alias("log_rows"),
            F.sum("plays").alias("plays"),
            count_plays_if(match_count == 0).alias("unmatched"),
            count_plays_if(match_count == 1).alias("matched_once"),
            count_plays_if(match_count > 1).alias("multiplied"),
            F.sum(F.col("plays") * match_count).alias("fact_rows"),
            (count_plays_if(match_count > 0) / F.sum("plays")).alias("match_rate"),
        )
    )


def find_ambiguous_titles(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """List titles with multiple catalog records and the extra fact rows caused by join fan-out."""
    duplicate_titles = (
        catalog.filter(F.col("title").isNotNull())
        .groupBy("title")
        .agg(
            F.count("*").alias("catalog_rows"),
            F.count_distinct("song_id").alias("song_ids"),
            F.count_distinct("artist_id").alias("artist_ids"),
        )
        .filter(F.col("catalog_rows") > 1)
    )
    plays_by_title = (
        deduplicate_plays(log, F.col("song").alias("title")).groupBy("title").count()
    )
    play_count = F.zeroifnull("count")
    return duplicate_titles.join(plays_by_title, "title", "left").select(
        *duplicate_titles.columns,
        play_count.alias("plays"),
        (play_count * (F.col("catalog_rows") - 1)).alias("surplus_fact_rows"),
    )


def find_missing_songs(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """List played songs whose title is missing from the catalog, with play and listener counts."""
    track_stats = (
        deduplicate_plays(
            log.filter(all_non_empty("song")), "song", "artist", "ts", listener()
        )
        .groupBy("song", "artist")
        .agg(
            F.count("*").alias("plays"),
            F.count_distinct("listener").alias("listeners"),
            F.timestamp_millis(F.min("ts")).alias("first_played"),
            F.timestamp_millis(F.max("ts")).alias("last_played"),
        )
    )
    track_keys = log.select("song", "artist").distinct()
    catalog_titles = catalog.select(F.col("title").alias("song")).distinct()
    catalog_artists = catalog.select(
        F.col("artist_name").alias("artist"), F.lit(1).alias("known")
    ).distinct()
    unmatched_tracks = materialize(
        lookup_join(track_stats, catalog_titles, ["song"], "anti", track_keys)
    )
    return lookup_join(unmatched_tracks, catalog_artists, ["artist"], "left").select(
        *track_stats.columns, F.col("known").isNotNull().alias("artist_known")
    )
