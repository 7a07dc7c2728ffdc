"""Play rankings and shares by song, artist and release decade."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.calendar import month_start, week_start
from playlake.functions.text import all_non_empty
from playlake.operators.joins import lookup_join
from playlake.operators.ranking import number_rows, top_per_group, top_shares
from playlake.operators.sequences import with_running_aggregates, running_sum
from playlake.plans.events import listener, deduplicate_plays, play_counts_by_level
from playlake.plans.star import count_songplays, release_year
from playlake.scratch import materialize

SONGS_PER_CHUNK = 10_000


def weekly_chart(log: DataFrame, size: int = 20) -> DataFrame:
    """Return each week's top tracks by plays, then listeners, with their previous week's position.

    To avoid sorting a full week, the previous position is the count of tracks ranked at or above.
    """
    valid_events = log.filter(F.col("ts").isNotNull() & all_non_empty("song", "artist"))
    track_key = ["week_start", "song", "artist"]
    tracks = materialize(
        deduplicate_plays(
            valid_events,
            week_start("ts").alias("week_start"),
            "song",
            "artist",
            listener(),
        )
        .groupBy(*track_key)
        .agg(
            F.count("*").alias("plays"), F.count_distinct("listener").alias("listeners")
        )
    )
    sort_key = F.struct(-F.col("plays"), -F.col("listeners"), "song", "artist")
    # Safe to broadcast: the chart and the lookups derived from it have at most `size` rows per week.
    chart = materialize(top_per_group(tracks, ["week_start"], [sort_key], size))
    prev_keys = chart.select(F.date_sub("week_start", 7), "song", "artist").toDF(
        *track_key
    )
    prev_entries = tracks.join(F.broadcast(prev_keys), track_key).select(
        "week_start", sort_key.alias("entry")
    )
    prev_positions = (
        tracks.join(F.broadcast(prev_entries), "week_start")
        .filter(sort_key <= F.col("entry"))
        .groupBy(
            F.date_add("week_start", 7).alias("week_start"),
            "entry.song",
            "entry.artist",
        )
        .agg(F.count("*").cast("int").alias("previous_position"))
    )
    return chart.join(F.broadcast(prev_positions), track_key, "left").select(
        "week_start",
        "position",
        "song",
        "artist",
        "plays",
        "listeners",
        "previous_position",
    )


def local_artist_charts(log: DataFrame, catalog: DataFrame, size: int = 5) -> DataFrame:
    """Return the top artists per listener location by songplay count, with their share of plays."""
    valid_events = log.filter(all_non_empty("location"))
    valid_catalog = catalog.filter(all_non_empty("artist_id"))
    counts = count_songplays(
        valid_events, valid_catalog, by_play=["location"], by_record=["artist_id"]
    )
    return top_shares(counts, "location", "artist_id", "plays", size)


def monthly_artist_shares(log: DataFrame) -> DataFrame:
    """Compute each artist's monthly listening time, share and month-over-month change in plays."""
    valid_events = log.filter(
        F.col("ts").isNotNull() & all_non_empty("artist") & (F.col("length") > 0)
    )
    month = month_start("ts").alias("month_start")
    monthly = materialize(
        deduplicate_plays(
            valid_events, "artist", month, listener(), length=F.max("length")
        )
        .groupBy("artist", "month_start")
        .agg(
            F.count("*").alias("plays"),
            F.count_distinct("listener").alias("listeners"),
            F.sum("length").alias("seconds"),
        )
    )
    # Safe to broadcast: one row per calendar month.
    totals = monthly.groupBy("month_start").agg(F.sum("seconds").alias("all_seconds"))
    month_number = F.year("month_start") * 12 + F.month("month_start")
    prev_month_window = (
        Window.partitionBy("artist").orderBy(month_number).rangeBetween(-1, -1)
    )
    return monthly.join(F.broadcast(totals), "month_start").select(
        *monthly.columns,
        (F.col("seconds") / F.col("all_seconds")).alias("share"),
        (F.col("plays") - F.zeroifnull(F.sum("plays").over(prev_month_window))).alias(
            "plays_change"
        ),
    )


def demand_by_decade(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count catalog songs and songplays per release decade. Unknown years get a null decade."""
    measures = play_counts_by_level()
    title_plays = deduplicate_plays(log, F.col("song").alias("title"), "level").groupBy(
        "title"
    )
    title_plays = title_plays.agg(
        *(expr.alias(name) for name, expr in measures.items())
    )
    decade = (release_year() - release_year() % 10).alias("decade")
    catalog_songs = catalog.select("title", "song_id", decade)
    sum_exprs = [F.zeroifnull(F.sum(name)).alias(name) for name in measures]
    return (
        lookup_join(catalog_songs, title_plays, ["title"], "left")
        .groupBy("decade", "song_id")
        .agg(*sum_exprs)
        .groupBy("decade")
        .agg(
            F.count("song_id").alias("songs"),
            F.count(F.when(F.col("plays") > 0, F.col("song_id"))).alias("played_songs"),
            *sum_exprs,
        )
    )


def long_tail(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rank every song by songplay count, with the cumulative share of plays."""
    title_plays = (
        deduplicate_plays(log, F.col("song").alias("title")).groupBy("title").count()
    )
    catalog_songs = catalog.filter(F.col("song_id").isNotNull()).select(
        "title", "song_id"
    )
    songs = (
        lookup_join(catalog_songs, title_plays, ["title"], "left")
        .groupBy("song_id")
        .agg(F.zeroifnull(F.sum("count")).alias("plays"))
    )
    ranked = number_rows(songs.orderBy(F.desc("plays"), "song_id"), "position")
    running_totals = with_running_aggregates(
        ranked, [], "position", SONGS_PER_CHUNK, so_far=running_sum("plays")
    )
    share = F.try_divide("so_far", ranked.agg(F.sum("plays")).scalar())
    return running_totals.select(*ranked.columns, share.alias("cumulative_share"))
