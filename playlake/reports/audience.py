"""Audience reports: active users, listener profiles and cohort retention.

Events are pre-aggregated per user and day or week, so the date range bounds the rows per user.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.calendar import utc_day, week_start
from playlake.functions.text import all_non_empty
from playlake.operators.facets import count_facets
from playlake.operators.sequences import fill_missing_dates
from playlake.plans.events import (
    PAID,
    is_play,
    deduplicate_plays,
    filter_plays,
    user_rows,
)


def rolling_active_users(
    log: DataFrame, windows: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count new listeners per day and exact distinct listeners over each trailing window of days.

    An active day counts until the user's next active day or until it leaves the window. This
    avoids double counting, so distinct counts can be computed as running sums.
    """
    user_days = (
        user_rows(filter_plays(log))
        .select("user_id", utc_day("ts").alias("day"))
        .distinct()
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    intervals = user_days.select(
        "day",
        F.lead("day").over(user_window).alias("next_day"),
        F.lag("day").over(user_window).isNull().alias("is_new"),
    )
    # Emit one interval end per window size; the zero-day window marks the interval start.
    boundaries = intervals.withColumn("window", F.explode(F.lit([0, *windows])))
    window_days = F.col("window")
    daily = boundaries.groupBy(
        F.least("next_day", F.date_add("day", window_days)).alias("day")
    ).agg(
        F.count_if(window_days == 0).alias("started"),
        F.count_if((window_days == 0) & F.col("is_new")).alias("new_users"),
        *(F.count_if(window_days == days).alias(f"ended_{days}") for days in windows),
    )
    running_window = Window.orderBy("day")
    reverse_window = Window.orderBy(F.desc("day"))
    active_counts = (
        F.sum(F.col("started") - F.col(f"ended_{days}"))
        .over(running_window)
        .alias(f"users_{days}d")
        for days in windows
    )
    return (
        fill_missing_dates(daily, "day")
        .fillna(0)
        .select(
            "day",
            *active_counts,
            "new_users",
            F.sum("started").over(reverse_window).alias("to_come"),
        )
        .filter(F.col("to_come") > 0)
        .drop("to_come")
    )


def listener_profiles(log: DataFrame) -> DataFrame:
    """Compute each listener's play volume, activity metrics, paid share and top artist."""
    day = utc_day("ts").alias("day")
    plays = deduplicate_plays(
        user_rows(log),
        "user_id",
        "session_id",
        "artist",
        "level",
        day,
        length=F.max("length"),
    )
    facets = count_facets(
        plays,
        ["user_id"],
        {"day": ["day"], "session": ["session_id"], "artist": ["artist"]},
        F.sum(F.greatest("length", F.lit(0.0))).alias("seconds"),
        F.count_if(F.col("level") == PAID).alias("paid"),
    )

    def sum_over_days(col_name: str) -> Column:
        return F.sum(F.when(F.col("facet") == "day", F.col(col_name)))

    most_played = F.min(
        F.when(all_non_empty("artist"), F.struct(-F.col("count"), "artist"))
    )
    return facets.groupBy("user_id").agg(
        sum_over_days("count").alias("plays"),
        sum_over_days("seconds").alias("seconds"),
        F.count("session_id").alias("sessions"),
        F.count("day").cast("int").alias("active_days"),
        _longest_streak(F.collect_list("day")).alias("longest_streak"),
        (sum_over_days("paid") / sum_over_days("count")).alias("paid_share"),
        most_played.artist.alias("top_artist"),
    )


def _longest_streak(days: Column) -> Column:
    """Return the length of the longest run of consecutive days in an array of distinct dates."""

    def make_state(last: Column, current: Column, longest: Column) -> Column:
        return F.struct(
            last.alias("last"), current.alias("current"), longest.alias("longest")
        )

    def update_state(acc: Column, day: Column) -> Column:
        current = F.when(
            F.datediff(day, acc["last"]) == 1, acc["current"] + 1
        ).otherwise(1)
        return make_state(day, current, F.greatest(current, acc["longest"]))

    initial_state = make_state(F.lit(None).cast("date"), F.lit(0), F.lit(0))
    return F.aggregate(F.sort_array(days), initial_state, update_state)["longest"]


def weekly_retention(log: DataFrame) -> DataFrame:
    """Compute weekly listener retention for each registration-week cohort."""
    listening_week = F.when(is_play(), week_start("ts")).alias("week")
    users = (
        log.filter(all_non_empty("user_id"))
        .groupBy("user_id", listening_week)
        .agg(F.min("registration").alias("registration"))
        .groupBy("user_id")
        .agg(
            week_start(F.min("registration")).alias("cohort_week"),
            F.collect_list("week").alias("weeks"),
        )
        .filter(F.col("cohort_week").isNotNull())
    )
    # Append a null sentinel week for every user; its count is the cohort size.
    week = F.explode(F.array_append("weeks", F.lit(None).cast("date")))
    active_counts = (
        users.select("cohort_week", week.alias("week"))
        .groupBy("cohort_week", "week")
        .count()
    )
    return (
        active_counts.withColumn(
            "cohort_size", F.max("count").over(Window.partitionBy("cohort_week"))
        )
        .filter(F.col("week") >= F.col("cohort_week"))
        .select(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
            "cohort_size",
            F.col("count").alias("active_users"),
            (F.col("count") / F.col("cohort_size")).alias("retention"),
        )
    )
