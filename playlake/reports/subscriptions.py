"""Subscription reports: free-to-paid conversion and subscriber counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.calendar import DAY_MS, HOUR_MS, utc_day
from playlake.operators.joins import lookup_join
from playlake.operators.sequences import (
    with_running_aggregates,
    fill_missing_dates,
    running_max,
    running_sum,
)
from playlake.plans.events import (
    FREE,
    PAID,
    UPGRADE_ORDER,
    UPGRADE_VIEW,
    is_play,
    deduplicate_plays,
    filter_plays,
    user_rows,
)
from playlake.scratch import materialize, materialize_all


def funnel_by_gender(log: DataFrame) -> DataFrame:
    """Count users by gender at each ordered step: free play, upgrade view, order, paid play."""
    events = user_rows(log)

    def get_play_ts(level: str) -> Column:
        return F.when(is_play() & (F.col("level") == level), F.col("ts"))

    users = (
        events.groupBy("user_id", "gender")
        .agg(
            F.min(get_play_ts(FREE)).alias("played"),
            F.max(get_play_ts(PAID)).alias("last_paid"),
        )
        .groupBy("user_id")
        .agg(
            F.min("gender").alias("gender"),
            F.min("played").alias("played"),
            F.max("last_paid").alias("last_paid"),
        )
        .filter(F.col("played").isNotNull())
    )
    funnel_events = events.filter(F.col("page").isin(UPGRADE_VIEW, UPGRADE_ORDER))
    users, funnel_events = materialize_all(
        users, funnel_events.select("user_id", "page", "ts").distinct()
    )
    viewed = _next_funnel_step(
        funnel_events, UPGRADE_VIEW, users.select("user_id", "played"), "viewed"
    )
    ordered = _next_funnel_step(funnel_events, UPGRADE_ORDER, viewed, "ordered")
    return (
        users.join(viewed, "user_id", "left")
        .join(ordered, "user_id", "left")
        .groupBy("gender")
        .agg(
            F.count("*").alias("free_listeners"),
            F.count("viewed").alias("viewed"),
            F.count("ordered").alias("submitted"),
            F.count_if(F.col("last_paid") > F.col("ordered")).alias("paid_listeners"),
            (F.avg(F.col("ordered") - F.col("played")) / HOUR_MS).alias(
                "mean_hours_to_submit"
            ),
        )
    )


def _next_funnel_step(
    events: DataFrame, page: str, prev_step: DataFrame, output_col: str
) -> DataFrame:
    """Return the timestamp of each user's first visit to `page` after the previous funnel step."""
    visits = events.filter(F.col("page") == page)
    return materialize(
        lookup_join(visits, prev_step.toDF("user_id", "since"), ["user_id"])
        .filter(F.col("ts") > F.col("since"))
        .groupBy("user_id")
        .agg(F.min("ts").alias(output_col))
    )


def daily_subscribers(log: DataFrame) -> DataFrame:
    """Count end-of-day free and paid users, carrying forward the last level of inactive users.

    Uses running sums of daily changes to avoid generating a row for each user's inactive days.
    """
    events = user_rows(log).filter(F.col("level").isin(FREE, PAID))
    is_paid_at_day_end = F.max(F.when(F.col("level") == PAID, F.col("ts"))).eqNullSafe(
        F.max("ts")
    )
    user_days = events.groupBy("user_id", utc_day("ts").alias("day")).agg(
        is_paid_at_day_end.alias("paid")
    )
    is_paid = F.col("paid")
    was_paid = F.col("was_paid")
    user_window = Window.partitionBy("user_id").orderBy("day")
    changes = (
        user_days.withColumn("was_paid", F.lag(is_paid).over(user_window))
        .groupBy("day")
        .agg(
            F.count_if(was_paid.isNull() & ~is_paid).alias("new_free"),
            F.count_if(was_paid.isNull() & is_paid).alias("new_paid"),
            F.count_if(~was_paid & is_paid).alias("upgrades"),
            F.count_if(was_paid & ~is_paid).alias("downgrades"),
        )
    )
    net_upgrades = F.col("upgrades") - F.col("downgrades")
    running_window = Window.orderBy("day")
    return (
        fill_missing_dates(changes, "day")
        .fillna(0)
        .select(
            "day",
            F.sum(F.col("new_free") - net_upgrades)
            .over(running_window)
            .alias("free_users"),
            F.sum(F.col("new_paid") + net_upgrades)
            .over(running_window)
            .alias("paid_users"),
            "upgrades",
            "downgrades",
        )
    )


def listening_before_upgrades(log: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Return the user's play count and last song in the lookback period before each upgrade order.

    To avoid a range join, marker rows for the start and end of the period are unioned with the
    user's plays. The play count is the difference between the running counts at the two markers.
    """
    events = user_rows(log)
    period_start = F.col("ordered") - lookback_days * DAY_MS
    orders = events.filter(F.col("page") == UPGRADE_ORDER)
    orders = materialize(
        orders.select("user_id", F.col("ts").alias("ordered")).distinct()
    )
    markers = orders.withColumn("ts", F.explode(F.array(period_start, "ordered")))
    period_days = F.explode(
        F.sequence(utc_day(period_start), utc_day("ordered"))
    ).alias("day")
    lookback_keys = materialize(orders.select("user_id", period_days).distinct())
    raw_plays = filter_plays(events).withColumn("day", utc_day("ts"))
    plays = deduplicate_plays(raw_plays, "user_id", "day", "ts", "song", "artist")
    plays = lookup_join(
        plays, lookback_keys, lookback_keys.columns, "semi", raw_plays
    ).drop("day")
    is_play_row = F.col("ordered").isNull()
    running_stats = with_running_aggregates(
        materialize(plays.unionByName(markers, allowMissingColumns=True)),
        ["user_id"],
        "ts",
        HOUR_MS,
        plays=running_sum(is_play_row.cast("int"), strict=True),
        latest=running_max(
            F.when(is_play_row, F.struct("ts", "song", "artist")), strict=True
        ),
    )
    sign = F.when(F.col("ts") == F.col("ordered"), 1).otherwise(-1)
    latest_in_period = F.when(F.col("latest.ts") >= period_start, F.col("latest"))
    return (
        running_stats.filter(~is_play_row)
        .groupBy("user_id", "ordered")
        .agg(
            F.max(latest_in_period).alias("latest"),
            F.sum(sign * F.col("plays")).alias("plays_before"),
        )
        .select(
            "user_id",
            F.timestamp_millis("ordered").alias("upgraded_at"),
            "latest.song",
            "latest.artist",
            F.timestamp_millis("latest.ts").alias("played_at"),
            "plays_before",
        )
    )
