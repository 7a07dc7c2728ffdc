"""Traffic reports: usage by hour and platform, and peak concurrency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.calendar import (
    DAY_MS,
    HOUR_MS,
    HOURS_PER_WEEK,
    SECOND_MS,
    floor_to,
    utc_hour,
    utc_weekday,
)
from playlake.functions.text import all_non_empty
from playlake.plans.events import (
    is_error,
    is_play,
    listener,
    deduplicate_events,
    deduplicate_plays,
    play_counts_by_level,
)

# Match order matters: Android user agents contain "Linux", and mobile ones may name a desktop OS.
PLATFORMS = ("iPhone", "iPad", "Android", "Windows", "Macintosh", "Linux")


def plays_by_hour_of_week(log: DataFrame) -> DataFrame:
    """Count plays and listeners for each of the week's 168 hours, including hours with no plays."""
    hour_of_week = ((utc_weekday("ts") - 1) * 24 + utc_hour("ts")).alias("id")
    measures = {**play_counts_by_level(), "listeners": F.count_distinct("listener")}
    hourly_counts = (
        deduplicate_plays(
            log.filter(F.col("ts").isNotNull()), hour_of_week, "level", listener()
        )
        .groupBy("id")
        .agg(*(expr.alias(name) for name, expr in measures.items()))
    )
    all_hours = log.sparkSession.range(HOURS_PER_WEEK, numPartitions=1)
    return all_hours.join(hourly_counts, "id", "left").select(
        (F.col("id") / 24 + 1).cast("int").alias("weekday"),
        (F.col("id") % 24).cast("int").alias("hour"),
        *(F.zeroifnull(name).alias(name) for name in measures),
    )


def usage_by_platform(log: DataFrame) -> DataFrame:
    """Compute event, play and user counts and error rate per platform and subscription level."""
    matches = (F.when(F.col("user_agent").contains(name), name) for name in PLATFORMS)
    platform = F.coalesce(
        *matches, F.when(all_non_empty("user_agent"), "other").otherwise("unknown")
    )
    return (
        deduplicate_events(
            log, platform.alias("platform"), "level", "page", "status", listener()
        )
        .groupBy("platform", "level")
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_play()).alias("plays"),
            F.count_distinct("listener").alias("users"),
            (F.count_if(is_error()) / F.count("*")).alias("error_rate"),
        )
    )


def hourly_peak_concurrency(log: DataFrame) -> DataFrame:
    """Find the peak number of concurrent plays in each hour and when it is first reached.

    Lengths are floored to whole seconds; plays under a second or over a day are dropped as invalid.
    """
    plays = deduplicate_plays(
        log.filter(F.col("ts").isNotNull()), "ts", length=F.max("length")
    )
    plays = plays.filter(F.col("length").between(1, DAY_MS // SECOND_MS))
    start = F.col("ts")
    end = F.col("ts") + F.floor("length") * SECOND_MS
    # Split plays at hour boundaries so each hour is summed independently. There is at most one
    # row per millisecond, which keeps each window partition small enough for a single task.
    hours = F.explode(F.sequence(floor_to(start, HOUR_MS), end - 1, F.lit(HOUR_MS)))
    boundaries = F.posexplode(F.array(F.greatest(start, "hour"), end)).alias(
        "is_end", "instant"
    )
    deltas = (
        plays.withColumn("hour", hours)
        .select("hour", boundaries)
        .filter(F.col("instant") < F.col("hour") + HOUR_MS)
        .groupBy("hour", "instant")
        .agg(F.sum(1 - 2 * F.col("is_end")).alias("change"))
    )
    concurrent_plays = F.sum("change").over(
        Window.partitionBy("hour").orderBy("instant")
    )
    first_peak = F.min(F.struct(-F.col("running"), "instant")).instant
    return (
        deltas.withColumn("running", concurrent_plays)
        .groupBy("hour")
        .agg(
            F.max("running").alias("peak_plays"),
            F.timestamp_millis(first_peak).alias("peak_at"),
        )
        .select(F.timestamp_millis("hour").alias("hour_start"), "peak_plays", "peak_at")
    )
