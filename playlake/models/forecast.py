"""Forecast one week of hourly play counts.

Each hour of the week is estimated by its exponentially weighted mean over earlier weeks. Hourly
means are noisy, so they are blended with a smoother seasonal profile: the weekday's total,
distributed by the average hour-of-day shares. Low, stable traffic favours slow decay and the
profile; high or growing traffic favours last week's hourly counts. The decay and blend weight are
therefore selected by backtesting on the preceding weeks.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.calendar import HOUR_MS, HOURS_PER_WEEK, WEEK_MS, epoch_ms
from playlake.operators.ranking import top_per_group
from playlake.plans.events import deduplicate_plays

# Weight of each week relative to the following week. At 0, only the latest week is used.
WEEKLY_DECAYS = [0.0, 0.5, 0.9]
# Weight of the hour-of-week mean in the blend; the seasonal profile gets the remainder.
HOURLY_BLEND_WEIGHTS = [0.25, 0.6, 1.0]
BACKTEST_WEEKS = 4

# Each run forecasts one `week` with one `decay`. Week 0 is the target; earlier weeks are backtests.
_BACKTEST_KEY = ("week", "decay")


def forecast_week(log: DataFrame, first_day: date) -> DataFrame:
    """Forecast 168 hours from `first_day` using earlier plays, and include the actual counts."""
    start_ms = epoch_ms(first_day)
    hour = F.floor((F.col("ts") - start_ms) / HOUR_MS).alias("hour")
    hourly_counts = (
        deduplicate_plays(log.filter(F.col("ts") < start_ms + WEEK_MS), hour)
        .groupBy("hour")
        .count()
    )
    abs_error = F.when(
        F.col("week") < 0, F.abs(F.col("forecast_plays") - F.col("actual_plays"))
    )
    total_error = F.sum(abs_error).over(Window.partitionBy("decay", "own_share"))
    candidates = (
        _blend_forecasts(_hour_of_week_means(hourly_counts))
        .withColumn("error", total_error)
        .filter(F.col("week") == 0)
    )
    return top_per_group(
        candidates, ["slot"], ["error", "decay", "own_share"], 1
    ).select(
        F.timestamp_millis(start_ms + F.col("slot") * HOUR_MS).alias("hour_start"),
        "forecast_plays",
        "actual_plays",
    )


def _hour_of_week_means(hourly_counts: DataFrame) -> DataFrame:
    """Compute the weighted historical `mean` and `actual_plays` per run and hour of the week."""
    weeks_ago = F.col("week") - F.floor(F.col("hour") / HOURS_PER_WEEK)
    weighted_count = F.col("count") * F.pow("decay", weeks_ago - 1)
    hour_of_week = F.pmod("hour", F.lit(HOURS_PER_WEEK)).alias("slot")
    sums = (
        _explode_backtests(hourly_counts)
        .groupBy(*_BACKTEST_KEY, hour_of_week)
        .agg(
            F.sum(F.when(weeks_ago > 0, weighted_count)).alias("weighted"),
            F.sum(F.when(weeks_ago == 0, F.col("count"))).alias("actual_plays"),
            F.max(weeks_ago).alias("weeks"),
        )
    )
    all_hours = hourly_counts.sparkSession.range(HOURS_PER_WEEK, numPartitions=1).toDF(
        "slot"
    )
    history_weeks = F.greatest(
        F.max("weeks").over(Window.partitionBy(*_BACKTEST_KEY)), F.lit(1)
    )
    total_weight = (1 - F.pow("decay", history_weeks)) / (1 - F.col("decay"))
    zero_filled = (
        _explode_backtests(all_hours)
        .join(sums, [*_BACKTEST_KEY, "slot"], "left")
        .fillna(0)
    )
    return zero_filled.withColumn("mean", F.col("weighted") / total_weight)


def _blend_forecasts(means: DataFrame) -> DataFrame:
    """Compute each row's `forecast_plays` for every candidate blend weight (`own_share`)."""

    def sum_over(*partition_cols: Column) -> Column:
        return F.sum("mean").over(Window.partitionBy(*_BACKTEST_KEY, *partition_cols))

    weekday = F.floor(F.col("slot") / 24)
    hour_of_day = F.col("slot") % 24
    profile = F.zeroifnull(
        F.try_divide(sum_over(weekday) * sum_over(hour_of_day), sum_over())
    )
    return (
        means.withColumn("pattern", profile)
        .withColumn("own_share", F.explode(F.lit(HOURLY_BLEND_WEIGHTS)))
        .withColumn(
            "forecast_plays", F.expr("own_share * mean + (1 - own_share) * pattern")
        )
    )


def _explode_backtests(df: DataFrame) -> DataFrame:
    weeks = F.explode(F.sequence(F.lit(-BACKTEST_WEEKS), F.lit(0)))
    return df.withColumn("week", weeks).withColumn(
        "decay", F.explode(F.lit(WEEKLY_DECAYS))
    )
