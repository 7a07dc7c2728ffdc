"""Entry points that train and apply each model on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playlake.models import (
    forecast,
    recommendations,
    release_years,
    segments,
    user_outcomes,
)
from playlake.sources.inputs import listen_log, song_catalog

# Models are trained on rows before these dates; later rows are held out for evaluation.
CUTOFF = date(2019, 1, 1)
FORECAST_START = date(2019, 1, 21)


def song_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten unplayed titles to each listener."""
    return recommendations.recommend(listen_log(spark, data_dir), cutoff)


def upgrade_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Score free users by how likely they are to upgrade next month."""
    return user_outcomes.predict_upgrades(listen_log(spark, data_dir), cutoff)


def churn_risk(spark: SparkSession, data_dir: str, cutoff: date = CUTOFF) -> DataFrame:
    """Score last month's active users by how likely they are to churn next month."""
    return user_outcomes.predict_churn(listen_log(spark, data_dir), cutoff)


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into four segments by the time of day at which they listen."""
    return segments.segment_listeners(listen_log(spark, data_dir))


def release_year_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a leave-one-out estimate of every song's release year."""
    return release_years.estimate_years(song_catalog(spark, data_dir))


def hourly_plays_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_START
) -> DataFrame:
    """Return forecast and actual hourly play counts for one week."""
    return forecast.forecast_week(listen_log(spark, data_dir), first_day)
