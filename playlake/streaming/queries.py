"""Queries that replay a data directory's stored log through the streaming jobs.

The log is replayed in several batches. The job stops after each batch and resumes from its
checkpoint in the shared directory. Each query returns the job's final table.
"""

from pyspark.sql import DataFrame, SparkSession

from playlake.operators.sizing import repartition_small_input
from playlake.scratch import new_folder
from playlake.sources.inputs import listen_log, song_catalog
from playlake.streaming.ingest import LiveSongplays, LogIngest
from playlake.streaming.job import StreamingJob
from playlake.streaming.journeys import ListeningSessionizer, UpgradeAttribution
from playlake.streaming.monitors import HourlyActivity, TrendingSongs, UserStates
from playlake.streaming.replay import replay_days, replay_files

BATCHES = 3


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the songplays fact table from the log, dropping duplicate plays."""
    job = LiveSongplays(spark, _job_folder(spark), song_catalog(spark, data_dir))
    return _replay_log(job, data_dir)


def stream_user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each user's current level and activity totals."""
    return _replay_log(UserStates(spark, _job_folder(spark)), data_dir)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, plays, errors and distinct users per hour and level."""
    return _replay_log(HourlyActivity(spark, _job_folder(spark)), data_dir)


def stream_listening_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's listening activity with a 30-minute inactivity gap."""
    return _replay_log(ListeningSessionizer(spark, _job_folder(spark)), data_dir)


def stream_trending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the five most played songs per 24-hour window, sliding every six hours."""
    return _replay_log(TrendingSongs(spark, _job_folder(spark)), data_dir)


def stream_upgrade_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join upgrade page views to the orders that follow within an hour."""
    return _replay_log(UpgradeAttribution(spark, _job_folder(spark)), data_dir)


def _job_folder(spark: SparkSession) -> str:
    return new_folder(spark, "stream")


def _replay_log(job: StreamingJob, data_dir: str) -> DataFrame:
    return replay_days(job, listen_log(job.spark, data_dir), BATCHES)
