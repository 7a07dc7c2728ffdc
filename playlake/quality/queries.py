"""Data quality jobs that run on a data directory. Any output is written to the shared folder."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.plans import star
from playlake.plans.events import filter_plays
from playlake.quality import acceptance, deliveries, profiles, raw_files
from playlake.schemas import LOG_RECORD
from playlake.scratch import materialize, new_folder, temporary_steps
from playlake.session import run_concurrently
from playlake.sources.inputs import (
    catalog_updates,
    listen_log,
    log_lines,
    song_catalog,
    song_files,
)

# Log files from this date onward are excluded from the older of two star schema versions.
OLD_VERSION_END = date(2019, 1, 1)


def source_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw files matched by each directory layout, and those no load would read."""
    return raw_files.file_inventory(
        song_files(spark, data_dir), log_lines(spark, data_dir)
    )


def log_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the log schema from all raw lines and flag drift from the declared schema."""
    return raw_files.detect_schema_drift(log_lines(spark, data_dir), LOG_RECORD)


def log_parse_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every raw log line and quarantine invalid lines with their original text."""
    return raw_files.split_log_lines(
        log_lines(spark, data_dir), new_folder(spark, "intake")
    )


def catalog_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw catalog file's rule violations and quarantine the invalid files."""
    output_dir = new_folder(spark, "intake")
    return raw_files.validate_catalog_files(song_files(spark, data_dir), output_dir)


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the log and of the catalog."""
    log_profile = profiles.profile_columns(listen_log(spark, data_dir), "listen_log")
    return log_profile.union(
        profiles.profile_columns(song_catalog(spark, data_dir), "song_catalog")
    )


def dimension_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing and duplicate keys in each dimension."""
    log = listen_log(spark, data_dir)
    catalog = song_catalog(spark, data_dir)
    audits = [
        profiles.audit_key(star.build_songs(catalog), star.SONGS.name, "song_id"),
        profiles.audit_key(star.build_artists(catalog), star.ARTISTS.name, "artist_id"),
        profiles.audit_key(star.build_users(log), star.USERS.name, "user_id"),
        profiles.audit_key(filter_plays(log), star.TIME.name, "ts"),
    ]
    return reduce(DataFrame.union, audits)


def daily_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each day's log delivery for missing, duplicate, late and null-timestamp rows."""
    return deliveries.audit_daily_files(listen_log(spark, data_dir))


def session_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost events from gaps in each session's item numbers."""
    return deliveries.find_sequence_gaps(listen_log(spark, data_dir))
