"""Readers for the input tables, each stored as `<name>.parquet` in one data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playlake import schemas
from playlake.sources.filesystem import join_path


def listen_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read app events with their file date, including late and duplicate events."""
    return _read(spark, data_dir, "listen_log", schemas.LISTEN_LOG)


def song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read catalog records. IDs and titles may be duplicated or missing."""
    return _read(spark, data_dir, "song_catalog", schemas.CATALOG_RECORD)


def catalog_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read catalog updates, delivered as one full record per file."""
    return _read(spark, data_dir, "catalog_updates", schemas.CATALOG_UPDATES)


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw log text, one row per line."""
    return _read(spark, data_dir, "log_lines", schemas.LOG_LINES)


def song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw catalog text, one row per file."""
    return _read(spark, data_dir, "song_files", schemas.SONG_FILES)


def _read(
    spark: SparkSession, data_dir: str, table_name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(
        join_path(data_dir, f"{table_name}.parquet")
    )
