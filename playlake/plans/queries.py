"""End-to-end load and maintenance jobs that run on a data directory.

Each job writes to a new lake in the shared folder and returns the stored data. To write to your
own lake, call the underlying functions directly.
"""

from dataclasses import replace
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.plans import (
    erasure,
    extracts,
    history,
    incremental,
    maintenance,
    star,
)
from playlake.plans.daily import DailyTables
from playlake.scratch import materialize, new_folder
from playlake.sources.inputs import catalog_updates, listen_log, song_catalog
from playlake.sources.parquet import Table, TableSpec
from playlake.sources.snapshots import SnapshotTable

# Start dates of the second and third runs of an incremental job.
SECOND_RUN_DATE = date(2018, 12, 1)
THIRD_RUN_DATE = date(2019, 1, 1)
# Date of the initial November load, before some of its late rows had arrived.
FIRST_NOVEMBER_LOAD_DATE = date(2018, 12, 3)
# Start date of the second lake update, partway through the catalog deliveries.
SECOND_UPDATE_DATE = date(2019, 1, 16)
# Users with no activity on or after this date are erased.
ACTIVE_SINCE = date(2018, 12, 1)
# Number of start times each task holds in memory during a distinct count.
TIMESTAMPS_PER_TASK = 250_000


def songs_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the songs dimension."""
    return _write_songs(spark, data_dir).read()


def artists_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the artists dimension."""
    return _write_table(
        star.ARTISTS, star.build_artists(song_catalog(spark, data_dir))
    ).read()


def users_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the users dimension."""
    return _write_users(spark, data_dir).read()


def time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the time table."""
    return _write_time(spark, data_dir).read()


def time_dimension_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the time table, deduplicated by start time."""
    return _write_table(
        star.TIME, star.distinct_times(listen_log(spark, data_dir))
    ).read()


def songplays_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the songplays fact table."""
    return _write_songplays(spark, data_dir).read()


def songplays_artist_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table, joined on title and artist to avoid false title matches."""
    return _write_songplays(spark, data_dir, match_artist=True).read()


def songs_of_one_year(
    spark: SparkSession, data_dir: str, year: int = 1994
) -> DataFrame:
    """Write the songs dimension and read only the partitions for one release year."""
    return _write_songs(spark, data_dir).read_all(
        "song_id", "title", "duration", year=year
    )


def songplays_of_one_month(
    spark: SparkSession, data_dir: str, year: int = 2018, month: int = 11
) -> DataFrame:
    """Write the fact table and read only the partition for one month."""
    return _write_songplays(spark, data_dir).read(year=year, month=month)


def scan_parquet_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the users dimension and read it back with a file glob."""
    return _write_users(spark, data_dir).read_files("*.parquet")


def scan_glob_drops_partitions(
    spark: SparkSession, data_dir: str, year: int = 2018
) -> DataFrame:
    """Write the time table and read one year with a glob, omitting the partition columns."""
    return _write_time(spark, data_dir).read_files(f"year={year}/month=*/*.parquet")


def scan_glob_base_path(
    spark: SparkSession, data_dir: str, month: int = 11
) -> DataFrame:
    """Write the time table and read one month of every year with a glob, keeping all columns."""
    glob = f"year=*/month={month}/*.parquet"
    return _write_time(spark, data_dir).read_files(glob, with_partitions=True)


def partition_pruned_count(
    spark: SparkSession, data_dir: str, year: int = 2018
) -> DataFrame:
    """Write the time table and count one year's rows per month, using partition pruning."""
    time_df = _write_time(spark, data_dir).read().filter(F.col("year") == year)
    return time_df.groupBy("year", "month").agg(F.count("*").alias("row_count"))


def songplays_stable_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays joined to the songs dimension, with deterministic content-based ids."""
    return star.build_stable_songplays(
        listen_log(spark, data_dir), song_catalog(spark, data_dir)
    )


def songplays_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table with song, artist, user and time attributes, at the same grain."""
    return star.build_wide_songplays(
        listen_log(spark, data_dir), song_catalog(spark, data_dir)
    )


def songplays_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three batches, replay the last to simulate a restart, and return the fact table."""
    fact_table = Table(spark, _new_lake(spark), incremental.INCREMENTAL_SONGPLAYS)
    records = materialize(incremental.match_records(song_catalog(spark, data_dir)))
    batches = _split_into_runs(listen_log(spark, data_dir))
    for batch in [*batches, batches[-1]]:
        incremental.load_new_files(fact_table, batch, records)
    return fact_table.read().select(*star.SONGPLAYS.schema.names, "first_file_date")


def late_catalog_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store unmatched plays as pending; return the fact rows backfilled from catalog updates."""
    lake = _new_lake(spark)
    fact_table = Table(spark, lake, incremental.INCREMENTAL_SONGPLAYS)
    pending_table = SnapshotTable(spark, lake, incremental.PENDING_PLAYS)
    incremental.append_unmatched_plays(
        pending_table, listen_log(spark, data_dir), song_catalog(spark, data_dir)
    )
    incremental.backfill(fact_table, pending_table, catalog_updates(spark, data_dir))
    return fact_table.read().select(
        "start_time",
        "user_id",
        "level",
        "session_id",
        "song",
        "song_id",
        "artist_id",
        "matched_at",
    )


def daily_lake_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a lake twice; return each month's matched, backfilled and pending plays."""
    tables = DailyTables(spark, _new_lake(spark))
    tables.update_from(data_dir, None, SECOND_UPDATE_DATE - timedelta(days=1))
    tables.update_from(data_dir, SECOND_UPDATE_DATE, None)
    return tables.monthly_balance()


def time_month_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the time table in early December, reload November later, and count rows per day."""
    log = listen_log(spark, data_dir)
    time_table = _write_table(
        star.TIME,
        star.build_time(log.filter(F.col("file_date") < FIRST_NOVEMBER_LOAD_DATE)),
    )
    maintenance.reload_time_month(time_table, log, year=2018, month=11)
    return (
        time_table.read()
        .groupBy("year", "month", "day")
        .agg(F.count("*").alias("row_count"))
    )


def time_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a time table of daily files; return monthly row, timestamp and file statistics."""
    lake = _new_lake(spark)
    daily_df = star.build_time(listen_log(spark, data_dir), "file_date")
    Table(spark, lake, maintenance.TIME_BY_DELIVERY).overwrite(daily_df)
    time_table = Table(spark, lake, star.TIME)
    file_counts = maintenance.compact(time_table)
    # Repartition first, or the task reading a compacted file would hold all its distinct times.
    time_df = time_table.read()
    return (
        time_df.repartition(time_df.count() // TIMESTAMPS_PER_TASK + 1, "start_time")
        .groupBy(F.struct("year", "month").alias("partition"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("start_time").alias("distinct_times"),
            F.min("start_time").alias("first_time"),
            F.max("start_time").alias("last_time"),
        )
        .join(file_counts, "partition")
        .select("partition.*", "*")
        .drop("partition")
    )


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each user's free and paid periods."""
    return _write_table(
        history.LEVEL_HISTORY, history.build_level_history(listen_log(spark, data_dir))
    ).read()


def catalog_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each catalog update inserts a song, and which fields it changes."""
    return history.classify_catalog_changes(
        song_catalog(spark, data_dir), catalog_updates(spark, data_dir)
    )


def user_sample_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 10% user sample as a data directory; return the sampled users."""
    log = listen_log(spark, data_dir)
    catalog = song_catalog(spark, data_dir)
    return extracts.extract_users(log, catalog, new_folder(spark, "extract"))


def _new_lake(spark: SparkSession) -> str:
    return new_folder(spark, "lake")


def _new_star(spark: SparkSession) -> star.Star:
    return star.Star(spark, _new_lake(spark))


def _write_table(spec: TableSpec, df: DataFrame) -> Table:
    return Table(df.sparkSession, _new_lake(df.sparkSession), spec).overwrite(df)


def _write_songs(spark: SparkSession, data_dir: str) -> Table:
    return _write_table(star.SONGS, star.build_songs(song_catalog(spark, data_dir)))


def _write_users(spark: SparkSession, data_dir: str) -> Table:
    return _write_table(star.USERS, star.build_users(listen_log(spark, data_dir)))


def _write_time(spark: SparkSession, data_dir: str) -> Table:
    return _write_table(star.TIME, star.build_time(listen_log(spark, data_dir)))


def _write_songplays(
    spark: SparkSession, data_dir: str, match_artist: bool = False
) -> Table:
    log = listen_log(spark, data_dir)
    catalog = song_catalog(spark, data_dir)
    return _write_table(
        star.SONGPLAYS, star.build_songplays(log, catalog, match_artist)
    )


def _union_results(first_table: Table, second_table: Table) -> DataFrame:
    first_df, second_df = (
        table.read().select(F.lit(table.spec.name).alias("table_name"), "*")
        for table in (first_table, second_table)
    )
    return first_df.unionByName(second_df, allowMissingColumns=True)


def _count_rows_and_keys(table: Table) -> DataFrame:
    return table.read_all(table.spec.key).agg(
        F.lit(table.spec.name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.count_distinct(table.spec.key).alias("distinct_keys"),
    )


def _split_into_runs(log: DataFrame) -> list[DataFrame]:
    file_date = F.col("file_date")
    return [
        log.filter(file_date < SECOND_RUN_DATE),
        log.filter((file_date >= SECOND_RUN_DATE) & (file_date < THIRD_RUN_DATE)),
        log.filter(file_date >= THIRD_RUN_DATE),
    ]
