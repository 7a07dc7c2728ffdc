"""Table maintenance: monthly reloads, small-file compaction, and in-place rewrites."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.calendar import add_months, in_time_range
from playlake.operators.joins import lookup_join
from playlake.operators.ranking import number_rows
from playlake.plans.star import TIME, build_time
from playlake.schemas import BIGINT, DATE, fields
from playlake.scratch import materialize
from playlake.session import session_settings
from playlake.sources.filesystem import join_path
from playlake.sources.layouts import range_partitioned
from playlake.sources.parquet import Table, TableSpec, empty_dataframe
from playlake.sources.snapshots import Ledger

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Without concurrent output writers, each task sorts its rows by partition before writing. Skip the
# sort: a compaction task writes one partition, and its rows are far larger in memory than on disk.
_WRITE_UNSORTED = {"spark.sql.maxConcurrentOutputFileWriters": "2"}

# The time table as written by daily loads: each month has separate files per delivery date.
TIME_BY_DELIVERY = replace(
    TIME,
    schema=fields(*TIME.schema, file_date=DATE),
    partition_by=(*TIME.partition_by, "file_date"),
    layout=range_partitioned("file_date", "start_time"),
)


def reload_time_month(time_table: Table, log: DataFrame, year: int, month: int) -> None:
    """Rebuild one month of the time table from the log to include late-arriving rows.

    If the log has no plays in that month, the existing partition is left unchanged.
    """
    month_start = date(year, month, 1)
    time_table.replace_partitions(
        build_time(
            log.filter(in_time_range("ts", month_start, add_months(month_start, 1)))
        )
    )


def compact(table: Table, file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact each partition into files of about `file_bytes`, or a single file if it is smaller.

    Returns each `partition`, as a struct, with `files_before` and `files_after`. A partition is
    skipped unless it has nested files or multiple files under half the target size. Partitions are
    backed up before being overwritten, so after an interruption the next call, or `recover`,
    restores any missing rows.
    """
    recover(table)
    partition = F.struct(*table.spec.partition_by).alias("partition")
    partition_window = Window.partitionBy("partition")
    byte_offset = F.sum("file_size").over(
        partition_window.orderBy("file_path")
    ) - F.col("file_size")
    # Always flatten a partition's subdirectories, since a table cannot mix directory depths.
    is_nested = ~F.col("file_path").rlike(
        f"/{table.spec.partition_by[-1]}=[^/]*/[^/]*$"
    )
    files = table.files().select(partition, "file_path", "file_size")
    files = materialize(files.withColumn("piece", F.floor(byte_offset / file_bytes)))
    has_small_files = F.count_if(F.col("file_size") < file_bytes / 2) > 1
    needs_compaction = has_small_files & (
        F.count_distinct("piece") < F.count("*")
    ) | F.bool_or(is_nested)
    stats_before = files.groupBy("partition").agg(
        F.count("*").alias("files_before"), needs_compaction.alias("due")
    )
    files_to_compact = materialize(
        files.join(stats_before.filter("due"), "partition", "semi")
    )
    if not files_to_compact.isEmpty():
        _compact_files(table, files_to_compact)
    stats_after = (
        table.files().groupBy(partition).agg(F.count("*").alias("files_after"))
    )
    return stats_before.drop("due").join(stats_after, "partition")


def rewrite(table: Table, df: DataFrame) -> None:
    """Overwrite the partitions present in `df`, which may be derived from the table itself.

    An unpartitioned table is fully overwritten. The rows are staged outside the table first, so
    `recover` can complete an interrupted rewrite. Call `recover` before reading the table.
    """
    ledger = _rewrite_ledger(table)
    step = ledger.last()
    if step % 2:
        raise RuntimeError(f"Recover {table.path} first: its last rewrite was stopped")
    _staging_table(table).overwrite(df)
    ledger.record(step + 1)
    finish_rewrite(table)


def finish_rewrite(table: Table) -> None:
    """Commit any pending rewrite to the table, then truncate the staging table."""
    ledger = _rewrite_ledger(table)
    staging = _staging_table(table)
    step = ledger.last()
    if step % 2:
        table.replace_partitions(staging.read())
        ledger.record(step + 1)
    _truncate(staging)


def recover(table: Table) -> None:
    """Recover from an interrupted compaction or rewrite, and clear the backup and staging data."""
    ledger = _compaction_ledger(table)
    backup = _backup_table(table)
    step = ledger.last()
    if step % 2:
        table.append(backup.read().drop("task").exceptAll(table.read()))
        ledger.record(step + 1)
    _truncate(backup)
    finish_rewrite(table)


def _compact_files(table: Table, files: DataFrame) -> None:
    """Rewrite the partitions containing `files`, with one task and one output file per `piece`."""
    file_groups = number_rows(files.select("partition", "piece").distinct(), "task")
    file_tasks = files.join(file_groups, ["partition", "piece"]).select(
        "file_path", "task"
    )
    # Collecting one hash per partition is safe: Spark's file index already holds every partition.
    partition_hashes, num_tasks = file_groups.agg(
        F.collect_set(F.xxhash64("partition")), F.count("*")
    ).first()
    df = table.read().filter(
        F.xxhash64(*table.spec.partition_by).isin(partition_hashes)
    )
    df = lookup_join(df.select("*", "_metadata.file_path"), file_tasks, ["file_path"])

    def repartition_by_task(backup_df: DataFrame) -> DataFrame:
        return backup_df.repartitionById(num_tasks, (F.col("task") - 1).cast("int"))

    ledger = _compaction_ledger(table)
    step = ledger.last() + 1
    backup = _backup_table(table).overwrite(df)
    ledger.record(step)
    with session_settings(table.spark, _WRITE_UNSORTED):
        table.replace_partitions(backup.read(), repartition_by_task)
    ledger.record(step + 1)
    _truncate(backup)


def _truncate(table: Table) -> None:
    if table.work_folders() or not table.read().isEmpty():
        table.overwrite(empty_dataframe(table.spark, table.spec.schema))


def _compaction_ledger(table: Table) -> Ledger:
    """Return the compaction ledger (odd step: backup complete; even step: backup not needed)."""
    return Ledger(table.spark, join_path(table.path, "_compaction", "steps"))


def _backup_table(table: Table) -> Table:
    spec = TableSpec(
        "backup", fields(*table.spec.schema, task=BIGINT), compression="snappy"
    )
    return Table(table.spark, join_path(table.path, "_compaction"), spec)


def _rewrite_ledger(table: Table) -> Ledger:
    """Return the rewrite ledger (odd step: rows fully staged; even step: rows committed)."""
    return Ledger(table.spark, join_path(_rewrite_folder(table), "steps"))


def _staging_table(table: Table) -> Table:
    spec = TableSpec("pending", table.spec.schema, compression="snappy")
    return Table(table.spark, _rewrite_folder(table), spec)


def _rewrite_folder(table: Table) -> str:
    """Return a path outside the table, as overwriting an unpartitioned table clears its folder."""
    return join_path(table.lake, "_rewrites", table.spec.name)
