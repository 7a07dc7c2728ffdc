"""Backfill a streaming job's tables by replaying a stored table through it.

The source table is not copied. The job streams a manifest with one entry per partition, such as a
day, and each batch reads the rows of those partitions in place. The manifest also tracks which
partitions have been processed, so call again to resume after a stop or to pick up new partitions.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators.sizing import shuffle_tasks
from playlake.schemas import BIGINT, fields
from playlake.scratch import materialize, temporary_steps
from playlake.sources.filesystem import join_path
from playlake.sources.parquet import Table, TableSpec
from playlake.sources.snapshots import Ledger
from playlake.streaming.job import StreamingJob

# A batch's manifest entries are broadcast, so partitions beyond this limit go into extra batches.
MAX_PARTS_PER_BATCH = 100_000


def replay_days(job: StreamingJob, log_df: DataFrame, batches: int) -> DataFrame:
    """Replay unprocessed days in consecutive `file_date` ranges and return the job's result."""
    return _replay(job, log_df, "file_date", batches)


def replay_files(job: StreamingJob, lines_df: DataFrame, batches: int) -> DataFrame:
    """Replay the lines of unprocessed files in `file_path` ranges and return the job's result."""
    return _replay(job, lines_df, "file_path", batches)


def _replay(
    job: StreamingJob, source_df: DataFrame, partition_col: str, batches: int
) -> DataFrame:
    """Finish any interrupted batch, then register and process the other partitions in batches."""
    manifest_schema = fields(
        part=source_df.schema[partition_col].dataType, batch=BIGINT
    )
    manifest = Table(job.spark, job.folder, TableSpec("notices", manifest_schema))
    commit_log = Ledger(job.spark, join_path(job.folder, "_replayed"))

    def process_pending_batch() -> None:
        batch_id = commit_log.last()
        entries_df = manifest.read().filter(F.col("batch") == batch_id)
        lower_bound, upper_bound = entries_df.agg(F.min("part"), F.max("part")).first()
        if lower_bound is not None:
            manifest_stream = job.spark.readStream.schema(manifest_schema).parquet(
                manifest.path
            )
            # The range filter lets the scan prune the other partitions.
            pruned_df = source_df.filter(
                F.col(partition_col).between(lower_bound, upper_bound)
            )
            stream_df = pruned_df.join(
                F.broadcast(manifest_stream.select(F.col("part").alias(partition_col))),
                partition_col,
            )
            job.catch_up(stream_df, state_partitions=shuffle_tasks(source_df))
            commit_log.record(batch_id + 1)

    if manifest.exists():
        process_pending_batch()
    with temporary_steps(job.spark):
        partitions_df = (
            source_df.select(F.col(partition_col).alias("part")).dropna().distinct()
        )
        pending_df = materialize(partitions_df.join(manifest.read(), "part", "anti"))
        pending_count = pending_df.count()
        batch_size = min(math.ceil(pending_count / batches), MAX_PARTS_PER_BATCH) or 1
        for offset in range(0, pending_count, batch_size):
            # Write a single file so that the batch is registered atomically.
            batch_df = (
                pending_df.orderBy("part").offset(offset).limit(batch_size).coalesce(1)
            )
            manifest.append(batch_df.withColumn("batch", F.lit(commit_log.last())))
            process_pending_batch()
    return job.read()
