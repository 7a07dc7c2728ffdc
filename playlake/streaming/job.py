"""Base class, deduplication helpers and sinks shared by all streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from playlake.functions.keys import salt
from playlake.scratch import temporary_steps
from playlake.session import session_settings
from playlake.sources.filesystem import join_path
from playlake.sources.parquet import Table

# Maximum number of tasks that the duplicates of one row are spread across.
DEDUP_SALT_BUCKETS = 1_024

# A query copies the session's settings at startup, so only one job may change them at a time.
_start_lock = Lock()


class StreamingJob(ABC):
    """A job that keeps its tables and checkpoints in one directory and resumes from it on restart.

    Its table is complete after every batch, without waiting for a watermark to close a window.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Build the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the result as of the last completed batch."""

    def start(
        self, stream_df: DataFrame, **trigger: str | bool
    ) -> list[StreamingQuery]:
        """Start the queries with a trigger, such as `processingTime="1 minute"`."""
        return [
            writer.trigger(**trigger)
            .option("checkpointLocation", join_path(self.folder, "_checkpoints", name))
            .start()
            for name, writer in self.writers(stream_df).items()
        ]

    def catch_up(
        self, stream_df: DataFrame, state_partitions: int | None = None
    ) -> None:
        """Process all available data, then stop.

        The state partition count is fixed on the first run and defaults to the shuffle partition
        count. Each state partition writes several files per batch, regardless of its size.
        """
        # A no-data batch would only evict state, which the next run does anyway.
        settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        with _start_lock, session_settings(self.spark, settings):
            queries = self.start(stream_df, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def deduplicate_by_aggregation(df: DataFrame) -> DataFrame:
    """Deduplicate a stream for `batch_sink`, emitting each row only in its first batch.

    Unlike `dropDuplicates`, this combines duplicates before the shuffle, so it stays parallel when
    one row dominates a batch. In a stream, `current_timestamp` returns the batch timestamp.
    """
    grouped = df.withColumn("_batch", F.current_timestamp()).groupBy(*df.columns)
    flagged_df = grouped.agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
    return flagged_df.filter("_is_new").drop("_is_new")


def deduplicate_with_salt(df: DataFrame) -> DataFrame:
    """Deduplicate a stream that is aggregated downstream.

    Spark allows only one aggregation here, which rules out `deduplicate_by_aggregation`.
    A salted first pass spreads the duplicates of a row across tasks to avoid skew.
    """
    return (
        df.withColumn("_salt", salt([], DEDUP_SALT_BUCKETS))
        .distinct()
        .drop("_salt")
        .distinct()
    )


def file_sink(df: DataFrame, table: Table) -> DataStreamWriter:
    """Build a writer that appends to `table` exactly once, using the file sink's commit log."""
    writer = (
        table.spec.arrange(df)
        .select(*table.spec.schema.names)
        .writeStream.format("parquet")
    )
    writer = writer.partitionBy(*table.spec.partition_by)
    return writer.options(path=table.path, compression=table.spec.compression)


def batch_sink(
    df: DataFrame, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch's new and updated rows to `write_batch`.

    The callback must evaluate every row so that the stream's state is committed. It must also be
    idempotent, because a batch can be replayed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        # Spark disables AQE to keep state partitioning fixed. The stateful part is already planned,
        # so re-enable it; otherwise every write would produce one file per shuffle partition.
        aqe_settings = {"spark.sql.adaptive.enabled": "true"}
        with session_settings(spark, aqe_settings), temporary_steps(spark):
            write_batch(batch_df, batch_id)

    return df.writeStream.outputMode("update").foreachBatch(process_batch)
