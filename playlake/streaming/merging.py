"""Jobs that incrementally merge each micro-batch into a table whose older rows are finalized.

Spark's session windows and stream-stream outer joins emit a row only after the watermark passes it,
which takes days here, and they hold all rows for a key in one task. These jobs use streaming state
only for deduplication and do the rest with batch operators.
"""

from abc import abstractmethod
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.schemas import BIGINT, fields
from playlake.scratch import materialize
from playlake.sources.filesystem import join_path
from playlake.sources.parquet import Table, TableSpec
from playlake.sources.snapshots import SnapshotTable
from playlake.streaming.job import deduplicate_by_aggregation
from playlake.streaming.lateness import WATERMARK_MS, WatermarkedJob


class IncrementalMergeTable:
    """A table where each batch rewrites only the open (mutable) rows and appends finalized ones.

    Batch cost therefore scales with the rows within the watermark, not with the full history.
    Publishing the open rows commits a batch; finalized rows of an uncommitted batch are not read.
    """

    def __init__(self, spark: SparkSession, lake: str, spec: TableSpec):
        folder = join_path(lake, spec.name)
        finalized_spec = TableSpec(
            "settled", fields(*spec.schema, batch=BIGINT), ("batch",)
        )
        self._settled = Table(spark, folder, finalized_spec)
        self._open = SnapshotTable(spark, folder, replace(spec, name="open"))

    def finished_batches(self) -> int:
        """Return the number of committed batches, which is also the next batch ID."""
        return self._open.version()

    def open_rows(self) -> DataFrame:
        """Read the rows that later batches can still update."""
        return self._open.read()

    def read(self) -> DataFrame:
        """Read all committed rows, both finalized and open."""
        version = self.finished_batches()
        finalized_df = (
            self._settled.read().filter(F.col("batch") < version).drop("batch")
        )
        return finalized_df.unionByName(self._open.read(version))

    def store(self, finalized_df: DataFrame, open_df: DataFrame) -> None:
        """Commit the next batch, given its newly finalized rows and all rows that remain open."""
        batch_id = F.lit(self.finished_batches())
        self._settled.replace_partitions(finalized_df.withColumn("batch", batch_id))
        self._open.publish(open_df)


class IncrementalMergeJob(WatermarkedJob):
    """Merges each micro-batch with the open rows of an `IncrementalMergeTable`.

    Attributes:
        SPEC: The spec of the output table.
        REACH_MS: How long after its `row_time` a table row can change or affect a log row's result.
    """

    SPEC: TableSpec
    REACH_MS: int

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = IncrementalMergeTable(spark, folder, self.SPEC)

    @abstractmethod
    def relevant(self, log_df: DataFrame) -> DataFrame:
        """Select `event_time` and any other data the job needs. The result gets deduplicated."""

    @abstractmethod
    def merge(self, new_df: DataFrame, open_df: DataFrame) -> DataFrame:
        """Merge the new rows with the open rows and return the resulting table rows."""

    @abstractmethod
    def row_time(self) -> Column:
        """Return the latest `event_time` in a table row, in epoch milliseconds."""

    def changes(self, log_df: DataFrame) -> DataFrame:
        return deduplicate_by_aggregation(self.relevant(log_df))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < self.table.finished_batches():
            return
        merged_df = materialize(self.merge(batch_df, self.table.open_rows()))
        max_ts = merged_df.agg(F.max(self.row_time())).first()[0] or 0
        is_final = self.row_time() + self.REACH_MS < max_ts - WATERMARK_MS
        self.table.store(merged_df.filter(is_final), merged_df.filter(~is_final))
