"""Late data handling for jobs whose state is bounded by a watermark.

A row can be late relative to its file date, or its file can arrive after the watermark has passed.
Spark would drop such rows silently. Here they are unioned with the job's output in the same query,
so both share the same micro-batches, and are written to a side table.
"""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from playlake.functions.calendar import DAY_MS, floor_to
from playlake.plans.events import delay_days
from playlake.schemas import BIGINT, LISTEN_LOG, fields
from playlake.scratch import materialize
from playlake.session import run_concurrently
from playlake.sources.filesystem import list_child_names, create_marker, join_path
from playlake.sources.layouts import clustered
from playlake.sources.parquet import Table, TableSpec
from playlake.streaming.job import StreamingJob, batch_sink

MAX_DELAY_DAYS = 3
# If files arrive in date order, no on-time row is this far behind the maximum event time.
WATERMARK_MS = (MAX_DELAY_DAYS + 1) * DAY_MS

OFF_TIME_ROWS = TableSpec(
    "off_time_rows",
    fields(*LISTEN_LOG, batch=BIGINT),
    ("batch",),
    clustered("file_date"),
)


class WatermarkedJob(StreamingJob):
    """Processes the on-time rows of a log stream and routes all others to the `off_time` table.

    Attributes:
        STEP_MS: Event times are rounded down to a multiple of this interval.
    """

    STEP_MS = 1

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.off_time = Table(spark, folder, OFF_TIME_ROWS)

    @abstractmethod
    def changes(self, log_df: DataFrame) -> DataFrame:
        """Transform watermarked log rows into the rows to write, which must retain `event_time`."""

    @abstractmethod
    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a batch's changes. The same batch may be replayed after a restart."""

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        event_time = F.timestamp_millis(floor_to("ts", self.STEP_MS))
        on_time_df = stream_df.filter(is_on_time()).withColumn("event_time", event_time)
        changes_df = self.changes(
            on_time_df.withWatermark("event_time", f"{WATERMARK_MS} milliseconds")
        )
        changes_df = changes_df.select(F.unix_millis("event_time"), F.struct("*")).toDF(
            "time", "change"
        )
        log_df = stream_df.select(
            F.when(is_on_time(), F.unix_millis(event_time)), F.struct("*")
        )
        union_df = changes_df.unionByName(
            log_df.toDF("time", "log_row"), allowMissingColumns=True
        )
        return {"batches": batch_sink(union_df, self._sort_out)}

    def _sort_out(self, batch_df: DataFrame, batch_id: int) -> None:
        prev_max_time = self._newest_time(batch_id - 1)
        event_time = F.col("time")
        is_change = F.isnotnull("change")
        is_accepted = event_time.isNotNull()
        if prev_max_time is not None:
            is_accepted &= event_time > prev_max_time - WATERMARK_MS
        output_df = materialize(batch_df.filter(is_change == is_accepted))
        rejected_df = output_df.filter(~is_change).select(
            "log_row.*", F.lit(batch_id).alias("batch")
        )
        max_time_expr = F.greatest(F.max("time"), F.lit(prev_max_time))
        max_time, *_ = run_concurrently(
            self.spark,
            lambda: output_df.agg(max_time_expr).first()[0],
            lambda: self.off_time.replace_partitions(rejected_df),
            lambda: self.store(
                output_df.filter(is_change).select("change.*"), batch_id
            ),
        )
        if max_time != self._newest_time(batch_id):
            create_marker(
                self.spark, join_path(self._progress(batch_id), str(max_time))
            )

    def _newest_time(self, batch_id: int) -> int | None:
        """Return the maximum event time accepted up to and including the given batch."""
        return max(
            map(int, list_child_names(self.spark, self._progress(batch_id))),
            default=None,
        )

    def _progress(self, batch_id: int) -> str:
        return join_path(self.folder, "_newest_times", str(batch_id))


def is_on_time() -> Column:
    """Return whether a row arrived on its event date or at most `MAX_DELAY_DAYS` later."""
    return F.col("ts").isNotNull() & delay_days().between(0, MAX_DELAY_DAYS)
