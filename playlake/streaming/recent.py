"""Jobs that keep recent plays in a table instead of the streaming state store.

The state store would hold every play of a batch in executor memory, regardless of its age. The
table retains only the plays that later batches may still need.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.keys import FINGERPRINT_COLUMNS
from playlake.schemas import BIGINT, STRING, fields
from playlake.sources.parquet import TableSpec
from playlake.sources.snapshots import SnapshotTable
from playlake.streaming.lateness import WATERMARK_MS, WatermarkedJob

RECENT_PLAYS = TableSpec(
    "recent_plays",
    fields(ts=BIGINT, song=STRING, **dict.fromkeys(FINGERPRINT_COLUMNS, BIGINT)),
    compression="snappy",
)


class RecentPlaysJob(WatermarkedJob):
    """Passes each batch of plays to `add`, along with the recent plays from earlier batches.

    Attributes:
        REACH_MS: How far behind the watermark plays are retained.
    """

    REACH_MS = 0

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.recent = SnapshotTable(spark, folder, RECENT_PLAYS)

    @abstractmethod
    def add(self, plays_df: DataFrame, recent_df: DataFrame, batch_id: int) -> None:
        """Write a batch of plays. It may contain duplicates and may be retried after a restart."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch, which must include all columns of `RECENT_PLAYS`."""
        if batch_id < self.recent.version():
            return
        recent_df = self.recent.read()
        self.add(batch_df, recent_df, batch_id)
        combined_df = recent_df.union(batch_df.select(*recent_df.columns))
        max_ts = combined_df.agg(F.max("ts")).first()[0] or 0
        retained_df = combined_df.filter(
            F.col("ts") >= max_ts - WATERMARK_MS - self.REACH_MS
        )
        self.recent.publish(retained_df.distinct())
