"""Streaming metrics for user state, hourly activity and trending songs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from playlake.functions.calendar import DAY_MS, HOUR_MS, floor_to
from playlake.functions.keys import fingerprint
from playlake.functions.text import all_non_empty
from playlake.operators.ranking import max_row_per_key, top_per_group
from playlake.plans.events import (
    DOWNGRADE_ORDER,
    EVENT_KEY,
    PLAY_KEY,
    UPGRADE_ORDER,
    is_error,
    is_play,
    filter_plays,
    user_rows,
)
from playlake.schemas import BIGINT, INT, STRING, TIMESTAMP, fields
from playlake.sources.parquet import TableSpec
from playlake.sources.snapshots import SnapshotTable
from playlake.streaming.job import StreamingJob, batch_sink, deduplicate_with_salt
from playlake.streaming.merging import IncrementalMergeJob
from playlake.streaming.recent import RecentPlaysJob

USER_STATES = TableSpec(
    "user_states",
    fields(
        user_id=STRING,
        level=STRING,
        first_seen=TIMESTAMP,
        last_seen=TIMESTAMP,
        upgrades=BIGINT,
        downgrades=BIGINT,
        batch=BIGINT,
    ),
)
TRENDING_CHART = TableSpec(
    "trending_chart",
    fields(period_start=TIMESTAMP, position=INT, song=STRING, plays=BIGINT),
)


class UserStates(StreamingJob):
    """Tracks each user's latest level, first and last event times, and order counts.

    Events may arrive out of order and arbitrarily late, so there is no watermark. The state holds
    one row per user, plus one per order so that redelivered orders can be deduplicated.

    Each batch appends only the users it updated, and reads return the latest row per user.
    Superseded rows are removed by compaction every `compact_every` batches.
    """

    def __init__(self, spark: SparkSession, folder: str, compact_every: int = 100):
        super().__init__(spark, folder)
        self.table = SnapshotTable(spark, folder, USER_STATES)
        self.compact_every = compact_every

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        events_df = user_rows(stream_df)
        orders_df = events_df.filter(F.col("page").isin(UPGRADE_ORDER, DOWNGRADE_ORDER))
        unique_orders_df = deduplicate_with_salt(
            orders_df.select("user_id", "ts", "page")
        )
        timestamped_level = F.when(F.col("level").isNotNull(), F.struct("ts", "level"))
        states_df = (
            events_df.select("user_id", "ts", "level")
            .unionByName(unique_orders_df, allowMissingColumns=True)
            .groupBy("user_id")
            .agg(
                F.max(timestamped_level).level.alias("level"),
                F.timestamp_millis(F.min("ts")).alias("first_seen"),
                F.timestamp_millis(F.max("ts")).alias("last_seen"),
                F.count_if(F.col("page") == UPGRADE_ORDER).alias("upgrades"),
                F.count_if(F.col("page") == DOWNGRADE_ORDER).alias("downgrades"),
            )
        )
        return {"states": batch_sink(states_df, self._append)}

    def read(self) -> DataFrame:
        return self._latest().drop("batch")

    def _append(self, updates_df: DataFrame, batch_id: int) -> None:
        """Append updated user totals. Retrying a batch leaves each user's latest row unchanged."""
        self.table.append(updates_df.withColumn("batch", F.lit(batch_id)))
        if (batch_id + 1) % self.compact_every == 0:
            self.table.publish(self._latest())

    def _latest(self) -> DataFrame:
        return max_row_per_key(self.table.read(), ["user_id"], ["batch"])


class HourlyActivity(IncrementalMergeJob):
    """Counts events, plays, errors and exact distinct users per hour and level.

    An hour's users are never collected into a set. Each user is a separate key in the state store
    and is counted when first seen.
    """

    COUNTS = ("events", "plays", "errors", "users")
    SPEC = TableSpec(
        "hourly_figures",
        fields(hour_start=TIMESTAMP, level=STRING, **dict.fromkeys(COUNTS, BIGINT)),
    )
    STEP_MS = REACH_MS = HOUR_MS

    def relevant(self, log_df: DataFrame) -> DataFrame:
        def build_record(key_columns: Sequence[str], **conditions: Column) -> Column:
            flags = (
                conditions.get(name, F.lit(False)).alias(name) for name in self.COUNTS
            )
            return F.struct(*fingerprint(key_columns), *flags)

        # Explode each row into an event record and a user record, deduplicated independently.
        event = build_record(
            EVENT_KEY, events=F.lit(True), plays=is_play(), errors=is_error()
        )
        user = build_record(["user_id"], users=all_non_empty("user_id"))
        return log_df.select("event_time", "level", F.inline(F.array(event, user)))

    def merge(self, new_df: DataFrame, open_df: DataFrame) -> DataFrame:
        increments_df = new_df.groupBy("event_time", "level").agg(
            *map(F.count_if, self.COUNTS)
        )
        sums = (F.sum(name).alias(name) for name in self.COUNTS)
        return open_df.union(increments_df).groupBy("hour_start", "level").agg(*sums)

    def row_time(self) -> Column:
        return F.unix_millis("hour_start")

    def read(self) -> DataFrame:
        return self.table.read()


class TrendingSongs(RecentPlaysJob):
    """Tracks the most played songs per 24-hour window, sliding every six hours.

    Each batch recounts the windows containing its plays and merges their top songs into the chart.
    Counts only increase, so the larger count is the correct one, and an adjacent window that was
    only partially recounted keeps its stored ranking.
    """

    REACH_MS = DAY_MS

    def __init__(self, spark: SparkSession, folder: str, size: int = 5):
        super().__init__(spark, folder)
        self.table = SnapshotTable(spark, folder, TRENDING_CHART)
        self.size = size

    def changes(self, log_df: DataFrame) -> DataFrame:
        plays_df = filter_plays(log_df).filter(all_non_empty("song"))
        return plays_df.select("event_time", "song", *fingerprint(PLAY_KEY))

    def read(self) -> DataFrame:
        return self.table.read()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        super().store(batch_df.withColumn("ts", F.unix_millis("event_time")), batch_id)

    def add(self, plays_df: DataFrame, recent_df: DataFrame, batch_id: int) -> None:
        min_ts = plays_df.agg(F.min("ts")).first()[0]
        if min_ts is None:
            return
        lookback_df = recent_df.filter(F.col("ts") > min_ts - DAY_MS)
        counts_df = _count_plays_per_window(
            lookback_df.union(plays_df.select(*recent_df.columns)).distinct()
        )
        candidates_df = self._leaders(counts_df).unionByName(self.table.read())
        merged_df = candidates_df.groupBy("period_start", "song").agg(
            F.max("plays").alias("plays")
        )
        self.table.publish(self._leaders(merged_df))

    def _leaders(self, counts_df: DataFrame) -> DataFrame:
        return top_per_group(
            counts_df, ["period_start"], [F.desc("plays"), "song"], self.size
        )


def _count_plays_per_window(plays_df: DataFrame) -> DataFrame:
    """Count plays per six-hour bucket, then add each to its four windows after the last shuffle."""
    slide_ms = 6 * HOUR_MS
    buckets_df = plays_df.groupBy(
        floor_to("ts", slide_ms).alias("quarter"), "song"
    ).count()
    starts = (
        F.timestamp_millis(F.col("quarter") - offset)
        for offset in range(0, DAY_MS, slide_ms)
    )
    windows_df = buckets_df.repartition("song").withColumn(
        "period_start", F.explode(F.array(*starts))
    )
    return windows_df.groupBy("period_start", "song").agg(F.sum("count").alias("plays"))
