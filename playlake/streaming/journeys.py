"""Streaming jobs over each user's event history: sessionization and upgrade attribution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.calendar import HOUR_MS, MINUTE_MS, floor_to
from playlake.operators.sequences import with_running_aggregates, reverse_running_min
from playlake.plans.events import UPGRADE_ORDER, UPGRADE_VIEW, filter_plays, user_rows
from playlake.schemas import BIGINT, BOOLEAN, STRING, fields
from playlake.scratch import materialize
from playlake.sources.parquet import TableSpec
from playlake.streaming.merging import IncrementalMergeJob

MAX_INACTIVITY_MS = 30 * MINUTE_MS
ATTRIBUTION_WINDOW_MS = HOUR_MS


class ListeningSessionizer(IncrementalMergeJob):
    """Groups each user's plays into sessions that end after more than 30 minutes without a play."""

    SPEC = TableSpec(
        "spells", fields(user_id=STRING, first_ts=BIGINT, last_ts=BIGINT, plays=BIGINT)
    )
    REACH_MS = MAX_INACTIVITY_MS

    def relevant(self, log_df: DataFrame) -> DataFrame:
        return user_rows(filter_plays(log_df)).select("user_id", "ts", "event_time")

    def merge(self, new_df: DataFrame, open_df: DataFrame) -> DataFrame:
        # Plays in a 30-minute bucket share a session, so reduce to at most 48 rows per user-day.
        buckets_df = new_df.groupBy("user_id", floor_to("ts", MAX_INACTIVITY_MS)).agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("plays"),
        )
        user_window = Window.partitionBy("user_id").orderBy("first_ts")
        prev_end_ts = F.max("last_ts").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            open_df.union(buckets_df.select(*open_df.columns))
            .withColumn(
                "after_pause", F.col("first_ts") - prev_end_ts > MAX_INACTIVITY_MS
            )
            .withColumn("spell", F.count_if("after_pause").over(user_window))
            .groupBy("user_id", "spell")
            .agg(
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
                F.sum("plays").alias("plays"),
            )
        )

    def row_time(self) -> Column:
        return F.col("last_ts")

    def read(self) -> DataFrame:
        return self.table.read().select(
            "user_id",
            F.timestamp_millis("first_ts").alias("first_play"),
            F.timestamp_millis("last_ts").alias("last_play"),
            "plays",
        )


class UpgradeAttribution(IncrementalMergeJob):
    """Matches each upgrade page view to the user's first order within the following hour.

    Orders are stored alongside views because an order can arrive before its view.
    """

    SPEC = TableSpec(
        "upgrade_steps",
        fields(user_id=STRING, ts=BIGINT, is_order=BOOLEAN, order_ts=BIGINT),
    )
    REACH_MS = ATTRIBUTION_WINDOW_MS

    def relevant(self, log_df: DataFrame) -> DataFrame:
        is_order = (F.col("page") == UPGRADE_ORDER).alias("is_order")
        events_df = user_rows(log_df).filter(
            F.col("page").isin(UPGRADE_VIEW, UPGRADE_ORDER)
        )
        return events_df.select("user_id", "ts", is_order, "event_time")

    def merge(self, new_df: DataFrame, open_df: DataFrame) -> DataFrame:
        events_df = materialize(
            open_df.drop("order_ts").unionByName(new_df.drop("event_time"))
        )
        next_order = reverse_running_min(F.when(F.col("is_order"), F.col("ts")))
        paired_df = with_running_aggregates(
            events_df, ["user_id"], "ts", HOUR_MS, order_ts=next_order
        )
        is_in_window = F.col("order_ts") <= F.col("ts") + ATTRIBUTION_WINDOW_MS
        return paired_df.withColumn("order_ts", F.when(is_in_window, F.col("order_ts")))

    def row_time(self) -> Column:
        return F.col("ts")

    def read(self) -> DataFrame:
        views_df = self.table.read().filter(~F.col("is_order"))
        return views_df.select(
            "user_id",
            F.timestamp_millis("ts").alias("viewed_at"),
            F.timestamp_millis("order_ts").alias("submitted_at"),
            F.col("order_ts").isNotNull().alias("converted"),
        )
