"""Streaming ingestion of raw log lines into a typed table, and of plays into the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from playlake.functions.keys import FINGERPRINT_COLUMNS, fingerprint
from playlake.plans import incremental
from playlake.plans.events import PLAY_KEY, is_play, filter_plays
from playlake.plans.star import SONGPLAYS
from playlake.schemas import LOG_EVENT, LOG_RECORD, STRING, fields
from playlake.sources.filesystem import join_path
from playlake.sources.json_text import BLANK, is_readable, parse_records
from playlake.sources.parquet import Table, TableSpec
from playlake.sources.snapshots import Ledger
from playlake.streaming.job import StreamingJob, file_sink
from playlake.streaming.recent import RecentPlaysJob

LOADED, QUARANTINED = "loaded", "quarantined"

INGESTED_LINES = TableSpec(
    "lines",
    fields(*LOG_EVENT, file_path=STRING, body=STRING, outcome=STRING),
    partition_by=("outcome",),
)


class LogIngest(StreamingJob):
    """Parses a stream of `file_path` and `body` rows and writes every line exactly once.

    Typed events and quarantined lines are partitions of the same sink, so each line is parsed once
    and both outputs are committed together.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.lines = Table(spark, folder, INGESTED_LINES)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        outcome = F.when(is_readable(), LOADED).when(F.col("verdict") == BLANK, BLANK)
        classified_df = (
            parse_records(stream_df, LOG_RECORD)
            .withColumn("outcome", outcome.otherwise(QUARANTINED))
            .withColumn("body", F.when(F.col("outcome") == QUARANTINED, F.col("body")))
        )
        return {"lines": file_sink(classified_df, self.lines)}

    def events(self) -> DataFrame:
        """Read the typed events as a `listen_log`, parsing `file_date` from each file name."""
        file_date = F.regexp_extract(
            "file_path", r"(\d{4}-\d\d-\d\d)[^/]*$", 1
        ).try_cast("date")
        loaded_df = self.lines.read().filter(F.col("outcome") == LOADED)
        return loaded_df.select(*LOG_EVENT.names, file_date.alias("file_date"))

    def quarantine(self) -> DataFrame:
        """Read the lines that could not be parsed as a single JSON object."""
        return (
            self.lines.read()
            .filter(F.col("outcome") == QUARANTINED)
            .select("file_path", "body")
        )

    def read(self) -> DataFrame:
        """Return each file's line counts by outcome, play count and event time range."""
        outcomes = (LOADED, QUARANTINED, BLANK)
        lines_by_file = self.lines.read().groupBy("file_path")
        return lines_by_file.agg(
            *(
                F.count_if(F.col("outcome") == outcome).alias(outcome)
                for outcome in outcomes
            ),
            F.count_if(is_play()).alias("plays"),
            F.timestamp_millis(F.min("ts")).alias("first_time"),
            F.timestamp_millis(F.max("ts")).alias("last_time"),
        )


class LiveSongplays(RecentPlaysJob):
    """Matches a log stream's on-time plays to a static catalog and appends them to the fact table.

    Plays are deduplicated against recent history, bounded by the watermark. Rows that are not on
    time go to `off_time` and can be backfilled with `plans.incremental.load_new_files`.
    """

    def __init__(self, spark: SparkSession, folder: str, catalog: DataFrame):
        super().__init__(spark, folder)
        self.fact = Table(spark, folder, incremental.INCREMENTAL_SONGPLAYS)
        lookup_table = Table(spark, folder, incremental.MATCH_RECORDS)
        self._records = lookup_table.overwrite(
            incremental.match_records(catalog)
        ).read()
        self._batches_begun = Ledger(spark, join_path(folder, "_batches_begun"))

    def changes(self, log_df: DataFrame) -> DataFrame:
        return filter_plays(log_df).select(*PLAY_KEY, "event_time").drop("ts")

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        plays_df = changes_df.withColumn("ts", F.unix_millis("event_time"))
        super().store(plays_df.select(*PLAY_KEY, *fingerprint(PLAY_KEY)), batch_id)

    def add(self, plays_df: DataFrame, history_df: DataFrame, batch_id: int) -> None:
        # Only a retried batch can already have rows in the fact table.
        is_first_attempt = self._batches_begun.last() <= batch_id
        if is_first_attempt:
            self._batches_begun.record(batch_id + 1)
        new_plays_df = _drop_seen_plays(plays_df, history_df).select(*PLAY_KEY)
        matches_df = incremental.match_plays(new_plays_df, self._records, plays_df)
        incremental.append_matches(
            self.fact, matches_df, plays_df, all_new=is_first_attempt
        )

    def read(self) -> DataFrame:
        return self.fact.read().select(*SONGPLAYS.schema.names)


def _drop_seen_plays(plays_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Drop plays seen in earlier batches. Plays newer than all of those skip the anti join."""
    max_seen_ts = history_df.agg(F.max("ts")).first()[0]
    if max_seen_ts is None:
        return plays_df
    late_df = plays_df.filter(F.col("ts") <= max_seen_ts).join(
        history_df, list(FINGERPRINT_COLUMNS), "anti"
    )
    return plays_df.filter(F.col("ts") > max_seen_ts).unionByName(late_df)
