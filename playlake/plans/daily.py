"""Incremental updates to a lake between full loads, from daily log files and catalog updates."""

from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.calendar import epoch_ms, time_parts
from playlake.plans import incremental, maintenance, star, upserts
from playlake.scratch import materialize, temporary_steps
from playlake.session import run_concurrently
from playlake.sources import inputs
from playlake.sources.filesystem import join_path
from playlake.sources.parquet import Table
from playlake.sources.snapshots import SnapshotTable


class DailyTables(star.Star):
    """An incrementally loaded star schema, stored in the lake's `daily` directory.

    Its rows depend only on the input data, regardless of batching or redelivery. Unlike in a full
    load, `time` has one row per timestamp, and the fact table has extra columns to deduplicate
    redelivered plays. Snapshot tables also hold the current row for each user and song.
    """

    def __init__(self, spark: SparkSession, lake: str):
        daily_dir = join_path(lake, "daily")
        super().__init__(spark, daily_dir, songs_by_year=True)
        songplays_spec = replace(
            incremental.INCREMENTAL_SONGPLAYS, name=star.SONGPLAYS.name
        )
        self.songplays = Table(spark, daily_dir, songplays_spec)
        self.waiting_plays = SnapshotTable(spark, daily_dir, incremental.PENDING_PLAYS)
        self.current_users = SnapshotTable(spark, daily_dir, upserts.CURRENT_USERS)
        self.current_songs = SnapshotTable(spark, daily_dir, upserts.CURRENT_SONGS)

    def update(
        self, new_log: DataFrame, catalog: DataFrame, updates: DataFrame
    ) -> None:
        """Load new log rows, given the initial catalog and all of its `updates` to date.

        Plays whose title is in neither stay pending for a later run. Rerun after an interruption.
        """
        all_records = catalog.unionByName(updates.select(*catalog.columns))
        with temporary_steps(self.spark):
            run_concurrently(
                self.spark,
                *(partial(_create_or_recover, table) for table in self.tables)
            )
            records = materialize(incremental.match_records(catalog))
            run_concurrently(
                self.spark,
                lambda: incremental.load_new_files(self.songplays, new_log, records),
                lambda: incremental.append_unmatched_plays(
                    self.waiting_plays, new_log, catalog
                ),
                lambda: upserts.merge_users(self.current_users, new_log),
                lambda: self._update_songs(catalog, updates),
                lambda: self._update_time(new_log),
                lambda: _append_missing_rows(self.users, star.build_users(new_log)),
                lambda: _append_missing_rows(self.songs, star.build_songs(all_records)),
                lambda: _append_missing_rows(
                    self.artists, star.build_artists(all_records)
                ),
            )
        incremental.backfill(self.songplays, self.waiting_plays, updates)

    def update_from(
        self, data_dir: str, start_date: date | None, end_date: date | None
    ) -> None:
        """Run `update` on data that arrived in an inclusive date range; None means unbounded."""
        log = inputs.listen_log(self.spark, data_dir)
        updates = inputs.catalog_updates(self.spark, data_dir)
        if start_date:
            log = log.filter(F.col("file_date") >= start_date)
        if end_date:
            log = log.filter(F.col("file_date") <= end_date)
            cutoff = F.timestamp_millis(F.lit(epoch_ms(end_date + timedelta(days=1))))
            updates = updates.filter(F.col("delivered_at") < cutoff)
        self.update(log, inputs.song_catalog(self.spark, data_dir), updates)

    def monthly_balance(self) -> DataFrame:
        """Count directly matched fact rows, backfilled fact rows and pending plays per month."""
        songplays = self.songplays.read().withColumn(
            "is_recovered", F.isnotnull("matched_at")
        )
        pending = self.waiting_plays.read().withColumns(time_parts("ts"))
        is_recovered = F.col("is_recovered")
        return (
            songplays.select("year", "month", is_recovered)
            .union(pending.select("year", "month", F.lit(None)))
            .groupBy("year", "month")
            .agg(
                F.count_if(~is_recovered).alias("matched_rows"),
                F.count_if(is_recovered).alias("recovered_rows"),
                F.count_if(is_recovered.isNull()).alias("waiting_plays"),
            )
        )

    def _update_songs(self, catalog: DataFrame, updates: DataFrame) -> None:
        if not self.current_songs.exists():
            upserts.start_songs(self.current_songs, catalog)
        upserts.merge_songs(self.current_songs, updates)

    def _update_time(self, new_log: DataFrame) -> None:
        existing = incremental.prune_to_play_period(self.time.read(), new_log)
        self.time.append(
            star.distinct_times(new_log).join(existing, "start_time", "anti")
        )


def _create_or_recover(table: Table) -> None:
    """Create the table if it is missing; otherwise recover from any interrupted maintenance."""
    if table.exists():
        maintenance.recover(table)
    else:
        table.overwrite(table.read())


def _append_missing_rows(dimension: Table, df: DataFrame) -> None:
    dimension.append(df.subtract(dimension.read()))
