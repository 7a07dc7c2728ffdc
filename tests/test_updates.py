"""Tests that table update jobs preserve unaffected data and recover from failures."""

from datetime import date
from pathlib import Path

import pytest

from playlake.plans import extracts, incremental, maintenance, star
from playlake.plans.daily import DailyTables
from playlake.sources import inputs
from playlake.sources.parquet import Table
from playlake.sources.snapshots import Ledger, SnapshotTable
from tests.compare import data_files, collect_sorted_rows
from tests.rows import (
    NOON_MS,
    make_catalog,
    make_delivery,
    make_event,
    make_log,
    to_epoch_ms,
    record,
    make_updates,
)
from tests.stops import stop_at

OCTOBER, NOVEMBER, DECEMBER = (
    make_event(ts=to_epoch_ms(f"2018-{month}-15")) for month in (10, 11, 12)
)
NULL_TS_EVENT = make_event(ts=None)
LATER_FILE_DATE = date(2018, 12, 20)


@pytest.fixture
def fact(spark, lake) -> Table:
    return Table(spark, lake, incremental.INCREMENTAL_SONGPLAYS)


def load(fact: Table, *events: dict) -> None:
    """Load events into the fact table using a catalog with two records for their song."""
    catalog_lookup = incremental.match_records(
        make_catalog(fact.spark, [record(), record()])
    )
    incremental.load_new_files(fact, make_log(fact.spark, events), catalog_lookup)


def test_incremental_load_appends_only_new_plays_and_preserves_ids_and_files(fact):
    load(fact, OCTOBER, NOVEMBER, NULL_TS_EVENT)
    rows_before = set(collect_sorted_rows(fact.read()))
    files_before = data_files(fact.path)
    duplicate_events = [
        {**event, "file_date": LATER_FILE_DATE} for event in (OCTOBER, NULL_TS_EVENT)
    ]
    load(fact, DECEMBER, make_event(file_date=LATER_FILE_DATE), *duplicate_events)

    rows = collect_sorted_rows(fact.read())
    files = data_files(fact.path)
    assert rows_before < set(rows)
    assert len({row[0] for row in rows}) == len(rows) == 10
    assert files_before < files
    assert {Path(file).parent.name for file in files - files_before} == {
        "month=11",
        "month=12",
    }


def test_rerun_completes_partial_load(fact):
    load(fact, OCTOBER, NOVEMBER)
    for file in Path(fact.path).glob("*/month=11/*.parquet"):
        file.unlink()
    load(fact, OCTOBER, NOVEMBER)
    assert collect_sorted_rows(fact.read().select("month")) == [
        (10,),
        (10,),
        (11,),
        (11,),
    ]
    assert len(set(collect_sorted_rows(fact.read().select("songplay_id")))) == 4


def test_backfill_retry_adds_no_duplicates_after_failing_to_clear_pending_plays(
    spark, lake, fact
):
    pending_plays = SnapshotTable(spark, lake, incremental.PENDING_PLAYS)
    log_df = make_log(
        spark, [make_event(song=song) for song in ("Intro", "Late", "Never", None)]
    )
    incremental.append_unmatched_plays(
        pending_plays, log_df, make_catalog(spark, [record()])
    )
    updates_df = make_updates(
        spark, [make_delivery("a", 1, song_id="S2", title="Late")]
    )
    with stop_at(SnapshotTable, "publish"):
        incremental.backfill(fact, pending_plays, updates_df)
    incremental.backfill(fact, pending_plays, updates_df)
    assert collect_sorted_rows(fact.read().select("song", "song_id")) == [
        ("Late", "S2")
    ]
    assert collect_sorted_rows(pending_plays.read().select("song")) == [("Never",)]


def test_daily_update_is_idempotent(spark, lake):
    daily = DailyTables(spark, lake)
    tables = (
        *daily.tables,
        daily.waiting_plays,
        daily.current_users,
        daily.current_songs,
    )
    log_df = make_log(
        spark, [make_event(song=song) for song in ("Intro", "Late", "Never")]
    )
    updates_df = make_updates(
        spark, [make_delivery("a", 1, song_id="S2", title="Late")]
    )
    states = []
    for _ in range(2):
        daily.update(log_df, make_catalog(spark, [record()]), updates_df)
        states.append([collect_sorted_rows(table.read()) for table in tables])
    assert states[0] == states[1]
    assert [len(rows) for rows in states[1]] == [2, 1, 1, 1, 2, 1, 1, 2]


def test_daily_star_schema_tables_are_independent_of_batching(spark, lake):
    late_song_play = make_event(song="Late")
    known_song_play = make_event(ts=NOON_MS + 1, user_id="2")
    first_update = make_delivery("a", 1, song_id="N1", title="Late")
    all_updates = [
        first_update,
        make_delivery("b", 2, song_id="N2", title="Late", artist_id="A2"),
    ]
    schedules = [
        [([late_song_play, known_song_play], all_updates)],
        [([late_song_play], [first_update]), ([known_song_play], all_updates)],
        [
            ([late_song_play], []),
            ([late_song_play, known_song_play], [first_update]),
            ([], all_updates),
            ([late_song_play], all_updates),
        ],
    ]
    catalog_df = make_catalog(spark, [record()])
    results = []
    for i, runs in enumerate(schedules):
        daily = DailyTables(spark, f"{lake}/{i}")
        for events, updates in runs:
            daily.update(
                make_log(spark, events), catalog_df, make_updates(spark, updates)
            )
        results.append(
            [
                collect_sorted_rows(table.read().drop("songplay_id"))
                for table in daily.tables
            ]
        )
        assert collect_sorted_rows(daily.songplays.read().select("song_id")) == [
            ("N1",),
            ("N2",),
            ("S1",),
        ]
    assert results[0] == results[1] == results[2]
    assert [len(rows) for rows in results[0]] == [3, 2, 2, 2, 3]


def test_month_reload_preserves_files_in_other_partitions(spark, lake):
    time_table = Table(spark, lake, star.TIME)
    time_table.overwrite(
        star.build_time(make_log(spark, [OCTOBER, NOVEMBER, NULL_TS_EVENT]))
    )
    other_files = {
        file for file in data_files(time_table.path) if "month=11" not in file
    }
    full_log_df = make_log(spark, [OCTOBER, NOVEMBER, NULL_TS_EVENT, DECEMBER] * 2)
    for _ in range(2):
        maintenance.reload_time_month(time_table, full_log_df, 2018, 11)
    assert collect_sorted_rows(time_table.read().select("month")) == [
        (None,),
        (10,),
        (11,),
        (11,),
    ]
    assert other_files < data_files(time_table.path)


@pytest.fixture
def scattered(spark, lake) -> Table:
    """Return a fragmented time table with six files per month, all tiny except November's."""
    time_table = Table(spark, lake, star.TIME)
    for batch in range(6):
        november_events = [
            make_event(ts=NOON_MS + batch + i**2 % 1_000_003) for i in range(3_000)
        ]
        time_table.append(
            star.build_time(make_log(spark, [OCTOBER, NULL_TS_EVENT, *november_events]))
        )
    return time_table


def test_compaction_recovers_from_failure_without_data_loss(scattered):
    rows = collect_sorted_rows(scattered.read())
    with stop_at(Ledger, "record"):
        maintenance.compact(scattered)
    assert collect_sorted_rows(scattered.read()) == rows
    report_df = maintenance.compact(scattered).select(
        "partition.month", "files_before", "files_after"
    )
    assert collect_sorted_rows(report_df) == [(None, 6, 1), (10, 6, 1), (11, 6, 1)]
    assert collect_sorted_rows(scattered.read()) == rows
    compacted_files = data_files(scattered.path)
    maintenance.compact(scattered)
    assert data_files(scattered.path) == compacted_files


def test_compaction_restores_missing_partition_after_failure(scattered):
    rows = collect_sorted_rows(scattered.read())
    with stop_at(Table, "replace_partitions"):
        maintenance.compact(scattered)
    for file in Path(scattered.path).glob("*/month=11/*.parquet"):
        file.unlink()
    maintenance.compact(scattered)
    assert collect_sorted_rows(scattered.read()) == rows


def test_compaction_skips_already_compacted_partitions(spark, scattered):
    maintenance.compact(scattered)
    other_files = {
        file for file in scattered.read().inputFiles() if "month=10" not in file
    }
    scattered.append(star.build_time(make_log(spark, [OCTOBER])))
    maintenance.compact(scattered)
    files = set(scattered.read().inputFiles())
    assert other_files < files and len(files) == 3


def test_compaction_splits_large_partition_into_multiple_files(scattered):
    report_df = maintenance.compact(scattered, file_bytes=20_000)
    file_counts = dict(
        collect_sorted_rows(report_df.select("partition.month", "files_after"))
    )
    assert file_counts[None] == file_counts[10] == 1 < file_counts[11] <= 6


def test_extract_contains_all_events_and_songs_of_sampled_users(spark, lake):
    user_ids = [str(i) for i in range(2_000)]
    events = [
        make_event(user_id=user, song=f"Song {user}") for user in [*user_ids, "", None]
    ]
    events += [make_event(user_id=user, page="Home") for user in user_ids]
    catalog_df = make_catalog(
        spark, [record(), *(record(user, f"Song {user}") for user in user_ids)]
    )
    report_df = extracts.extract_users(make_log(spark, events), catalog_df, lake)

    sampled_users = collect_sorted_rows(report_df.filter("sampled").select("user_id"))
    assert len(sampled_users) == pytest.approx(200, abs=50)
    assert collect_sorted_rows(
        inputs.listen_log(spark, lake).select("user_id")
    ) == sorted(sampled_users * 2)
    assert (
        collect_sorted_rows(inputs.song_catalog(spark, lake).select("song_id"))
        == sampled_users
    )
