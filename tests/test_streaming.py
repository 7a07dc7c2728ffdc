"""Tests for streaming jobs: incremental file ingestion and failure recovery. All rows are synthetic."""

from contextlib import nullcontext
from datetime import date, datetime, timedelta

import pytest

from playlake import schemas
from playlake.functions.calendar import DAY_MS, HOUR_MS, MINUTE_MS
from playlake.plans.incremental import load_new_files, match_records
from playlake.scratch import materialize
from playlake.sources.parquet import Table
from playlake.sources.snapshots import SnapshotTable
from playlake.streaming.ingest import LiveSongplays, LogIngest
from playlake.streaming.job import StreamingJob
from playlake.streaming.journeys import ListeningSessionizer, UpgradeAttribution
from playlake.streaming.monitors import HourlyActivity, TrendingSongs, UserStates
from playlake.streaming.replay import replay_days, replay_files
from tests.compare import data_files, collect_sorted_rows
from tests.rows import (
    NOON_MS,
    make_catalog,
    make_event,
    make_dataframe,
    make_log,
    to_epoch_ms,
    record,
)
from tests.stops import stop_at

# The last on-time file date and the first late file date for events on the day of NOON_MS.
LAST_CHANCE = date(2018, 11, 18)
TOO_LATE = date(2018, 11, 19)


@pytest.fixture(scope="module")
def spark(spark):
    """Return a session with only two state partitions, since each writes several files per batch."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


def after_noon(minutes: int) -> datetime:
    return datetime(2018, 11, 15, 12) + timedelta(minutes=minutes)


def ingest_log_file(job: StreamingJob, *events: dict) -> None:
    """Write the events as one file in the job's input directory and resume the job."""
    input_dir = f"{job.folder}/inbox"
    make_log(job.spark, events).coalesce(1).write.parquet(input_dir, mode="append")
    job.catch_up(job.spark.readStream.schema(schemas.LISTEN_LOG).parquet(input_dir))


@pytest.mark.parametrize("was_written", [False, True])
def test_live_songplays_writes_exactly_once_after_failure(spark, lake, was_written):
    catalog_df = make_catalog(spark, [record(), record()])
    with stop_at(Table, "append", after=was_written):
        ingest_log_file(
            LiveSongplays(spark, lake, catalog_df), make_event(), make_event(ts=None)
        )
    job = LiveSongplays(spark, lake, catalog_df)
    duplicate_event = make_event(file_date=LAST_CHANCE)
    late_event = make_event(user_id="3", file_date=TOO_LATE)
    ingest_log_file(job, duplicate_event, late_event, make_event(user_id="2"))

    assert collect_sorted_rows(job.read().select("user_id")) == [
        ("1",),
        ("1",),
        ("2",),
        ("2",),
    ]
    assert len(set(collect_sorted_rows(job.read().select("songplay_id")))) == 4
    assert collect_sorted_rows(job.off_time.read().select("user_id", "ts")) == [
        ("1", None),
        ("3", NOON_MS),
    ]


def test_small_batch_writes_one_file_per_table(spark, lake):
    job = LiveSongplays(spark, lake, make_catalog(spark, [record()]))
    events = [
        make_event(user_id=str(user), ts=ts)
        for user in range(40)
        for ts in (NOON_MS, None)
    ]
    replay_days(job, make_log(spark, events).repartition(4), batches=1)
    assert len(data_files(job.fact.path)) == 1
    assert len(data_files(job.off_time.path)) == 1


def test_deduplication_state_is_updated_when_catalog_is_empty(spark, lake):
    ingest_log_file(LiveSongplays(spark, lake, make_catalog(spark, [])), make_event())
    job = LiveSongplays(spark, lake, make_catalog(spark, [record()]))
    ingest_log_file(job, make_event(), make_event(user_id="2"))
    assert collect_sorted_rows(job.read().select("user_id")) == [("2",)]


@pytest.mark.parametrize("was_written", [False, True])
def test_hourly_counts_are_exact_after_failure(spark, lake, was_written):
    job = HourlyActivity(spark, lake)
    with stop_at(SnapshotTable, "publish", after=was_written):
        ingest_log_file(
            job,
            make_event(),
            make_event(),
            make_event(user_id="", page="Error", status=404),
        )
    ingest_log_file(
        job,
        make_event(file_date=LAST_CHANCE),
        make_event(ts=NOON_MS + 1),
        make_event(user_id="2", page=None),
    )
    assert collect_sorted_rows(job.read()) == [(after_noon(0), "free", 4, 2, 1, 2)]


@pytest.mark.parametrize(
    ("owner", "step"), [(SnapshotTable, "publish"), (StreamingJob, "catch_up")]
)
def test_replay_resumes_after_failure(spark, lake, owner, step):
    log_df = make_log(
        spark,
        [
            make_event(),
            make_event(file_date=LAST_CHANCE),
            make_event(ts=NOON_MS + 3 * DAY_MS),
        ],
    )
    with stop_at(owner, step, after=True):
        replay_days(HourlyActivity(spark, lake), log_df, batches=2)
    metrics_df = replay_days(HourlyActivity(spark, lake), log_df, batches=2)
    assert collect_sorted_rows(metrics_df.select("events")) == [(1,), (1,)]


@pytest.mark.parametrize("stops", [False, True])
def test_replay_resumes_by_date_when_log_has_grown(spark, lake, stops):
    daily_events = [make_event(ts=NOON_MS + day * DAY_MS) for day in range(9)]
    with stop_at(StreamingJob, "catch_up", after=True) if stops else nullcontext():
        replay_days(
            HourlyActivity(spark, lake), make_log(spark, daily_events[:6]), batches=3
        )
    metrics_df = replay_days(
        HourlyActivity(spark, lake), make_log(spark, daily_events), batches=2
    )
    expected = [(after_noon(day * 24 * 60), 1) for day in range(9)]
    assert collect_sorted_rows(metrics_df.select("hour_start", "events")) == expected


def test_file_replay_pushes_down_batch_path_range(spark, lake, monkeypatch):
    queries, original_start = [], StreamingJob.start

    def start_spy(*args, **kwargs):
        queries.extend(original_start(*args, **kwargs))
        return queries[-1:]

    monkeypatch.setattr(StreamingJob, "start", start_spy)
    lines_df = materialize(
        make_dataframe(spark, [(path, 1, "{}") for path in "abcd"], schemas.LOG_LINES)
    )
    loaded_df = replay_files(LogIngest(spark, lake), lines_df, batches=2).select(
        "file_path", "loaded"
    )
    assert collect_sorted_rows(loaded_df) == [(path, 1) for path in "abcd"]
    assert "GreaterThanOrEqual(file_path,c)" in queries[-1]._jsq.explainInternal(False)


@pytest.mark.parametrize(
    "kind", [HourlyActivity, ListeningSessionizer, TrendingSongs, UpgradeAttribution]
)
def test_events_from_delayed_file_are_quarantined(spark, lake, kind):
    def make_day_events(day: int) -> list[dict]:
        return [
            make_event(ts=NOON_MS + day * DAY_MS, page=page)
            for page in ("NextSong", "Upgrade")
        ]

    job = kind(spark, lake)
    ingest_log_file(job, *make_day_events(10))
    rows_before = collect_sorted_rows(job.read())
    for day in (0, 1):
        ingest_log_file(job, *make_day_events(day))
    assert collect_sorted_rows(job.read()) == rows_before
    quarantined_rows = collect_sorted_rows(job.off_time.read().select("ts"))
    assert quarantined_rows == [(NOON_MS,)] * 2 + [(NOON_MS + DAY_MS,)] * 2


def test_plays_from_delayed_file_can_be_backfilled_from_quarantine(spark, lake):
    catalog_df = make_catalog(spark, [record()])
    job = LiveSongplays(spark, lake, catalog_df)
    ingest_log_file(job, make_event(), make_event(ts=NOON_MS + 10 * DAY_MS))
    with stop_at(Table, "replace_partitions", after=True):
        ingest_log_file(job, make_event(), make_event(user_id="2"))
    ingest_log_file(job, make_event(user_id="3"))
    assert (job.read().count(), job.off_time.read().count()) == (2, 3)
    load_new_files(job.fact, job.off_time.read(), match_records(catalog_df))
    assert collect_sorted_rows(job.read().select("user_id")) == [
        ("1",),
        ("1",),
        ("2",),
        ("3",),
    ]


def test_oldest_on_time_event_is_counted_after_watermark_advances(spark, lake):
    job = HourlyActivity(spark, lake)
    oldest_event = make_event(ts=to_epoch_ms("2018-11-15"), file_date=LAST_CHANCE)
    latest_event = make_event(ts=to_epoch_ms("2018-11-18 23:59:59.999"))
    ingest_log_file(job, oldest_event, latest_event)
    ingest_log_file(job, latest_event)
    ingest_log_file(job, oldest_event, {**oldest_event, "session_id": 2})
    assert collect_sorted_rows(job.read().select("events", "users")) == [(1, 1), (2, 1)]


def test_late_play_merges_sessions_and_old_sessions_are_finalized(spark, lake):
    job = ListeningSessionizer(spark, lake)
    ingest_log_file(job, make_event(), make_event(ts=NOON_MS + HOUR_MS))
    assert job.read().count() == 2
    late_event = make_event(ts=NOON_MS + 30 * MINUTE_MS, file_date=LAST_CHANCE)
    with stop_at(SnapshotTable, "publish"):
        ingest_log_file(job, late_event, make_event(ts=NOON_MS + 10 * DAY_MS))
    assert collect_sorted_rows(job.read().select("plays")) == [(1,), (1,)]
    ingest_log_file(job, make_event(ts=NOON_MS + 10 * DAY_MS + 1))

    assert collect_sorted_rows(job.read())[0] == ("1", after_noon(0), after_noon(60), 3)
    assert collect_sorted_rows(job.read().select("plays")) == [(2,), (3,)]
    assert collect_sorted_rows(job.table.open_rows().select("plays")) == [(2,)]


def test_upgrade_is_attributed_to_views_that_arrive_later(spark, lake):
    job = UpgradeAttribution(spark, lake)
    ingest_log_file(job, make_event(page="Submit Upgrade", ts=NOON_MS + HOUR_MS))
    minutes = (-1, 0, 60, 61)
    ingest_log_file(
        job,
        *(
            make_event(page="Upgrade", ts=NOON_MS + offset * MINUTE_MS)
            for offset in minutes
        ),
    )
    submitted_at = after_noon(60)
    expected = list(
        zip(map(after_noon, minutes), [None, submitted_at, submitted_at, None])
    )
    assert (
        collect_sorted_rows(job.read().select("viewed_at", "submitted_at")) == expected
    )


def test_user_state_handles_out_of_order_events_and_deduplicates_upgrades(spark, lake):
    job = UserStates(spark, lake)
    upgrade_event = make_event(page="Submit Upgrade")
    with stop_at(SnapshotTable, "publish", after=True):
        ingest_log_file(
            job, upgrade_event, make_event(ts=NOON_MS + MINUTE_MS, level="paid")
        )
    ingest_log_file(
        job,
        upgrade_event,
        make_event(ts=0),
        make_event(ts=NOON_MS + HOUR_MS, level=None),
    )
    assert collect_sorted_rows(job.read()) == [
        ("1", "paid", datetime(1970, 1, 1), after_noon(60), 1, 0)
    ]


def test_batch_writes_only_updated_users_until_compaction(spark, lake):
    job = UserStates(spark, lake, compact_every=3)
    ingest_log_file(job, *(make_event(user_id=str(user)) for user in range(50)))
    files = set(job.table.read().inputFiles())
    ingest_log_file(job, make_event(ts=NOON_MS + 1, level="paid"))
    assert files < set(job.table.read().inputFiles())
    assert (job.table.read().count(), job.read().count()) == (51, 50)
    ingest_log_file(job, make_event(user_id="2", ts=NOON_MS + 1, level="paid"))
    assert job.table.read().count() == 50
    assert collect_sorted_rows(
        job.read().filter("level = 'paid'").select("user_id")
    ) == [("1",), ("2",)]


def test_song_entering_top_n_includes_earlier_plays(spark, lake):
    job = TrendingSongs(spark, lake, size=1)
    ingest_log_file(
        job, *(make_event(song=song, ts=NOON_MS + i) for i, song in enumerate("AAABB"))
    )
    assert collect_sorted_rows(job.read().select("song", "plays")) == [("A", 3)] * 4
    ingest_log_file(job, *(make_event(song="B", ts=NOON_MS + i) for i in (4, 5, 6)))
    assert collect_sorted_rows(job.read().select("song", "plays")) == [("B", 4)] * 4
