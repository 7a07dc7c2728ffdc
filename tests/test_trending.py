"""Tests for the state that TrendingSongs retains between batches. All rows are synthetic."""

from playlake.functions.calendar import DAY_MS, HOUR_MS
from playlake.streaming.monitors import TrendingSongs
from playlake.streaming.replay import replay_days
from tests.compare import collect_sorted_rows
from tests.rows import NOON_MS, epoch_ms_to_date, make_event, make_log
from tests.watching import capture_streaming_queries


def test_trending_retains_only_recent_plays_without_state_store(
    spark, lake, monkeypatch
):
    queries = capture_streaming_queries(monkeypatch)
    job = TrendingSongs(spark, lake)
    replay_days(
        job,
        make_log(spark, [make_event(ts=NOON_MS + day * DAY_MS) for day in range(30)]),
        1,
    )
    assert queries[0].lastProgress["stateOperators"] == []
    assert job.recent.read().count() == 6
    assert collect_sorted_rows(job.read().select("plays")) == [(1,)] * 120


def test_trending_with_late_and_duplicate_plays_is_independent_of_batching(spark, lake):
    timestamps = range(NOON_MS, NOON_MS + 14 * DAY_MS, 5 * HOUR_MS)
    events = [
        make_event(
            ts=ts, song="AABCB"[i % 5], file_date=epoch_ms_to_date(ts + delay * DAY_MS)
        )
        for i, ts in enumerate(timestamps)
        for delay in (i % 4, 3)
    ]
    single_batch_rows, multi_batch_rows = (
        collect_sorted_rows(
            replay_days(
                TrendingSongs(spark, f"{lake}/{batches}", 2),
                make_log(spark, events),
                batches,
            )
        )
        for batches in (1, 3)
    )
    assert single_batch_rows == multi_batch_rows
