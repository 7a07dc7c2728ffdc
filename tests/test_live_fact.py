"""Test the state the streaming fact job retains between micro-batches, using synthetic rows."""

from playlake.functions.calendar import DAY_MS
from playlake.streaming.ingest import LiveSongplays
from playlake.streaming.replay import replay_days
from tests.rows import (
    NOON_MS,
    make_catalog,
    epoch_ms_to_date,
    make_event,
    make_log,
    record,
)
from tests.watching import capture_streaming_queries


def test_deduplicates_resent_plays_without_state_store(spark, lake, monkeypatch):
    timestamps = range(NOON_MS, NOON_MS + 20 * DAY_MS, DAY_MS)
    events = [
        make_event(ts=ts, file_date=epoch_ms_to_date(ts + delay * DAY_MS))
        for ts in timestamps
        for delay in (0, 3)
    ]
    queries = capture_streaming_queries(monkeypatch)
    job = LiveSongplays(spark, lake, make_catalog(spark, [record()]))
    assert replay_days(job, make_log(spark, events), batches=2).count() == 20
    assert [query.lastProgress["stateOperators"] for query in queries] == [[], []]
    assert job.recent.read().count() == 5
