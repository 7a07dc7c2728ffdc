"""Tests for staging plays whose titles are missing from the catalog. All rows are synthetic."""

from playlake.plans import incremental
from playlake.sources.snapshots import SnapshotTable
from tests.compare import collect_sorted_rows
from tests.rows import NOON_MS, make_catalog, make_event, make_log, record


def test_plays_of_known_titles_are_not_shuffled(cluster_like, lake, monkeypatch):
    join_input_counts = []
    original_join = incremental.lookup_join

    def count_and_join(df, *args):
        join_input_counts.append(df.count())
        return original_join(df, *args)

    monkeypatch.setattr(incremental, "lookup_join", count_and_join)
    events = [
        *(make_event(ts=NOON_MS + i) for i in range(50)),
        *[make_event(song="Late")] * 2,
        make_event(song=None),
    ]
    pending_plays = SnapshotTable(cluster_like, lake, incremental.PENDING_PLAYS)
    catalog_df = make_catalog(cluster_like, [record(), record(title=None)])
    incremental.append_unmatched_plays(
        pending_plays, make_log(cluster_like, events), catalog_df
    )
    assert join_input_counts == [2]
    assert collect_sorted_rows(pending_plays.read().select("song")) == [("Late",)]
