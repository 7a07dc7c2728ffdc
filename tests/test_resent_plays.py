"""Test deduplication of resent plays during the join to a large catalog, using synthetic rows."""

import re

import pytest

from playlake.plans.star import build_songplays
from tests.compare import explain_plan, collect_sorted_rows
from tests.rows import NOON_MS, make_catalog, make_event, make_log, record


def steps(df, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", explain_plan(df), re.MULTILINE))


@pytest.mark.parametrize("match_artist", [False, True])
@pytest.mark.parametrize("times, namesakes", [(1, 1), (30, 12)], ids=["rare", "hit"])
def test_deduplication_reuses_join_shuffle(many_tasks, times, namesakes, match_artist):
    plays = [
        make_event(ts=NOON_MS + i, **overrides)
        for i in range(times)
        for overrides in (
            {},
            {"location": ""},
            {"user_agent": ""},
            {"song": None},
            {"song": "Other"},
        )
    ]
    log_df = make_log(many_tasks, [*plays, make_event(ts=None)] * 3)
    catalog_df = make_catalog(
        many_tasks, [record(f"S{i}") for i in range(namesakes)] * 2
    )
    fact_df = build_songplays(log_df, catalog_df, match_artist)
    assert [
        steps(fact_df, operator) for operator in ("Exchange", "Sort", "HashAggregate")
    ] == [2, 2, 0]
    rows = collect_sorted_rows(fact_df)
    assert len(set(rows)) == (3 * times + 1) * namesakes
    assert len(rows) == 2 * len(set(rows))
    assert rows[::2] == rows[1::2]


def test_heavily_duplicated_play_is_deduplicated_before_shuffle(many_tasks):
    log_df = make_log(many_tasks, [make_event()] * 2_000 + [make_event(ts=NOON_MS + 1)])
    fact_df = build_songplays(log_df, make_catalog(many_tasks, [record()]))
    assert steps(fact_df, "HashAggregate") == 2
    assert fact_df.count() == 2
