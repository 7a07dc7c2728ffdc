"""Test scan and shuffle counts of the larger reports when no input is small enough to broadcast."""

import re

from playlake.plans.queries import songplays_wide
from playlake.reports.queries import session_summary, weekly_song_chart
from tests.compare import explain_plan


def steps(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_weekly_chart_looks_up_previous_positions_without_sort(
    cluster_like, sample_data
):
    plan = explain_plan(weekly_song_chart(cluster_like, sample_data))
    assert "listen_log" not in plan
    assert (steps(plan, "Scan"), steps(plan, "Exchange"), steps(plan, "Sort")) == (
        4,
        1,
        0,
    )


def test_session_summary_sorts_only_after_aggregating_events(cluster_like, sample_data):
    plan = explain_plan(session_summary(cluster_like, sample_data))
    assert (
        steps(plan, "Scan"),
        steps(plan, "Exchange"),
        steps(plan, "SortAggregate"),
    ) == (1, 3, 2)


def test_wide_fact_joins_materialized_plays_once_per_dimension(
    cluster_like, sample_data
):
    plan = explain_plan(songplays_wide(cluster_like, sample_data))
    assert "listen_log" not in plan
    assert (steps(plan, "Scan"), steps(plan, "Exchange")) == (3, 4)
