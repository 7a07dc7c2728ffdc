"""Test ranking and running aggregate operators against plain Python implementations."""

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from playlake.operators import ranking
from playlake.operators.sequences import (
    with_running_aggregates,
    fill_missing_dates,
    running_max,
    reverse_running_min,
    running_sum,
    with_previous,
)
from tests.compare import (
    sort_rows,
    max_partition_share,
    explain_plan,
    collect_sorted_rows,
)
from tests.rows import make_dataframe

SERIES_SCHEMA = "key string, at bigint, value bigint"


def generate_random_series() -> list[tuple]:
    rng = random.Random(3)
    return [
        (rng.choice("aaaab"), rng.randint(-60, 60), rng.choice([None, *range(-5, 6)]))
        for _ in range(200)
    ]


@pytest.mark.parametrize("span", [1, 7, 1_000])
def test_finds_previous_row_across_chunk_boundaries(cluster_like, span):
    rows = sort_rows({row[:2]: row for row in generate_random_series()}.values())
    expected = [
        (*row, *(prev_row[1:] if prev_row[0] == row[0] else (None, None)))
        for prev_row, row in zip([(None,), *rows], rows)
    ]
    lagged_df = with_previous(
        make_dataframe(cluster_like, rows, SERIES_SCHEMA), ["key"], ["at"], span
    )
    assert (
        collect_sorted_rows(
            lagged_df.select("key", "at", "value", "previous.*").toDF(*"abcde")
        )
        == expected
    )


@pytest.mark.parametrize("span", [1, 7, 1_000])
def test_running_aggregates_carry_across_chunk_boundaries(cluster_like, span):
    rows = generate_random_series()
    expected = []
    for key, ts, value in rows:
        non_null_points = [
            other[1:] for other in rows if other[0] == key and other[2] is not None
        ]
        total = sum(amount for other_ts, amount in non_null_points if other_ts <= ts)
        preceding_max = max(
            (amount for other_ts, amount in non_null_points if other_ts < ts),
            default=None,
        )
        following_min = min(
            (amount for other_ts, amount in non_null_points if other_ts > ts),
            default=None,
        )
        expected.append((key, ts, value, total, preceding_max, following_min))
    aggs = {
        "total": running_sum("value"),
        "greatest": running_max("value", strict=True),
        "least": reverse_running_min("value", strict=True),
    }
    result_df = with_running_aggregates(
        make_dataframe(cluster_like, rows, SERIES_SCHEMA), ["key"], "at", span, **aggs
    )
    assert collect_sorted_rows(result_df) == sort_rows(expected)


def test_sequence_operators_distribute_hot_key_across_partitions(many_tasks):
    df = many_tasks.range(20_000).selectExpr("'hot' AS key", "id AS at")
    lagged_df = with_previous(df, ["key"], ["at"], 50).filter("previous.at < at")
    totals_df = with_running_aggregates(
        df, ["key"], "at", 50, total=running_sum("at")
    ).filter("total >= at")
    assert max_partition_share(lagged_df) < 0.15
    assert max_partition_share(totals_df) < 0.15


def test_sorted_rows_are_numbered_across_partitions(many_tasks):
    values = random.Random(4).sample(range(10_000), 500)
    df = make_dataframe(many_tasks, [(value,) for value in values], "value int")
    numbered_df = ranking.number_rows(df.orderBy("value"), "number")
    assert collect_sorted_rows(numbered_df.select("number", "value")) == list(
        enumerate(sorted(values), start=1)
    )


def test_duplicates_are_numbered_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranking, "COPIES_PER_BLOCK", 3)
    key_counts = Counter({"a": 7, "b": 3, None: 2, "c": 1})
    df = make_dataframe(spark, [(key,) for key in key_counts.elements()], "key string")
    expected = [(key, i + 1) for key, count in key_counts.items() for i in range(count)]
    assert collect_sorted_rows(ranking.number_duplicates(df, "copy")) == sort_rows(
        expected
    )


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS key", "id")
    top_df = ranking.top_per_group(df, ["key"], [F.desc("id")], 2)
    assert collect_sorted_rows(top_df) == [
        (0, 96, 2),
        (0, 98, 1),
        (1, 97, 2),
        (1, 99, 1),
    ]
    assert "row_number(), 2, Partial" in explain_plan(top_df)


def test_fills_missing_dates(spark):
    daily_df = make_dataframe(
        spark, [(date(2018, 12, 30), 5), (date(2019, 1, 1), 7)], "day date, plays int"
    )
    expected = [
        (date(2018, 12, 30), 5),
        (date(2018, 12, 31), None),
        (date(2019, 1, 1), 7),
    ]
    assert collect_sorted_rows(fill_missing_dates(daily_df, "day")) == expected
