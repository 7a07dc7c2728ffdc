"""Test column expressions against plain Python equivalents."""

from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from playlake.functions import calendar, keys, text
from tests.compare import sort_rows, collect_sorted_rows
from tests.rows import make_dataframe, to_epoch_ms

# Covers year boundaries, a leap day, the repeated hour at the end of US DST, and pre-epoch times.
TIMESTAMPS = [
    "2018-12-31 23:59:59.999",
    "2019-01-01",
    "2021-01-03 12:00",
    "2020-02-29 00:00:00.001",
]
TIMESTAMPS += [
    "2018-11-04 06:30",
    "1969-12-31 23:59:59.999",
    "1970-01-01",
    "9999-12-31 23:59:59.999",
]


def test_time_parts_use_utc_regardless_of_session_time_zone(cluster_like):
    timestamps_df = make_dataframe(
        cluster_like, [(to_epoch_ms(ts),) for ts in TIMESTAMPS] + [(None,)], "ts bigint"
    )
    expected = [
        (
            dt,
            dt.hour,
            dt.day,
            dt.isocalendar().week,
            dt.month,
            dt.year,
            dt.isoweekday() % 7 + 1,
        )
        for dt in map(datetime.fromisoformat, TIMESTAMPS)
    ]
    parts_df = timestamps_df.withColumns(calendar.time_parts("ts")).drop("ts")
    assert collect_sorted_rows(parts_df) == sort_rows([*expected, (None,) * 7])


def test_weeks_start_on_monday_and_months_on_the_first(cluster_like):
    timestamps_df = make_dataframe(
        cluster_like, [(to_epoch_ms(ts),) for ts in TIMESTAMPS], "ts bigint"
    )
    days = [datetime.fromisoformat(ts).date() for ts in TIMESTAMPS]
    period_starts_df = timestamps_df.select(
        calendar.week_start("ts"), calendar.month_start("ts")
    )
    expected = [(day - timedelta(day.weekday()), day.replace(day=1)) for day in days]
    assert collect_sorted_rows(period_starts_df) == sort_rows(expected)


@pytest.mark.parametrize(
    ("months", "expected"),
    [(1, date(2019, 1, 1)), (0, date(2018, 12, 1)), (-12, date(2017, 12, 1))],
)
def test_add_months_crosses_year_boundaries(months, expected):
    assert calendar.add_months(date(2018, 12, 31), months) == expected


def test_keys_do_not_collide_for_rows_with_same_concatenation(spark):
    values = [None, "", "a", "ab", "b", "null", '","']
    pairs_df = make_dataframe(spark, product(values, values), "x string, y string")
    for key in (*keys.fingerprint(["x", "y"]), keys.content_id(["x", "y"])):
        assert len(set(collect_sorted_rows(pairs_df.select(key)))) == len(values) ** 2


def test_salts_are_independent_of_row_order_for_task_retries(spark):
    def collect_salts(sort_expr: str) -> list[tuple]:
        df = spark.range(500, numPartitions=4).sortWithinPartitions(F.expr(sort_expr))
        return collect_sorted_rows(df.select("id", keys.salt(["id"], 50)))

    assert collect_salts("id") == collect_salts("-id")


def test_normalize_text_changes_only_case_and_ascii_spaces(spark):
    nbsp_title = "\N{NO-BREAK SPACE}a"
    titles_df = make_dataframe(
        spark, [("  CAFÉ   Au\tLait ",), (nbsp_title,), (" ",), (None,)], "title string"
    )
    normalized_df = titles_df.select(text.normalize_text("title"))
    assert collect_sorted_rows(normalized_df) == sort_rows(
        [("café au\tlait",), (nbsp_title,), ("",), (None,)]
    )


def test_glob_matches_full_path_and_wildcard_excludes_slash(spark):
    matching = ["logs/a.json", "logs/.json", "logs/a\nb.json"]
    non_matching = [
        "logs/a/b.json",
        "logs/a.json.tmp",
        "logs/a.json\n",
        "logs/a_json",
        "x/logs/a.json",
    ]
    paths_df = make_dataframe(
        spark, [(path,) for path in matching + non_matching], "path string"
    )
    matched_df = paths_df.filter(text.matches_glob("path", "logs/*.json"))
    assert collect_sorted_rows(matched_df) == sort_rows((path,) for path in matching)


def test_all_non_empty_never_returns_null(spark):
    df = make_dataframe(
        spark, [("a", "b"), ("a", ""), (None, "b")], "x string, y string"
    )
    assert collect_sorted_rows(df.select(text.all_non_empty("x", F.col("y")))) == [
        (False,),
        (False,),
        (True,),
    ]
