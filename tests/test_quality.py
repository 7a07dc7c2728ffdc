"""Test that data quality checks reject invalid data, using synthetic errors."""

import json

import pytest

from playlake import schemas
from playlake.functions.calendar import time_parts
from playlake.plans.star import Star, build_songs
from playlake.quality import raw_files
from playlake.reports.star_counts import preview
from playlake.schemas import INT, STRING, fields
from playlake.sources.parquet import Table, TableSpec
from tests.compare import sort_rows, collect_sorted_rows
from tests.rows import make_catalog, make_dataframe, record

ITEMS_SPEC = TableSpec("items", fields(name=STRING, size=INT, year=INT), ("year",))


def test_quarantines_invalid_log_lines_with_raw_text(spark, lake):
    raw_lines = ['{"ts": 1}', '{"ts": "2", "page": "Home"}', '{"ts": 3', " "]
    lines_df = make_dataframe(
        spark,
        [("a", *line) for line in enumerate(raw_lines, start=1)],
        schemas.LOG_LINES,
    )
    raw_files.split_log_lines(lines_df, lake)
    typed_df = (
        Table(spark, lake, raw_files.TYPED_LOG).read().select("line_no", "ts", "page")
    )
    assert collect_sorted_rows(typed_df) == [(1, 1, None), (2, None, "Home")]
    assert collect_sorted_rows(Table(spark, lake, raw_files.LOG_QUARANTINE).read()) == [
        ("a", 2, "wrong_type", raw_lines[1]),
        ("a", 3, "malformed", raw_lines[2]),
    ]


def test_quarantines_invalid_catalog_files_with_raw_text(spark, lake):
    file_contents = {
        "a": json.dumps(record()),
        "b": json.dumps(record(year=1800)),
        "c": "<html>",
    }
    raw_files.validate_catalog_files(
        make_dataframe(spark, file_contents.items(), schemas.SONG_FILES), lake
    )
    clean_df = Table(spark, lake, raw_files.CLEAN_CATALOG).read()
    assert collect_sorted_rows(clean_df.select("file_path", "song_id")) == [("a", "S1")]
    assert collect_sorted_rows(
        Table(spark, lake, raw_files.CATALOG_QUARANTINE).read()
    ) == [
        ("b", ["bad_year", "repeated_song_id"], file_contents["b"]),
        ("c", ["malformed"], file_contents["c"]),
    ]


@pytest.mark.parametrize("songs", [3, 30])
def test_preview_returns_source_rows_ordered_by_id(spark, songs):
    records = [record(None), *(record(f"S{i}") for i in range(songs - 1))]
    songs_df = build_songs(make_catalog(spark, records * 2))
    preview_rows = collect_sorted_rows(preview(songs_df, "song_id"))
    assert [row[0] for row in preview_rows] == list(range(1, min(songs, 10) + 1))
    values = [row[1:] for row in preview_rows]
    assert values == sort_rows(set(values) & set(collect_sorted_rows(songs_df)))
