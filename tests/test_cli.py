"""Tests for the CLI, using synthetic input files."""

import json
from datetime import date
from pathlib import Path

import pytest

from playlake.cli import main
from playlake.plans.daily import DailyTables
from playlake.plans.star import Star
from playlake.registry import all_queries
from playlake.streaming.ingest import LogIngest
from tests.compare import data_files, collect_sorted_rows
from tests.rows import make_event, json_line, record, write_files, write_inputs

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def raw_folder(tmp_path) -> str:
    records = [record("S1"), record("S2", artist_name="Bob")]
    files = {
        "song_data/A/B/C/songs.json": list(map(json.dumps, records)),
        "log_data/events.json": [json_line(make_event())],
    }
    return write_files(tmp_path / "raw", files)


def test_load_applies_options_and_check_validates_output(
    spark, raw_folder, lake, capsys
):
    options = [
        "--log-layout=flat",
        "--songs-by-year",
        "--match-artist",
        "--compression=zstd",
    ]
    main(["load", raw_folder, lake, *options])
    assert all(file.endswith(".zstd.parquet") for file in data_files(lake))
    assert collect_sorted_rows(
        spark.read.parquet(f"{lake}/songplays").select("song_id")
    ) == [("S1",)]

    main(["check", lake, "--songs-by-year"])
    assert "orphan_rows" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="songs: partitioned by"):
        main(["check", lake])


def test_load_with_wrong_log_layout_fails_without_writing(raw_folder, tmp_path, lake):
    song_file = {"file_path": "song_data/A/B/C/song.json", "body": "{}"}
    log_line = {"file_path": "log_data/events.json", "line_no": 1, "body": "{}"}
    packed_dir = write_inputs(tmp_path, song_files=[song_file], log_lines=[log_line])
    for args in ([raw_folder, lake], [packed_dir, lake, "--packed"]):
        with pytest.raises(SystemExit, match="No table was changed.*log_data"):
            main(["load", *args])
    assert not Path(lake).exists()


def test_catalog_job_writes_only_artists_and_songs(raw_folder, lake):
    main(["load", raw_folder, lake, "--job=catalog"])
    assert sorted(table.name for table in Path(lake).iterdir()) == ["artists", "songs"]


def test_accept_passes_only_when_results_match_expected_rows(
    spark, raw_folder, lake, tmp_path
):
    query_lines = ["SELECT count(*) AS songs", "FROM {songs}"]
    expected_dir = write_files(tmp_path / "expected", {"songs.sql": query_lines})
    spark.sql("SELECT 2 AS songs").write.parquet(f"{expected_dir}/songs.parquet")
    with pytest.raises(SystemExit, match="not accepted"):
        main(["accept", lake, expected_dir])
    main(["load", raw_folder, lake, "--job=catalog"])
    main(["accept", lake, expected_dir])


def test_update_respects_date_range_and_compact_merges_files(spark, tmp_path, lake):
    log = [
        make_event(user_id=str(day), file_date=date(2018, 11, day))
        for day in (15, 16, 17)
    ]
    data_dir = write_inputs(tmp_path, listen_log=log, song_catalog=[record()])
    main(["update", data_dir, lake, "--last-day=2018-11-15"])
    main(["update", data_dir, lake, "--first-day=2018-11-17"])
    main(["compact", lake])
    songplays_df = DailyTables(spark, lake).songplays.read()
    assert collect_sorted_rows(songplays_df.select("user_id")) == [("15",), ("17",)]
    assert len(songplays_df.inputFiles()) == 1

    query_lines = [
        "SELECT count(*) AS plays",
        "FROM {songplays} JOIN {time} USING (start_time)",
    ]
    expected_dir = write_files(tmp_path / "expected", {"plays.sql": query_lines})
    spark.sql("SELECT 2 AS plays").write.parquet(f"{expected_dir}/plays.parquet")
    main(["accept", lake, expected_dir, "--daily"])
    main(["check", lake, "--daily"])


def test_erasure_appears_in_diff_and_preserves_play_counts(spark, raw_folder, tmp_path):
    old_lake, new_lake, diff_dir, reports_dir = (
        str(tmp_path / name) for name in ("old", "new", "diff", "out")
    )
    main(["load", raw_folder, old_lake, "--log-layout=flat"])
    main(["load", raw_folder, new_lake, "--log-layout=flat", "--songs-by-year"])
    data_dir = write_inputs(tmp_path, listen_log=[make_event()])
    main(["erase", data_dir, new_lake, "--inactive-since=2018-12-01"])
    main(["diff", old_lake, new_lake, diff_dir])
    user_changes_df = spark.read.parquet(f"{diff_dir}/users_changes")
    assert collect_sorted_rows(
        user_changes_df.select("user_id", "old_copies", "new_copies")
    ) == [("1", 1, 0)]
    assert spark.read.parquet(f"{diff_dir}/songs_changes").isEmpty()

    main(["analyse", new_lake, "2018", reports_dir])
    songs_df = spark.read.parquet(f"{reports_dir}/report=songs")
    assert collect_sorted_rows(songs_df.select("song_id", "row_count")) == [
        ("S1", 1),
        ("S2", 1),
    ]
    with pytest.raises(SystemExit, match="holds no star"):
        main(["erase", data_dir, f"{new_lake}-mistyped", "--inactive-since=2018-12-01"])


def test_erase_warns_that_daily_tables_are_not_erased(spark, tmp_path, lake):
    for table in (Star(spark, lake).songplays, DailyTables(spark, lake).users):
        table.overwrite(table.read())
    with pytest.warns(UserWarning, match="daily was not erased"):
        main(["erase", write_inputs(tmp_path), lake, "--inactive-since=2018-12-01"])


def test_analyse_and_compact_reject_missing_lake(tmp_path, lake):
    for args in (["analyse", lake, "2018", str(tmp_path / "out")], ["compact", lake]):
        with pytest.raises(SystemExit, match="holds no star"):
            main(args)
    assert not any(tmp_path.iterdir())


def test_ingest_stores_typed_events(spark, raw_folder, lake):
    main(["ingest", raw_folder, lake, "--log-layout=flat"])
    assert collect_sorted_rows(LogIngest(spark, lake).events().select("song")) == [
        ("Intro",)
    ]


def test_query_writes_result_to_output_path(spark, tmp_path, lake):
    data_dir = write_inputs(
        tmp_path, listen_log=[make_event()], song_catalog=[record()]
    )
    main(["query", "plays_per_song_level_sorted", data_dir, "--output", lake])
    assert collect_sorted_rows(spark.read.parquet(lake)) == [("S1", "free", 1, 1)]


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
