"""Tests for full scans of the songs table's small files. All songs and corrupt files are synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from playlake.plans.star import SONGS, SONGS_BY_YEAR, Star, build_songs
from playlake.sources import small_files
from playlake.sources.parquet import Table
from tests.compare import explain_plan, collect_sorted_rows
from tests.rows import make_catalog, record, write_files

ARTIST_IDS = [
    None,
    "",
    "007",
    "a/b=c",
    "é %41+",
    "..",
    "_x",
    "".join(map(chr, range(1, 128))),
]


def write_parquet_file(songs: Table, **columns: list) -> None:
    partition_dir = Path(songs.path, "year=1994/artist_id=A9")
    partition_dir.mkdir(parents=True)
    pq.write_table(pa.table(columns), partition_dir / "part-0.parquet")


@pytest.mark.parametrize(
    "written_as", [SONGS, SONGS_BY_YEAR], ids=["by_artist", "by_year"]
)
def test_read_all_matches_spark_reader(spark, lake, monkeypatch, written_as):
    monkeypatch.setattr(small_files, "ROWS_PER_BATCH", 2)
    records = [
        record(song_id, artist_id=artist_id, year=year)
        for song_id in ("S1", "S2", None)
        for artist_id in ARTIST_IDS
        for year in (None, -5, 1994)
    ]
    Table(spark, lake, written_as).overwrite(build_songs(make_catalog(spark, records)))
    songs = Table(spark, lake, SONGS)
    assert songs.read_all().dtypes == songs.read().dtypes
    assert collect_sorted_rows(songs.read_all()) == collect_sorted_rows(songs.read())
    for column in ("song_id", "year"):
        assert collect_sorted_rows(songs.read_all(column)) == collect_sorted_rows(
            songs.read().select(column)
        )


def test_hidden_files_are_skipped_and_missing_fields_are_null(spark, lake):
    songs = Table(spark, lake, SONGS)
    assert collect_sorted_rows(songs.read_all()) == []
    assert (
        collect_sorted_rows(
            songs.overwrite(build_songs(make_catalog(spark, []))).read_all()
        )
        == []
    )
    write_parquet_file(songs, title=["Intro", "Outro"])
    hidden_files = [
        "_temporary-1/year=1/artist_id=A/x.parquet",
        "year=1994/artist_id=A9/.attempt-1",
    ]
    write_files(Path(songs.path), dict.fromkeys(hidden_files, ["unfinished"]))
    assert collect_sorted_rows(songs.read_all()) == collect_sorted_rows(songs.read())
    assert collect_sorted_rows(songs.read_all("song_id")) == [(None,), (None,)]


def test_read_all_raises_on_column_type_mismatch(spark, lake):
    songs = Table(spark, lake, SONGS)
    write_parquet_file(songs, song_id=[1])
    with pytest.raises(Exception, match="song_id"):
        songs.read_all().collect()


def test_songs_of_unknown_size_are_not_broadcast(spark, lake):
    songs = Table(spark, lake, SONGS).overwrite(
        build_songs(make_catalog(spark, [record()]))
    )
    plays_df = spark.range(10**9).selectExpr("string(id) AS song_id")
    songs_df = small_files.read_partitions(spark, songs.path, SONGS.schema)
    assert "Broadcast" not in explain_plan(plays_df.join(songs_df, "song_id"))
