"""Tests for writing the songs table as many small files. All songs are synthetic."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playlake.plans.star import SONGS, build_songs
from playlake.session import session_settings
from playlake.sources.parquet import Table
from tests.compare import data_files, collect_sorted_rows
from tests.rows import make_catalog, record

ARTIST_IDS = [None, "", "007", "a/b=c", "é %41", "..", "".join(map(chr, range(1, 128)))]


def test_songs_write_matches_spark_writer_without_sidecar_files(spark, lake):
    records = [
        record(song_id, artist_id=artist_id, year=year)
        for song_id in ("S1", "S2", None)
        for artist_id in ARTIST_IDS
        for year in (None, -5, 1994)
    ]
    songs_df = build_songs(make_catalog(spark, records))
    baseline = Table(
        spark, f"{lake}/plain", replace(SONGS, compression="none")
    ).overwrite(songs_df)
    songs = Table(spark, lake, SONGS).overwrite(
        build_songs(make_catalog(spark, [record()]))
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        songs.overwrite(songs_df)

    files = data_files(songs.path)
    assert collect_sorted_rows(songs.read()) == collect_sorted_rows(baseline.read())
    partition_dirs = [
        {Path(file).parent for file in paths}
        for paths in (files, data_files(baseline.path))
    ]
    assert partition_dirs[0] == partition_dirs[1]
    footers = (pq.read_metadata(Path(songs.path, file)) for file in files)
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"GZIP"}
    assert len(list(Path(songs.path).glob("*/*/*"))) == len(files)


def test_failed_write_leaves_no_rows_or_success_marker(spark, lake):
    df = spark.range(4, numPartitions=4).selectExpr(
        "'S' AS song_id", "string(id) AS artist_id", "1994 AS year", "1D AS duration"
    )
    title = F.when(
        F.col("artist_id") == "3", F.raise_error("stopped by the test")
    ).otherwise("T")
    songs = Table(spark, lake, replace(SONGS, layout=None))
    with pytest.raises(Exception, match="stopped by the test"):
        songs.overwrite(df.withColumn("title", title))
    assert songs.read().isEmpty()
    assert not Path(songs.path, "_SUCCESS").exists()
