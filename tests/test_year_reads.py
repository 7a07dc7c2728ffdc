"""Tests for writing songs and reading one year partition. All songs and the corrupt file are synthetic."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playlake.plans.queries import songs_of_one_year
from playlake.plans.star import SONGS, SONGS_BY_YEAR, build_songs
from playlake.sources import layouts, parquet
from playlake.sources.parquet import Table
from tests.compare import collect_sorted_rows
from tests.rows import make_catalog, record, write_files


def test_year_read_task_count_does_not_scale_with_artist_count(spark, tmp_path):
    sc = spark.sparkContext
    num_artists = 40 * sc.defaultParallelism
    catalog_df = make_catalog(
        spark, [record(artist_id=f"A{i}", year=1994) for i in range(num_artists)]
    )
    catalog_df.write.parquet(str(tmp_path / "song_catalog.parquet"))
    sc.setLocalProperty("spark.jobGroup.id", str(tmp_path))
    try:
        songs = collect_sorted_rows(songs_of_one_year(spark, str(tmp_path)))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert songs == collect_sorted_rows(
        catalog_df.select("song_id", "title", "duration")
    )
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(tmp_path)))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) <= num_artists // 5


@pytest.mark.parametrize("spec", [SONGS, SONGS_BY_YEAR], ids=["by_artist", "by_year"])
@pytest.mark.parametrize("mounted", [True, False], ids=["mounted", "remote"])
def test_year_read_returns_all_rows_and_prunes_other_partitions(
    spark, lake, monkeypatch, spec, mounted
):
    records = [
        record(song_id, artist_id=artist_id, year=year)
        for song_id in ("S1", None)
        for artist_id in (None, "", "007", "a/b=c")
        for year in (None, 199, 1994)
    ]
    songs = Table(spark, lake, spec).overwrite(
        build_songs(make_catalog(spark, records))
    )
    write_files(
        Path(songs.path), {"year=19940/artist_id=A/part-0.parquet": ["damaged"]}
    )
    if not mounted:
        monkeypatch.setattr(parquet, "mounted_path", lambda spark, path: None)
    rows = collect_sorted_rows(songs.read_all(year=1994))
    assert len(rows) == 8
    assert rows == collect_sorted_rows(songs.read(year=1994))
    missing_year_df = songs.read_all(year=2000)
    assert (missing_year_df.dtypes, collect_sorted_rows(missing_year_df)) == (
        songs.read(year=1994).dtypes,
        [],
    )
    with pytest.raises(ValueError, match="partitioned by"):
        songs.read_all(duration=1)


def test_only_large_files_use_dictionary_encoding(spark, lake):
    records = [record(f"S{i}", artist_id="many" if i else "few") for i in range(200)]
    songs = Table(spark, lake, replace(SONGS, layout=lambda df: df.coalesce(1)))
    songs.overwrite(build_songs(make_catalog(spark, records)))
    has_dictionary = {
        file.parent.name: pq.read_metadata(file)
        .row_group(0)
        .column(1)
        .has_dictionary_page
        for file in Path(songs.path).glob("*/*/*.parquet")
    }
    assert has_dictionary == {"artist_id=few": False, "artist_id=many": True}


def test_write_partition_count_rounds_up_to_multiple_of_cores(spark, monkeypatch):
    num_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(layouts, "shuffle_tasks", lambda df: num_cores + 1)
    assert (
        layouts.range_partitioned("id")(
            spark.range(1000 * num_cores)
        ).rdd.getNumPartitions()
        == 2 * num_cores
    )
