"""Tests for table storage, raw data directories and scratch directories."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from playlake.schemas import BIGINT, INT, STRING, fields
from playlake.scratch import (
    materialize,
    release,
    shared_folder,
    materialize_and_release,
    temporary_steps,
)
from playlake.session import run_concurrently, session_settings
from playlake.sources.layouts import clustered
from playlake.sources.parquet import Table, TableSpec
from playlake.sources.snapshots import Ledger, SnapshotTable
from tests.compare import data_files, sort_rows, collect_sorted_rows
from tests.rows import make_dataframe
from tests.stops import stop_at

ITEMS_SPEC = TableSpec(
    "items", fields(id=BIGINT, year=INT, owner=STRING), ("year", "owner")
)


def items(spark, *rows):
    return make_dataframe(spark, rows, ITEMS_SPEC.schema)


def test_partition_values_round_trip(spark, lake):
    rows = [(1, 0, "007"), (2, None, "a/b=c"), (3, -5, None), (4, 1994, "é %41")]
    table = Table(spark, lake, ITEMS_SPEC).overwrite(items(spark, *rows, (5, 1994, "")))
    assert collect_sorted_rows(table.read()) == [*rows, (5, 1994, None)]


def test_overwrite_replaces_all_partitions_even_in_dynamic_mode(spark, lake):
    table = Table(spark, lake, ITEMS_SPEC).overwrite(items(spark, (1, 1994, "a")))
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        table.overwrite(items(spark, (2, 1995, "b")))
    assert collect_sorted_rows(table.read()) == [(2, 1995, "b")]


def test_reading_a_partition_lists_only_its_files(spark, lake):
    table = Table(spark, lake, ITEMS_SPEC).overwrite(
        items(spark, (1, 1994, "a"), (2, 1995, "a"))
    )
    assert collect_sorted_rows(table.read(year=1994)) == [(1, 1994, "a")]
    assert len(table.read(year=1994).inputFiles()) == 1
    assert collect_sorted_rows(table.read_files("year=1995/*/*.parquet")) == [(2,)]
    with pytest.raises(ValueError, match="partitioned by"):
        table.read(id=1)


def test_empty_or_missing_data_reads_as_empty_dataframe(spark, lake):
    table = Table(spark, lake, ITEMS_SPEC)
    missing_table_df = table.read()
    table.overwrite(items(spark))
    for df in (missing_table_df, table.read(), table.read(year=1994)):
        assert df.dtypes == items(spark).dtypes
        assert df.isEmpty()


def test_append_ignores_task_output_from_interrupted_write(spark, lake):
    table = Table(spark, lake, replace(ITEMS_SPEC, partition_by=()))
    items(spark, (1, 1994, "a")).write.parquet(
        f"{table.path}/_temporary/0/task_1_0001_m_000000"
    )
    table.append(items(spark, (2, 1994, "a")))
    assert collect_sorted_rows(table.read()) == [(2, 1994, "a")]


def test_clustering_coalesces_small_partitions_and_splits_large_ones(spark, lake):
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "id", "1994 AS year", "'a' AS owner"
    )
    table = Table(spark, lake, replace(ITEMS_SPEC, layout=clustered("year")))
    assert len(data_files(table.overwrite(df).path)) == 1
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}
    ):
        assert len(data_files(table.overwrite(df).path)) > 2


def test_ledger_increases_monotonically_across_pages(spark, lake, monkeypatch):
    monkeypatch.setattr(Ledger, "PAGE_SIZE", 2)
    ledger = Ledger(spark, lake)
    for version in (1, 2, 9, 10, 2**40):
        ledger.record(version)
        assert ledger.last() == version
    assert len(list(Path(lake).iterdir())) == 3
    with pytest.raises(RuntimeError, match="already reached"):
        ledger.record(11)


def test_snapshot_publish_is_atomic_and_limits_retained_versions(spark, lake):
    table = SnapshotTable(spark, lake, ITEMS_SPEC)
    assert collect_sorted_rows(table.read()) == []
    for item_id in range(4):
        table.publish(
            table.read().union(items(spark, (item_id, 1994, "a"))).coalesce(1)
        )
    with stop_at(Ledger, "record"):
        table.publish(items(spark, (99, 1994, "a")))
    assert collect_sorted_rows(table.read().select("id")) == [(0,), (1,), (2,), (3,)]
    assert len(data_files(table.path)) == SnapshotTable.SLOTS


def input_files_exist(df) -> bool:
    return all(Path(urlparse(file).path).exists() for file in df.inputFiles())


def test_release_deletes_only_materialized_intermediates(spark, lake):
    source_df = (
        Table(spark, lake, ITEMS_SPEC).overwrite(items(spark, (1, 1994, "a"))).read()
    )
    first_df = materialize_and_release(source_df, source_df.select("id"))
    second_df = materialize_and_release(first_df, first_df)
    release(first_df, second_df.select("id"))
    assert [input_files_exist(df) for df in (source_df, first_df, second_df)] == [
        True,
        False,
        True,
    ]


def test_temporary_steps_cleans_up_only_its_own_scope(spark):
    outer_df = materialize(spark.range(3))
    with temporary_steps(spark):
        (threaded_df,) = run_concurrently(spark, lambda: materialize(outer_df))
        with temporary_steps(spark):
            nested_df = materialize(threaded_df)
        assert not input_files_exist(nested_df)
        assert collect_sorted_rows(threaded_df) == sort_rows([(0,), (1,), (2,)])
    assert input_files_exist(outer_df)
    assert not input_files_exist(threaded_df)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
        sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=sc, conf=conf)

    assert (
        shared_folder(make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session({}))
