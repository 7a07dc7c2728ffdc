"""Test full loads from JSON files against hand-computed results, using synthetic records."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playlake.operators.sizing import is_estimated_broadcastable
from playlake.plans import star
from playlake.plans.star import Star
from playlake.scratch import materialize
from playlake.sources import inputs
from tests.compare import max_partition_share, explain_plan, collect_sorted_rows
from tests.rows import (
    NOON_MS,
    make_catalog,
    make_event,
    json_line,
    make_log,
    to_epoch_ms,
    record,
    write_files,
)

CATALOG = [
    record("S1", "Intro", artist_location="X"),
    record(
        "S2", "Intro", artist_id="A2", artist_name="Bob", artist_location="", year=0
    ),
    *[
        record(
            "S3",
            "Anthem",
            artist_location="Y",
            artist_latitude=1.0,
            artist_longitude=2.0,
        )
    ]
    * 2,
    record("S4", None, artist_id="A3", artist_name="Cy", year=1999),
]
LOG = [
    make_event(ts=to_epoch_ms("2018-11-01 00:00:00.123")),
    *[make_event(ts=to_epoch_ms("2018-11-02"), level="paid", song="Anthem")] * 2,
    make_event(ts=to_epoch_ms("2018-12-31"), user_id="2", song="Missing"),
    make_event(ts=to_epoch_ms("2018-11-04 06:30"), user_id="2", song="intro"),
    make_event(ts=None, user_id="3", song=None),
    make_event(page="Home", user_id="4"),
    make_event(page=None, user_id="5"),
]


@pytest.fixture(scope="module")
def raw_folder(tmp_path_factory) -> str:
    files = {
        f"song_data/A/B/C/{i}.json": [json.dumps(row)] for i, row in enumerate(CATALOG)
    }
    files["log_data/2018/11/events.json"] = [*map(json_line, LOG), '{"cut off', ""]
    files["log_data/events.json"] = [
        json_line(make_event(user_id="9", ts=to_epoch_ms("2019-01-05")))
    ]
    return write_files(tmp_path_factory.mktemp("raw"), files)


def test_catalog_with_millions_of_duplicates_is_not_broadcast(spark):
    duplicates_df = (
        make_catalog(spark, [record()]).crossJoin(spark.range(3_000_000)).drop("id")
    )
    catalog_df = materialize(duplicates_df)
    assert is_estimated_broadcastable(catalog_df)
    assert "Broadcast" not in explain_plan(
        star.build_songplays(make_log(spark, [make_event()]), catalog_df)
    )


def test_stable_ids_are_unchanged_by_reordered_duplicated_and_added_rows(spark):
    events = [
        make_event(location=None),
        make_event(location=""),
        make_event(user_agent=""),
    ]
    first_load = collect_sorted_rows(
        star.build_stable_songplays(
            make_log(spark, events), make_catalog(spark, CATALOG)
        )
    )
    extended_log_df = make_log(spark, [*LOG, *reversed(events), *events]).repartition(3)
    extended_catalog_df = make_catalog(spark, [record("S0"), *reversed(CATALOG)])
    second_load = collect_sorted_rows(
        star.build_stable_songplays(extended_log_df, extended_catalog_df)
    )
    assert len({row[0] for row in first_load}) == len(first_load) == 6
    assert set(first_load) < set(second_load)


def test_catalog_join_distributes_hot_key_across_partitions(many_tasks):
    log_df = make_log(many_tasks, [make_event(ts=NOON_MS + i) for i in range(4_000)])
    assert (
        max_partition_share(
            star.build_songplays(log_df, make_catalog(many_tasks, CATALOG))
        )
        < 0.15
    )


def test_fact_plan_pushes_down_filter_prunes_columns_and_avoids_python_udfs(
    spark, sample_data
):
    log_df = inputs.listen_log(spark, sample_data)
    catalog_df = inputs.song_catalog(spark, sample_data)
    plan = explain_plan(star.build_songplays(log_df, catalog_df))
    assert "EqualTo(page,NextSong)" in plan
    assert plan.count("hashpartitioning") == 1
    for unwanted in ("first_name", "artist_location", "EvalPython", "SinglePartition"):
        assert unwanted not in plan
