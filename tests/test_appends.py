"""Tests for shuffles and ID assignment in incremental fact table loads. All rows are synthetic."""

import re
from datetime import date

from playlake.plans import incremental
from playlake.scratch import materialize
from playlake.sources.parquet import Table
from tests.compare import collect_sorted_rows
from tests.rows import make_catalog, make_event, make_log, to_epoch_ms, record
from tests.stops import stop_at
from tests.watching import capture_write_plans


def test_single_shuffle_deduplicates_skips_existing_plays_and_partitions_output(
    spark, lake, monkeypatch
):
    fact_table = Table(spark, lake, incremental.INCREMENTAL_SONGPLAYS)
    catalog_df = materialize(incremental.match_records(make_catalog(spark, [record()])))
    incremental.load_new_files(fact_table, make_log(spark, [make_event()]), catalog_df)
    plans = capture_write_plans(monkeypatch)
    events = [
        make_event(user_id=user_id, file_date=date(2018, 12, day))
        for user_id in "12"
        for day in (9, 2)
    ]
    incremental.load_new_files(fact_table, make_log(spark, events), catalog_df)
    assert re.findall(r"(hash|range)partitioning", plans[-1]) == ["range"]
    stored_rows = collect_sorted_rows(
        fact_table.read().select("user_id", "first_file_date")
    )
    assert stored_rows == [("1", date(2018, 11, 15)), ("2", date(2018, 12, 2))]


def test_ids_from_interrupted_run_are_not_reused_for_another_month(spark, lake):
    fact_table = Table(spark, lake, incremental.INCREMENTAL_SONGPLAYS)
    catalog_df = incremental.match_records(make_catalog(spark, [record()]))
    with stop_at(Table, "append", after=True):
        incremental.load_new_files(
            fact_table, make_log(spark, [make_event()]), catalog_df
        )
    incremental.load_new_files(
        fact_table,
        make_log(spark, [make_event(ts=to_epoch_ms("2019-01-05"))]),
        catalog_df,
    )
    assert len(set(collect_sorted_rows(fact_table.read().select("songplay_id")))) == 2


def test_plays_with_unknown_titles_are_filtered_before_title_join(
    cluster_like, lake, monkeypatch
):
    join_inputs = []
    original_match_titles = incremental.match_titles
    monkeypatch.setattr(
        incremental,
        "match_titles",
        lambda df, *args: join_inputs.append(df) or original_match_titles(df, *args),
    )
    fact_table = Table(cluster_like, lake, incremental.INCREMENTAL_SONGPLAYS)
    log_df = make_log(
        cluster_like,
        [make_event(), *(make_event(song=f"Unknown {i}") for i in range(50))],
    )
    catalog_df = incremental.match_records(make_catalog(cluster_like, [record()]))
    incremental.load_new_files(fact_table, log_df, catalog_df)
    assert (join_inputs[0].count(), fact_table.read().count()) == (1, 1)
