"""Test every registered query against its reference SQL on sample, edge-case and empty data."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from playlake.registry import all_queries, expected_sql
from tests.compare import assert_same_table, explain_plan, run_sql
from tests.rows import generate_edge_case_inputs, write_inputs

QUERIES = all_queries()

# The reference SQL cannot reproduce IDs, random samples or estimates. Other tests check their properties.
NONDETERMINISTIC_COLUMNS = {
    "songplays_fact": ["songplay_id"],
    "songplays_artist_matched": ["songplay_id"],
    "songplays_of_one_month": ["songplay_id"],
    "songplays_stable_ids": ["songplay_id"],
    "songplays_incremental_load": ["songplay_id"],
    "stream_songplays": ["songplay_id"],
    "time_table_compaction": ["files_before", "files_after"],
    "user_sample_extract": ["sampled"],
    "approx_artist_listeners": ["listeners"],
    "upgrade_propensity": ["probability"],
    "churn_risk": ["probability"],
    "listener_segments": ["segment"],
    "release_year_estimate": ["estimated_year"],
    "hourly_plays_forecast": ["forecast_plays"],
}


@dataclass(frozen=True)
class QueryResults:
    """Query results and physical plans for one data directory."""

    data_dir: str
    results: dict[str, Future[pa.Table]]
    plans: dict[str, str]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def run(
    request, spark, cluster_like, sample_data, tmp_path_factory
) -> Iterator[QueryResults]:
    """Run the selected queries concurrently, since a single query on small data leaves cores idle."""
    tmp_dir = tmp_path_factory.mktemp(request.param)
    if request.param == "sample":
        session, data_dir = spark, sample_data
    elif request.param == "awkward":
        session, data_dir = cluster_like, write_inputs(
            tmp_dir, **generate_edge_case_inputs(seed=1)
        )
    else:
        session, data_dir = spark, write_inputs(tmp_dir)

    plans = {}

    def execute_query(name: str) -> pa.Table:
        result_df = QUERIES[name](session, data_dir)
        plans[name] = explain_plan(result_df)
        return result_df.toArrow()

    selected_tests = (
        item for item in request.session.items if "run" in item.fixturenames
    )
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(max_workers=6)
    yield QueryResults(
        data_dir,
        {name: pool.submit(execute_query, name) for name in query_names},
        plans,
    )
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if expected_sql(QUERIES[name])]
)
def test_query_matches_reference_sql(run, name):
    actual = (
        run.results[name].result().drop_columns(NONDETERMINISTIC_COLUMNS.get(name, []))
    )
    assert_same_table(actual, run_sql(expected_sql(QUERIES[name]), run.data_dir))


@pytest.mark.parametrize("name", QUERIES)
def test_query_plan_avoids_cross_joins_and_python_workers(run, name):
    run.results[name].result()
    assert run.plans[name].startswith("== Physical Plan ==")
    for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython", "ExistingRDD"):
        assert operator not in run.plans[name]


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, columns in NONDETERMINISTIC_COLUMNS.items()
        if "songplay_id" in columns
    ],
)
def test_songplay_ids_are_non_null_and_unique(run, name):
    ids = run.results[name].result()["songplay_id"]
    assert pc.count_distinct(ids).as_py() == len(ids)
