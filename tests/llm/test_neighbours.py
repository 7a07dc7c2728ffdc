"""Tests that compare the nearest-neighbour index with brute-force search."""

import numpy as np
import pyarrow as pa
import pytest

from playlake.llm import inputs, queries
from playlake.llm.learned_partitions import partition_graph, build_knn_graph
from playlake.llm.neighbours import build_index
from tests.compare import collect_sorted_rows
from tests.llm.corpus import with_clashing_columns


def make_vectors(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def make_clustered_points(num_points: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 16))
    points = centres[rng.integers(40, size=num_points)] + rng.normal(
        0, 0.4, (num_points, 16)
    )
    return points.astype(np.float32)


def exact_neighbours(points: np.ndarray, query_ids) -> list[tuple]:
    points = points.astype(np.float64)
    norms = np.linalg.norm(points, axis=1)
    results = []
    for query_id in query_ids:
        scores = (points * points[query_id]).sum(axis=1) / (norms * norms[query_id])
        nearest = [
            idx for idx in np.argsort(-scores, kind="stable")[:6] if idx != query_id
        ][:5]
        results += [
            (query_id, rank, idx, scores[idx]) for rank, idx in enumerate(nearest, 1)
        ]
    return results


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    scores = {(row[0], row[2]): row[3] for row in actual}
    assert len(scores) == len(actual) == len(expected)
    hits = [
        scores.get((row[0], row[2])) == pytest.approx(row[3], 1e-12) for row in expected
    ]
    return np.mean(hits)


def test_partitions_are_balanced_and_colocate_neighbours(spark):
    points = make_clustered_points(2001)
    graph = build_knn_graph(
        spark, points / np.linalg.norm(points, axis=1, keepdims=True)
    )
    partition_ids = partition_graph(graph, halvings=3)
    assert sorted(np.bincount(partition_ids)) == [250] * 7 + [251]
    assert np.mean(partition_ids[graph] == partition_ids[:, None]) > 0.85


def test_few_probes_give_high_recall_on_clustered_data(spark):
    points = make_clustered_points(6000)
    vectors = make_vectors(spark, enumerate(points))
    index = build_index(vectors, 5, sample_rows=3000)
    assert index.sizes.sum() == len(points)
    assert index.probes <= len(index.sizes) / 4
    actual = collect_sorted_rows(index.search(vectors.filter("vec_id % 10 = 0"), 5))
    assert recall(actual, exact_neighbours(points, range(0, 6000, 10))) > 0.95


def test_search_handles_skew_and_is_independent_of_tile_size(cluster_like):
    points = make_clustered_points(1500)
    points[::3] = points[0]
    vectors = make_vectors(cluster_like, enumerate(points))
    index = build_index(vectors, 5)
    actual = collect_sorted_rows(index.search(vectors, 5, tile_rows=100))
    assert actual == collect_sorted_rows(index.search(vectors, 5))
    assert [row[2] for row in actual if row[0] == 6] == [0, 3, 9, 12, 15]
    assert recall(actual, exact_neighbours(points, range(1500))) > 0.95


def test_ignores_invalid_vectors_and_deduplicates_rows(spark):
    valid_rows = [(0, [1, 0]), (1, [0, 2]), (1, [0, 2]), (2, [0, -3]), (3, [-1e30, 0])]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
        [1, 2, 3],
    ]
    vectors = make_vectors(
        spark, [*valid_rows, *enumerate(invalid_vectors, 4), (None, [1, 1])]
    )
    vectors = with_clashing_columns(vectors)
    actual = collect_sorted_rows(build_index(vectors, 5).search(vectors, 5))
    assert actual[:3] == [(0, 1, 1, 0.0), (0, 2, 2, 0.0), (0, 3, 3, -1.0)]
    assert [row[0] for row in actual] == [0, 0, 0, 1, 1, 1, 2, 2, 2, 3, 3, 3]


@pytest.mark.parametrize("rows", [[], [(0, [1, 2])]])
def test_search_returns_no_rows_without_candidates(spark, rows):
    vectors = make_vectors(spark, rows)
    assert build_index(vectors, 5).search(vectors, 5).collect() == []


def test_query_meets_recall_target_on_unclustered_data(spark, large_sample_data):
    embeddings = inputs.embeddings(spark, large_sample_data).toArrow().sort_by("vec_id")
    points = np.array(embeddings["embedding"].to_pylist())
    actual = collect_sorted_rows(queries.nearest_embeddings(spark, large_sample_data))
    assert recall(actual, exact_neighbours(points, range(0, len(points), 50))) >= 0.9
