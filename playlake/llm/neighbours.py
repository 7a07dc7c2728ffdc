"""Approximate nearest neighbour search by cosine similarity over learned partitions.

Each vector is assigned to its most probable partition. A query probes several of its most probable
partitions, where candidates are ranked exactly. The number of probes required depends on the data,
so it is calibrated at build time against a brute-force search over all rows.

Queries and vectors are cogrouped in bounded-size tiles, so neither side is broadcast and a skewed
partition, such as one holding a third of the rows, is split across many tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from playlake.functions.keys import hash_bucket
from playlake.llm.batches import apply_in_slices, as_matrix, lengths_to_offsets
from playlake.llm.learned_partitions import Router, fit_router, rank_within_groups
from playlake.llm.training import bounded_sample
from playlake.operators.ranking import top_per_group
from playlake.scratch import materialize

SAMPLE_ROWS_PER_PARTITION = 64

_SCORES_PER_STEP = 1 << 20
# The matrix product is only used to shortlist, as its rounding depends on a vector's position.
_SHORTLIST_MARGIN = 1e-9
_RESULT_SCHEMA = "query_id long, vec_id long, score double, partition int"


@dataclass(frozen=True)
class VectorIndex:
    """Indexed `rows` with their `partition`, plus the metadata needed to search them.

    `recall` is the fraction of the trial queries' true neighbours found in their top `probes`
    partitions.
    """

    rows: DataFrame
    router: Router
    sizes: np.ndarray
    probes: int
    recall: float

    def search(
        self,
        queries: DataFrame,
        k: int,
        tile_rows: int = 16_384,
        key: str = "vec_id",
        vector: str = "embedding",
    ) -> DataFrame:
        """Return each query's approximate top `k`: `query_id`, 1-based `rank`, `vec_id`, `score`.

        The score is double-precision cosine similarity, with ties broken by the smaller id. Rows
        with the query's own id are excluded. A query returns fewer than `k` results only if the
        index has too few rows. Invalid queries are dropped by the same rules as indexed vectors.
        `tile_rows` controls task size and does not affect the results.
        """
        route = partial(_route_queries, self.router, self.sizes, self.probes, k)
        query_df = _filter_valid_vectors(queries, key, vector).filter(
            F.size("vector") == len(self.router.weights)
        )
        query_df = query_df.distinct().withColumn(
            "probed", _apply_router(route, "array<int>", self.router)
        )
        query_df = materialize(query_df).select(
            "id", "vector", F.explode("probed").alias("partition")
        )

        num_shards = _tiles_per_partition(self.sizes, tile_rows)
        num_blocks = _tiles_per_partition(
            _partition_sizes(query_df, len(self.sizes)), tile_rows
        )
        query_tiles = _tiles(
            query_df, own=("block", num_blocks), each=("shard", num_shards)
        )
        row_tiles = _tiles(
            self.rows, own=("shard", num_shards), each=("block", num_blocks)
        )
        candidates = query_tiles.cogroup(row_tiles).applyInArrow(
            lambda query_tile, row_tile: _exact_knn(query_tile, row_tile, k),
            _RESULT_SCHEMA,
        )
        rank = F.col("position").alias("rank")
        return _top_k_per_query(candidates, k).select(
            "query_id", rank, "vec_id", "score"
        )


def build_index(
    vectors: DataFrame,
    k: int,
    target_recall: float = 0.98,
    sample_rows: int = 20_000,
    max_trial_queries: int = 500,
    key: str = "vec_id",
    vector: str = "embedding",
) -> VectorIndex:
    """Build an index over all vectors, tuned for a recall@k of about `target_recall`.

    Partitions are learned from a sample of at most `sample_rows` vectors, of which up to
    `max_trial_queries` are held out to calibrate the number of probes. The partition count is about
    half the square root of the row count, capped at one per `SAMPLE_ROWS_PER_PARTITION` samples.

    A row is dropped if its integer key is null, or if its vector is null, is zero, contains a null
    or non-finite value, or differs from the most common dimension. Rows are deduplicated and other
    columns are ignored. An empty index returns no results.
    """
    valid_df = _filter_valid_vectors(vectors, key, vector)
    dim = valid_df.agg(F.mode(F.size("vector"), deterministic=True)).first()[0] or 1
    valid_df = materialize(valid_df.filter(F.size("vector") == dim).distinct())
    sample = bounded_sample(valid_df, ["id", "vector"], sample_rows).toArrow()
    trial_queries = sample[: min(max_trial_queries, len(sample) // 4)]
    train_vectors = np.unique(
        _l2_normalize(sample["vector"][len(trial_queries) :], dim), axis=0
    )
    num_partitions = min(
        math.sqrt(valid_df.count()) / 2, len(train_vectors) / SAMPLE_ROWS_PER_PARTITION
    )
    router = fit_router(
        vectors.sparkSession, train_vectors, int(math.log2(max(num_partitions, 1)))
    )

    assigned_df = valid_df.withColumn(
        "partition", _apply_router(partial(_assign_partitions, router), "int", router)
    )
    rows = materialize(assigned_df)
    sizes = _partition_sizes(rows, len(router.biases))
    exhaustive_index = VectorIndex(rows, router, sizes, probes=len(sizes), recall=1.0)
    if len(sizes) == 1 or not len(trial_queries):
        return exhaustive_index
    required_probes = np.sort(
        _measure_required_probes(exhaustive_index, trial_queries, k)
    )
    probes = int(required_probes[math.ceil(target_recall * len(required_probes)) - 1])
    return replace(
        exhaustive_index,
        probes=probes,
        recall=float(np.mean(required_probes <= probes)),
    )


def _measure_required_probes(
    index: VectorIndex, trial_queries: pa.Table, k: int
) -> np.ndarray:
    """Find the true neighbours by brute force and return the probe count needed to reach each."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _exact_knn(trial_queries, pa.table(batch), k).to_batches()

    ground_truth = _top_k_per_query(
        index.rows.mapInArrow(search_batches, _RESULT_SCHEMA), k
    ).select("query_id", "partition")
    ranking = index.router.ranking(
        _l2_normalize(trial_queries["vector"], len(index.router.weights))
    )
    probe_ranks = dict(
        zip(trial_queries["id"].to_pylist(), ranking.argsort(axis=1) + 1)
    )
    required_probes = [
        probe_ranks[query_id][partition]
        for query_id, partition in ground_truth.collect()
    ]
    return np.array(required_probes or [len(index.sizes)])


def _filter_valid_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    df = vectors.select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")
    )
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    # Spark orders NaN above infinity, and any null element makes the sum null.
    return df.filter(
        F.col("id").isNotNull() & (squared_norm > 0) & (squared_norm < math.inf)
    )


def _apply_router(route_fn: partial, result_type: str, router: Router) -> Column:
    """Apply the router in slices to bound the size of the probability matrix."""
    dim, num_partitions = router.weights.shape
    slice_length = _SCORES_PER_STEP * dim // max(num_partitions, dim)
    return apply_in_slices(route_fn, result_type, "vector", slice_length=slice_length)


def _partition_sizes(df: DataFrame, num_partitions: int) -> np.ndarray:
    counts = dict(df.groupBy("partition").count().collect())
    return np.array([counts.get(partition, 0) for partition in range(num_partitions)])


def _tiles_per_partition(sizes: np.ndarray, tile_rows: int) -> Column:
    """Return the number of tiles that each row's partition is split into."""
    tile_counts = ", ".join(str(max(math.ceil(size / tile_rows), 1)) for size in sizes)
    return F.expr(f"array({tile_counts})[partition]")


def _tiles(
    df: DataFrame, own: tuple[str, Column], each: tuple[str, Column]
) -> GroupedData:
    """Group rows into tiles by hash-bucketing on the `own` axis and replicating along `each`."""
    bucketed = df.withColumn(own[0], hash_bucket(["id", "vector"], own[1]))
    replicated = bucketed.withColumn(
        each[0], F.explode(F.sequence(F.lit(0), each[1] - 1))
    )
    return replicated.groupBy("partition", "shard", "block")


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    return top_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)


def _l2_normalize(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = as_matrix(vectors, dim).astype(np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_partitions(router: Router, vectors: pa.Array) -> pa.Array:
    log_odds = router.log_odds(_l2_normalize(vectors, len(router.weights)))
    return pa.array(log_odds.argmax(axis=1), pa.int32())


def _route_queries(
    router: Router, sizes: np.ndarray, probes: int, k: int, vectors: pa.Array
) -> pa.Array:
    """Return each query's top `probes` partitions, adding more until they hold over `k` rows."""
    ranking = router.ranking(_l2_normalize(vectors, len(router.weights))).astype(
        np.int32
    )
    rows_before = sizes[ranking].cumsum(axis=1) - sizes[ranking]
    is_probed = ((np.arange(len(sizes)) < probes) | (rows_before <= k)) & (
        sizes[ranking] > 0
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(is_probed.sum(axis=1)), ranking[is_probed]
    )


def _exact_knn(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return each query's exact `k` nearest neighbours in `rows`."""
    query_indices = [np.empty(0, int)]
    neighbour_indices = [np.empty(0, int)]
    scores = [np.empty(0)]
    if len(queries) and len(rows):
        dim = len(rows["vector"][0])
        rows = _limit_duplicate_vectors(rows, dim, k + 1)
        query_ids = queries["id"].to_numpy()
        row_ids = rows["id"].to_numpy()
        unit_queries = _l2_normalize(queries["vector"], dim)
        unit_rows = _l2_normalize(rows["vector"], dim)
        num_blocks = math.ceil(len(queries) * len(rows) / _SCORES_PER_STEP)
        for block in np.array_split(np.arange(len(queries)), num_blocks):
            approx_scores = unit_queries[block] @ unit_rows.T
            approx_scores[query_ids[block, None] == row_ids] = -np.inf
            kth = max(len(rows) - k, 0)
            threshold = (
                np.partition(approx_scores, kth, axis=1)[:, kth, None]
                - _SHORTLIST_MARGIN
            )
            block_rows, candidates = np.nonzero(approx_scores > threshold)
            exact_scores = _cosine_similarities(
                queries, block[block_rows], rows, candidates, dim
            )
            is_top_k = (
                rank_within_groups(block_rows, -exact_scores, row_ids[candidates]) < k
            )
            query_indices.append(block[block_rows[is_top_k]])
            neighbour_indices.append(candidates[is_top_k])
            scores.append(exact_scores[is_top_k])
    neighbours = rows.select(["id", "partition"]).take(
        np.concatenate(neighbour_indices)
    )
    return pa.table(
        {
            "query_id": queries["id"].take(np.concatenate(query_indices)),
            "vec_id": neighbours["id"],
            "score": np.concatenate(scores),
            "partition": neighbours["partition"],
        }
    )


def _limit_duplicate_vectors(rows: pa.Table, dim: int, max_copies: int) -> pa.Table:
    """Keep the `max_copies` smallest ids per distinct vector, since ties are broken by id."""
    matrix = as_matrix(rows["vector"], dim)
    vector_bytes = matrix.view(f"V{matrix.itemsize * dim}").ravel()
    groups = np.unique(vector_bytes, return_inverse=True)[1]
    return rows.filter(
        rank_within_groups(groups, rows["id"].to_numpy()) < max_copies
    ).combine_chunks()


def _cosine_similarities(
    left: pa.Table,
    left_indices: np.ndarray,
    right: pa.Table,
    right_indices: np.ndarray,
    dim: int,
) -> np.ndarray:
    """Compute the cosine similarity of each row pair, with rounding independent of row position."""
    left_matrix = as_matrix(left["vector"], dim)
    right_matrix = as_matrix(right["vector"], dim)
    similarities = np.empty(len(left_indices))
    step = max(_SCORES_PER_STEP // dim, 1)
    for batch in (
        slice(start, start + step) for start in range(0, len(similarities), step)
    ):
        a = left_matrix[left_indices[batch]].astype(np.float64)
        b = right_matrix[right_indices[batch]].astype(np.float64)
        norm_products = np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1)
        similarities[batch] = (a * b).sum(axis=1) / norm_products
    return similarities
