"""Learned vector space partitioning that keeps nearest neighbours in the same partition.

The k-NN graph of a bounded sample is split into balanced partitions with a small edge cut. A
classifier trained on these partitions then routes arbitrary vectors (Dong et al.: Learning Space
Partitions for Nearest Neighbor Search, ICLR 2020). All vectors are assumed to be L2-normalized.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from playlake.llm.batches import as_matrix
from playlake.llm.training import optimize_adam

GRAPH_DEGREE = 15
SMOOTHING_STEPS = 30
SWAP_SWEEPS = 40
ROUTER_STEPS = 400
ROUTER_BATCH_ROWS = 1024
ROUTER_LEARNING_RATE = 0.3

_SCORES_PER_STEP = 1 << 22


@dataclass(frozen=True)
class Router:
    """A softmax classifier that maps vectors to partitions."""

    weights: np.ndarray
    biases: np.ndarray

    def log_odds(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's logits (unnormalized log probabilities) over the partitions."""
        return vectors @ self.weights + self.biases

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Return the partition ids for each vector, in descending order of probability."""
        return np.argsort(-self.log_odds(vectors), axis=1, kind="stable")


def fit_router(spark: SparkSession, sample: np.ndarray, halvings: int) -> Router:
    """Fit a router with `2 ** halvings` partitions on a sample of distinct vectors."""
    router = Router(np.zeros((sample.shape[1], 2**halvings)), np.zeros(2**halvings))
    if not halvings:
        return router
    graph = build_knn_graph(spark, sample)
    labels = partition_graph(graph, halvings)
    # Include the neighbours' partitions in the targets, since those are what a query must probe.
    target_labels = np.column_stack([labels, labels[graph]])
    rng = np.random.default_rng(0)

    def compute_gradients() -> list[np.ndarray]:
        batch_indices = rng.integers(len(sample), size=ROUTER_BATCH_ROWS)
        logits = router.log_odds(sample[batch_indices])
        errors = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors /= errors.sum(axis=1, keepdims=True)
        for targets in target_labels[batch_indices].T:
            errors[np.arange(len(batch_indices)), targets] -= 1 / target_labels.shape[1]
        return [sample[batch_indices].T @ errors, errors.sum(axis=0)]

    optimize_adam(
        [router.weights, router.biases],
        compute_gradients,
        ROUTER_STEPS,
        ROUTER_LEARNING_RATE,
    )
    return router


def build_knn_graph(spark: SparkSession, sample: np.ndarray) -> np.ndarray:
    """Return the indices of each vector's nearest neighbours, searching row blocks in parallel."""
    vectors = sample.astype(np.float32)
    degree = min(GRAPH_DEGREE, len(sample) - 1)
    block_size = max(_SCORES_PER_STEP // len(vectors), 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start in (start for batch in batches for start in batch["id"].to_pylist()):
            scores = vectors[start : start + block_size] @ vectors.T
            nodes = start + np.arange(len(scores))
            scores[nodes - start, nodes] = -np.inf
            nearest = np.argpartition(scores, -degree, axis=1)[:, -degree:]
            yield pa.record_batch([nodes, pa.array(list(nearest))], ["node", "nearest"])

    blocks = spark.range(0, len(vectors), block_size)
    graph = blocks.mapInArrow(search, "node long, nearest array<long>").toArrow()
    return as_matrix(graph.sort_by("node")["nearest"], degree)


def partition_graph(graph: np.ndarray, halvings: int) -> np.ndarray:
    """Split a graph into `2 ** halvings` partitions whose sizes differ by at most one node."""
    rng = np.random.default_rng(0)
    labels = np.zeros(len(graph), np.int64)
    for _ in range(halvings):
        labels = _bisect_partitions(graph, labels, rng)
    for _ in range(SWAP_SWEEPS):
        labels = _refine_by_swaps(graph, labels, rng)
    return labels


def _bisect_partitions(
    graph: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Bisect each partition at the median of random values smoothed over its internal edges.

    Smoothing approximates the partition's Fiedler vector, in which neighbours have similar values.
    """
    nodes, slots = np.nonzero(labels[graph] == labels[:, None])
    neighbours = graph[nodes, slots]
    src = np.concatenate([nodes, neighbours])
    dst = np.concatenate([neighbours, nodes])
    degrees = np.bincount(src, minlength=len(labels))
    sizes = np.bincount(labels)[labels]
    values = rng.normal(size=len(labels))
    for _ in range(SMOOTHING_STEPS):
        values = (values + np.bincount(src, values[dst], len(labels))) / (1 + degrees)
        values -= np.bincount(labels, values)[labels] / sizes
    return 2 * labels + (2 * rank_within_groups(labels, values) >= sizes)


def _refine_by_swaps(
    graph: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Swap node pairs between partitions to reduce the edge cut while preserving partition sizes."""
    knn_labels = labels[graph]
    votes = (knn_labels[:, :, None] == knn_labels[:, None, :]).sum(axis=2) + rng.random(
        graph.shape
    )
    is_internal = knn_labels == labels[:, None]
    votes[is_internal] = 0
    targets = knn_labels[np.arange(len(labels)), votes.argmax(axis=1)]
    gains = votes.max(axis=1) - is_internal.sum(axis=1)

    # For each partition pair, match the nth highest-gain move with the nth in the other direction.
    pair_key = np.minimum(labels, targets) * len(labels) + np.maximum(labels, targets)
    ranks = rank_within_groups(2 * pair_key + (labels < targets), -gains)
    order = np.lexsort([ranks, pair_key])
    a, b = order[:-1], order[1:]
    should_swap = (
        (pair_key[a] == pair_key[b])
        & (ranks[a] == ranks[b])
        & (gains[a] + gains[b] > 1)
    )
    swapped_nodes = np.concatenate([a[should_swap], b[should_swap]])
    return np.where(np.isin(np.arange(len(labels)), swapped_nodes), targets, labels)


def rank_within_groups(groups: np.ndarray, *sort_keys: np.ndarray) -> np.ndarray:
    """Return zero-based ranks within each group, ordered by `sort_keys` from first to last."""
    order = np.lexsort([*reversed(sort_keys), groups])
    ranks = np.empty(len(groups), np.int64)
    ranks[order] = np.arange(len(groups)) - np.searchsorted(
        groups[order], groups[order]
    )
    return ranks
