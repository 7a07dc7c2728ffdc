"""Bounded training data sampling and optimizers shared by the small models."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.expressions import empty_if_null
from playlake.scratch import materialize


def bounded_sample(df: DataFrame, key_cols: Sequence[str], max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows by taking those with the smallest hashes of `key_cols`."""
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit("sample"), *key_cols), 11) / 2.0**53
    )
    # Pre-filter so that each task does not send its own `max_rows` rows to the global limit.
    sample_fraction = (max_rows + 10 * max_rows**0.5 + 10) / max(df.count(), 1)
    return (
        df.filter(uniform_hash < sample_fraction)
        .orderBy(uniform_hash, *key_cols)
        .limit(max_rows)
    )


def join_texts(docs: DataFrame, sample: DataFrame, key: str, text: str) -> DataFrame:
    """Join `text` onto a broadcastable sample by `key`, taking the minimum for duplicate keys."""
    texts = docs.select(F.col(key).alias("key"), empty_if_null(text).alias("text"))
    joined = texts.join(F.broadcast(sample), "key")
    return joined.groupBy(*sample.columns).agg(F.min("text").alias("text"))


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int, key: str, text: str
) -> DataFrame:
    """Return the `key`, boolean `label` and `text` of at most `max_rows` labelled documents.

    Null labels and labels with no matching document are dropped. Multiple labels for a document are
    resolved by majority vote, with ties treated as positive.
    """
    votes = labels.select(
        F.col(key).alias("key"), F.col(label).cast("int").alias("vote")
    ).dropna()
    majority_labels = votes.groupBy("key").agg((F.avg("vote") >= 0.5).alias("label"))
    matched_labels = materialize(
        majority_labels.join(docs.select(F.col(key).alias("key")).distinct(), "key")
    )
    return join_texts(
        docs, materialize(bounded_sample(matched_labels, ["key"], max_rows)), key, text
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a numerically stable form that avoids overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray | float, penalty: float
) -> np.ndarray:
    """Return weights minimizing the L2-regularized mean logistic loss, using damped Newton steps."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        sample_losses = np.logaddexp(0, logits) - targets * logits
        return sample_losses.sum() / n_samples + penalty * weights @ weights / 2

    n_samples = max(len(features), 1)
    weights = np.zeros(features.shape[1])
    while True:
        probabilities = sigmoid(features @ weights)
        gradient = (probabilities - targets) @ features / n_samples + penalty * weights
        hessian = (
            (features.T * (probabilities * (1 - probabilities))) @ features / n_samples
        )
        step = np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)
        while gradient @ step > 1e-12 and compute_loss(weights - step) >= compute_loss(
            weights
        ):
            step /= 2
        if not gradient @ step > 1e-12:
            return weights
        weights = weights - step


def optimize_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    learning_rate: float,
) -> None:
    """Update the parameters in place using Adam, decaying the learning rate linearly to zero."""
    first_moments = [np.zeros_like(param) for param in parameters]
    second_moments = [np.zeros_like(param) for param in parameters]
    for step in range(1, steps + 1):
        step_size = (
            learning_rate
            * (1 - step / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, first_moment, second_moment, gradient in zip(
            parameters, first_moments, second_moments, gradient_fn()
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
