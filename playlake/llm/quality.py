"""Rank documents by quality with a Bradley-Terry model and reject the lowest quantile.

A document's strength is a weighted sum of its text features. The probability that one document is
preferred to another is the sigmoid of their strength difference, so the weights are fitted by
logistic regression on the feature differences of preference pairs. Strengths are only relative,
so the threshold is a quantile of the strengths across the whole corpus.
"""

import math
import string
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions import ColumnOrName
from playlake.llm.batches import apply_in_slices, as_matrix
from playlake.llm.expressions import empty_if_null
from playlake.llm.training import (
    bounded_sample,
    fit_logistic,
    sample_labelled_texts,
    sigmoid,
    join_texts,
)
from playlake.scratch import materialize

# The fraction of a text's bytes in each group is a feature, plus one feature for all other bytes.
BYTE_GROUPS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
)
BYTE_GROUPS += (" ", "\n")
WORD_BUCKETS = 64
# Kept small: the threshold falls among the hardest pairs, which a strong penalty would underfit.
L2_PENALTY = 1e-7
# Strengths lie within a few units of 0, which bounds the number of histogram bins.
BINS_PER_UNIT = 1 << 16

_BYTE_TO_GROUP = bytes(
    next(
        (
            group_id
            for group_id, group in enumerate(BYTE_GROUPS, 1)
            if chr(code) in group
        ),
        0,
    )
    for code in range(256)
)


@dataclass(frozen=True)
class QualityRanker:
    """A linear ranking model with feature weights normalized to unit length.

    For a model trained on labels, `calibration` holds the slope and intercept that convert a
    strength to the log odds of a positive label.
    """

    weights: np.ndarray
    calibration: tuple[float, float] | None = None

    def strength(self, text: ColumnOrName) -> Column:
        """Return the Bradley-Terry strength of the full text, treating null as empty."""
        weights = self.weights

        def compute_strengths(texts: pa.Array) -> pa.Array:
            return pa.array((_build_feature_matrix(texts) * weights).sum(axis=1))

        return apply_in_slices(compute_strengths, "double", empty_if_null(text))


def fit_to_preferences(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 20_000,
    key: str = "doc_id",
    text: str = "text",
) -> QualityRanker:
    """Fit a ranker on up to `max_pairs` rows of `winner` and `loser` document keys.

    Pairs with a null or unknown key are dropped. If no pairs remain, all strengths are 0.
    """
    pair_cols = ["winner", "loser"]
    pairs = materialize(
        bounded_sample(preferences.select(*pair_cols).dropna(), pair_cols, max_pairs)
    )
    doc_keys = pairs.select(F.explode(F.array(*pair_cols)).alias("key")).distinct()
    sample, features = _collect_features(join_texts(docs, doc_keys, key, text))
    key_to_index = {doc_key: i for i, doc_key in enumerate(sample["key"].to_pylist())}
    valid_pairs = [
        pair
        for pair in pairs.collect()
        if all(doc_key in key_to_index for doc_key in pair)
    ]
    winners, losers = (
        np.array([key_to_index[pair[col]] for pair in valid_pairs], int)
        for col in pair_cols
    )
    return QualityRanker(_fit_pairs(features, winners, losers))


def fit_to_labels(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 20_000,
    key: str = "doc_id",
    text: str = "text",
) -> QualityRanker:
    """Fit a ranker on `max_rows` random pairs of a positive (1) and a negative (0) document.

    Pairs are drawn from up to `max_rows` labelled documents selected by `sample_labelled_texts`.
    If either class is missing, all strengths are 0.
    """
    sample, features = _collect_features(
        sample_labelled_texts(docs, labels, label, max_rows, key, text)
    )
    is_positive = np.array(sample["label"], bool)
    positives = np.flatnonzero(is_positive)
    negatives = np.flatnonzero(~is_positive)
    rng = np.random.default_rng(0)
    num_pairs = max_rows if len(positives) and len(negatives) else 0
    weights = _fit_pairs(
        features, rng.choice(positives, num_pairs), rng.choice(negatives, num_pairs)
    )

    # Platt scaling's smoothed targets keep the slope finite when the classes are separable.
    targets = np.where(
        is_positive,
        (len(positives) + 1) / (len(positives) + 2),
        1 / (len(negatives) + 2),
    )
    design_matrix = np.column_stack([features @ weights, np.ones(len(features))])
    return QualityRanker(
        weights, tuple(fit_logistic(design_matrix, targets, penalty=1e-9))
    )


def score_quality(
    docs: DataFrame,
    ranker: QualityRanker,
    reject_fraction: float | None = None,
    pass_mark: float = 0.5,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the key, `strength`, `score` and `accepted` flag for each row.

    The lowest-ranked `reject_fraction` of rows is rejected. It defaults to the low-quality fraction
    predicted by the ranker's calibration. The score increases with strength from 0 to 1 and equals
    `pass_mark` at the threshold. Rows tied at the threshold, such as duplicates, are accepted or
    rejected together, whichever is closer to the target fraction.

    Duplicate rows are preserved, other columns are ignored, and empty input returns no rows. Null
    text is treated as empty, and text is never truncated.
    """
    strengths_df = materialize(
        docs.select(key, ranker.strength(text)).toDF("key", "strength")
    )
    threshold, spread = _threshold_and_spread(strengths_df, ranker, reject_fraction)
    log_odds = 4 * (F.col("strength") - threshold) / spread
    score = pass_mark / (pass_mark + (1 - pass_mark) * F.exp(-log_odds))
    score_cols = (score.alias("score"), (score >= pass_mark).alias("accepted"))
    return strengths_df.select(F.col("key").alias(key), "strength", *score_cols)


def filter_by_quality(
    docs: DataFrame,
    ranker: QualityRanker,
    reject_fraction: float | None = None,
    text: str = "text",
) -> DataFrame:
    """Return the rows that `score_quality` accepts, with all their columns.

    Scoring the texts twice is cheaper than shuffling them for a join with stored scores.
    """
    strengths_df = docs.select(ranker.strength(text).alias("strength"))
    threshold, _ = _threshold_and_spread(strengths_df, ranker, reject_fraction)
    return docs.filter(ranker.strength(text) >= threshold)


def _fit_pairs(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray
) -> np.ndarray:
    weights = fit_logistic(features[winners] - features[losers], 1.0, L2_PENALTY)
    return weights / (np.linalg.norm(weights) or 1)


def _threshold_and_spread(
    strengths_df: DataFrame, ranker: QualityRanker, reject_fraction: float | None
) -> tuple[float, float]:
    """Estimate a strength quantile and the mean absolute deviation around it from a histogram."""
    if reject_fraction is None and ranker.calibration is None:
        raise ValueError(
            "A ranker that knows only preferences must be told which share to reject"
        )
    histogram = strengths_df.groupBy(
        F.floor(F.col("strength") * BINS_PER_UNIT).alias("bin")
    ).count()
    bins, counts = map(np.asarray, histogram.toArrow().sort_by("bin").columns)
    if not len(bins):
        return 0.0, 1.0
    centres = (bins + 0.5) / BINS_PER_UNIT
    if reject_fraction is None:
        slope, intercept = ranker.calibration
        reject_fraction = np.average(
            sigmoid(-slope * centres - intercept), weights=counts
        )
    cdf = np.cumsum([0, *counts]) / counts.sum()
    cutoffs = [centres[0] - 1, *(centres[:-1] + centres[1:]) / 2, centres[-1] + 1]
    threshold = cutoffs[np.abs(cdf - reject_fraction).round(12).argmin()]
    return float(threshold), float(
        np.average(np.abs(centres - threshold), weights=counts)
    )


def _collect_features(sample: DataFrame) -> tuple[pa.Table, np.ndarray]:
    """Collect a bounded sample's non-text columns and features to the driver, sorted by `key`."""
    features = apply_in_slices(
        lambda texts: pa.array(list(_build_feature_matrix(texts))),
        "array<double>",
        "text",
    )
    table = (
        sample.withColumn("features", features).drop("text").toArrow().sort_by("key")
    )
    return table.drop_columns("features"), as_matrix(
        table["features"], len(_extract_features(b""))
    )


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.stack(
        [_extract_features(text) for text in texts.cast(pa.binary()).to_pylist()]
    )


def _extract_features(text: bytes) -> np.ndarray:
    """Extract length, repetition, character-class and hashed bag-of-words features."""
    word_hashes = np.fromiter(map(zlib.crc32, text.lower().split()), np.uint64)
    lines = text.split(b"\n")
    word_counts = np.unique(word_hashes, return_counts=True)[1]
    bigrams = np.sort(word_hashes[:-1] << 32 | word_hashes[1:])
    # Smooth the denominator so one repeat in a very short text does not look like heavy repetition.
    smoothed_count = len(word_hashes) + 10
    style_features = [
        math.log1p(len(word_hashes)) / 10,
        math.log1p(len(text) / max(len(word_hashes), 1)) / 3,
        (len(word_hashes) - len(word_counts)) / smoothed_count,
        (word_counts.max(initial=1) - 1) / smoothed_count,
        np.count_nonzero(word_hashes[:-1] == word_hashes[1:]) / smoothed_count,
        np.count_nonzero(bigrams[:-1] == bigrams[1:]) / smoothed_count,
        1 - len(set(lines)) / len(lines),
    ]
    group_ids = np.frombuffer(text.translate(_BYTE_TO_GROUP), np.uint8)
    byte_fractions = np.bincount(group_ids, minlength=len(BYTE_GROUPS) + 1) / max(
        len(text), 1
    )
    bucket_counts = np.bincount(
        word_hashes.view(np.int64) % WORD_BUCKETS, minlength=WORD_BUCKETS
    )
    return np.concatenate(
        [style_features, np.sqrt(byte_fractions), bucket_counts / smoothed_count]
    )
