"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a linear weight and a small latent factor vector. Each pair of terms in a text adds
the dot product of their factors to the log odds, so the model can learn interactions, such as an
insult and a group name being more toxic together than separately (Rendle: Factorization Machines,
ICDM 2010). Scoring requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions import ColumnOrName
from playlake.llm.batches import apply_in_slices, get_lengths
from playlake.llm.expressions import let, extract_matches, empty_if_null
from playlake.llm.training import optimize_adam, sample_labelled_texts, sigmoid
from playlake.scratch import materialize

# Word prefixes of these lengths are also terms, so inflected forms share features.
STEM_LENGTHS = (4, 6)
# Minimum feature scale, so terms with no signal of their own can still contribute to interactions.
MIN_SCALE = 0.5
# Toxic example count at which half of MIN_SCALE applies. The shrinkage limits overfitting.
HALF_SCALE_EXAMPLES = 300
TRAINING_STEPS = 600
BATCH_ROWS = 256
LEARNING_RATE = 0.05
L2_PENALTY = 1e-4

_ENCODED_SCHEMA = (
    "struct<columns: array<smallint>, counts: array<smallint>, n_terms: long>"
)
_SMALLINT_MAX = 2**15 - 1


@dataclass(frozen=True)
class FactorizationMachine:
    """A vocabulary of hashed terms, each with a feature scale, linear weight and latent factors."""

    terms: pa.Array
    scales: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that the full text is toxic.

        Text with no in-vocabulary terms, including empty or null text, is scored by the bias alone.
        """

        def predict_proba(term_lists: pa.Array) -> pa.Array:
            encoded = _encode(self.terms, term_lists)
            batches = (
                encoded[start : start + BATCH_ROWS]
                for start in range(0, len(encoded), BATCH_ROWS)
            )
            return pa.array(
                np.concatenate([_Batch(self, batch).chances for batch in batches])
            )

        return apply_in_slices(predict_proba, "double", hashed_terms(text))


def hashed_terms(text: ColumnOrName) -> Column:
    """Return the 32-bit hashes of a text's distinct lowercased words and their prefix stems.

    A stem is emitted once per distinct word form, so several related words count for more than one
    coincidental prefix match. Repeating a word has no effect.
    """

    def hash_stems(words: Column, length: int) -> Column:
        longer_words = F.filter(words, lambda word: F.length(word) > length)
        return F.transform(
            longer_words, lambda word: F.hash(word.substr(1, length), F.lit("stem"))
        )

    def hash_words_and_stems(words: Column) -> Column:
        stem_hashes = F.concat(*(hash_stems(words, length) for length in STEM_LENGTHS))
        return F.concat(F.transform(words, lambda word: F.hash(word)), stem_hashes)

    words = extract_matches(F.lower(empty_if_null(text)), r"[\p{L}\p{M}\p{N}]+")
    return let(F.array_distinct(words), hash_words_and_stems)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = 30_000,
    max_terms: int = 2048,
    rank: int = 8,
    key: str = "doc_id",
    text: str = "text",
) -> FactorizationMachine:
    """Train a toxicity model on up to `max_rows` documents selected by `sample_labelled_texts`.

    All terms are counted in Spark, and up to `max_terms` are selected: half by individual predictive
    power and half by frequency, since frequent terms may be useful in interactions. Each term has
    `rank` latent factors; rank 0 is logistic regression. With no labels, every text scores 0.5.
    """
    if max_terms > _SMALLINT_MAX:
        raise ValueError(f"A model has at most {_SMALLINT_MAX} terms")
    sample = sample_labelled_texts(docs, labels, label, max_rows, key, text)
    sample = materialize(
        sample.select("key", "label", hashed_terms("text").alias("terms"))
    )
    vocabulary = _select_terms(sample, max_terms).toArrow().sort_by("term")
    terms = vocabulary["term"].combine_chunks()
    encoded = apply_in_slices(
        lambda term_lists: _encode(terms, term_lists), _ENCODED_SCHEMA, "terms"
    )
    train_table = (
        sample.select("key", "label", encoded.alias("encoded")).toArrow().sort_by("key")
    )
    examples = train_table["encoded"].combine_chunks()
    targets = np.array(train_table["label"], float)

    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        terms,
        scales=np.array(vocabulary["scale"]),
        bias=np.log([(targets.sum() + 1) / ((1 - targets).sum() + 1)]),
        weights=np.zeros(len(terms)),
        factors=rng.normal(0, 0.01, (rank, len(terms))),
    )

    def compute_gradients() -> list[np.ndarray]:
        batch_indices = rng.integers(len(targets), size=BATCH_ROWS)
        return _Batch(model, examples.take(batch_indices)).gradients(
            targets[batch_indices]
        )

    optimize_adam(
        [model.bias, model.weights, model.factors],
        compute_gradients,
        TRAINING_STEPS * bool(len(targets)),
        LEARNING_RATE,
    )
    return model


def score_toxicity(
    docs: DataFrame, model: FactorizationMachine, text: str = "text"
) -> DataFrame:
    """Add or replace the `toxicity` column with the model's score.

    All rows are preserved, including duplicates, and identical texts get identical scores. Null text
    is treated as empty, text is never truncated, and empty input returns an empty DataFrame.
    """
    return docs.withColumn("toxicity", model.score(text))


class _Batch:
    """Forward pass over encoded texts, stored sparsely with one entry per text and vocabulary term."""

    def __init__(self, model: FactorizationMachine, encoded: pa.Array):
        columns, counts, n_terms = encoded.flatten()
        self.model, self.size = model, len(encoded)
        self.rows = np.repeat(np.arange(self.size), get_lengths(columns))
        self.columns = columns.flatten().to_numpy().astype(np.intp)
        scaled_counts = model.scales[self.columns] * counts.flatten().to_numpy()
        # Normalize by length to limit the accumulation of weak signals in long texts.
        self.inputs = scaled_counts / (n_terms.to_numpy()[self.rows] + 10) ** 0.25
        self.parts = model.factors[:, self.columns] * self.inputs
        self.sums = [self._per_text(contribution) for contribution in self.parts]
        # The squared sum counts each pair twice and includes self-interactions, so correct for both.
        unary_terms = (
            model.weights[self.columns] * self.inputs - (self.parts**2).sum(axis=0) / 2
        )
        interactions = sum(factor_sum**2 for factor_sum in self.sums) / 2
        self.chances = sigmoid(model.bias + self._per_text(unary_terms) + interactions)

    def gradients(self, targets: np.ndarray) -> list[np.ndarray]:
        """Return gradients of the L2-regularized logistic loss for the bias, weights and factors."""
        errors = (self.chances - targets) / self.size
        weighted_errors = errors[self.rows] * self.inputs
        factor_grads = L2_PENALTY * self.model.factors
        for factor_grad, factor_sum, contribution in zip(
            factor_grads, self.sums, self.parts
        ):
            factor_grad += self._per_term(
                weighted_errors * (factor_sum[self.rows] - contribution)
            )
        weight_grads = self._per_term(weighted_errors) + L2_PENALTY * self.model.weights
        return [errors.sum(keepdims=True), weight_grads, factor_grads]

    def _per_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, values, self.size)

    def _per_term(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, values, len(self.model.terms))


def _select_terms(sample: DataFrame, max_terms: int) -> DataFrame:
    """Return each selected `term` with a `scale` that increases with its rate in toxic texts.

    Rates are normalized by term count rather than document count, so long texts do not make rare
    words look toxic. Terms associated with clean texts are not upweighted, since benign words should
    not offset toxic content.
    """
    is_toxic = F.col("label")
    counts = sample.select(F.explode("terms").alias("term"), "label").groupBy("term")
    counts = counts.agg(
        F.count_if(is_toxic).alias("toxic"), F.count_if(~is_toxic).alias("clean")
    )
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    counts = materialize(counts)
    total_toxic, total_clean = counts.agg(
        F.zeroifnull(F.sum(toxic_count)), F.zeroifnull(F.sum(clean_count))
    ).first()
    counts = counts.filter(toxic_count + clean_count > 1)

    prior = (total_toxic + 1) / (total_toxic + total_clean + 2)
    smoothed_counts = [toxic_count + prior, clean_count + 1 - prior]
    log_rate_ratio = F.log(smoothed_counts[0] / prior) - F.log(
        smoothed_counts[1] / (1 - prior)
    )
    standard_error = F.sqrt(sum(1 / (count + 0.5) for count in smoothed_counts))
    lower_bound = log_rate_ratio - standard_error
    predictive_terms = counts.orderBy(lower_bound.desc(), "term").limit(max_terms // 2)
    frequent_terms = counts.orderBy((toxic_count + clean_count).desc(), "term").limit(
        max_terms // 2
    )
    n_toxic_examples = sample.filter(is_toxic).count() + 1
    scale_floor = (
        MIN_SCALE * n_toxic_examples / (n_toxic_examples + HALF_SCALE_EXAMPLES)
    )
    scale = (F.greatest(lower_bound, F.lit(0)) ** 2 + scale_floor).alias("scale")
    return predictive_terms.union(frequent_terms).select("term", scale).distinct()


def _encode(vocabulary: pa.Array, term_lists: pa.Array) -> pa.Array:
    """Encode each term list as sparse vocabulary indices, their counts and the total list length."""
    term_indices = pc.index_in(term_lists.flatten(), vocabulary)
    n_terms = get_lengths(term_lists)
    rows = np.repeat(np.arange(len(n_terms)), n_terms)[
        np.array(term_indices.is_valid())
    ]
    vocab_size = max(len(vocabulary), 1)
    flat_indices, counts = np.unique(
        rows * vocab_size + term_indices.drop_null().to_numpy(), return_counts=True
    )
    rows, columns = np.divmod(flat_indices, vocab_size)
    offsets = np.searchsorted(rows, np.arange(len(n_terms) + 1))
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values.astype(np.int16))
        for values in (columns, np.minimum(counts, _SMALLINT_MAX))
    ]
    return pa.StructArray.from_arrays(
        [*list_arrays, n_terms], ["columns", "counts", "n_terms"]
    )
