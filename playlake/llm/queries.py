"""Run the corpus operators with production settings on the tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm import inputs
from playlake.llm.expressions import empty_if_null
from playlake.llm.mixing import MixConfig, repeating_weights
from playlake.llm.neighbours import build_index
from playlake.llm.piece_sampling import PieceModel, decode_pieces, sample_pieces
from playlake.llm.pii.detector import (
    KINDS,
    STRICT_KINDS,
    find_personal_data,
    fit_detector,
)
from playlake.llm.pii.examples import generate_synthetic_examples
from playlake.llm.quality import QualityRanker, fit_to_labels, score_quality
from playlake.llm.secret_scan import GENERIC_RULES, find_secrets
from playlake.llm.simhash import SimHash
from playlake.llm.token_counts import count_tokens
from playlake.llm.toxicity import fit_toxicity, score_toxicity

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
SOURCE_MIX = MixConfig(repeating_weights([5, 2, 1]), budget=1.0, max_copies=3)
NEAR_DUPLICATE_SIMHASH = SimHash(shingle_words=3, radius=3)
# Classifiers predict label 1 for scores at or above this threshold.
QUALITY_THRESHOLD = 0.3
NUM_NEIGHBOURS = 5
QUERY_ID_STEP = 50


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled SentencePiece ids and whether they round-trip to its text."""
    model = load_piece_model()
    encoded = sample_pieces(inputs.documents(spark, data_dir), model)
    return decode_pieces(encoded, model).select(
        "doc_id",
        "piece_ids",
        F.size("piece_ids").cast("long").alias("n_pieces"),
        (F.col("decoded") == empty_if_null("text")).alias("lossless"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the generic kinds."""
    annotated = find_secrets(inputs.documents(spark, data_dir))
    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return annotated.select(
        "doc_id", *_span_report_columns(F.col("secrets"), generic_kinds)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the strict kinds."""

    def sort_key(span: Column) -> Column:
        kind_position = F.array_position(F.lit(list(KINDS)), span.kind)
        return F.struct(kind_position, span.start, span.alias("span"))

    docs = inputs.documents(spark, data_dir).select("doc_id", "text")
    annotated = find_personal_data(
        docs, fit_detector(generate_synthetic_examples(spark))
    )
    spans = F.sort_array(F.transform("personal_data", sort_key))["span"].alias(
        "by_kind"
    )
    return annotated.select("doc_id", spans).select(
        "doc_id", *_span_report_columns(F.col("by_kind"), STRICT_KINDS)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the mix, with its source's size and target."""
    allocated = SOURCE_MIX.allocate(inputs.documents(spark, data_dir))
    allocated_words = (F.col("size") * F.col("copies")).alias("taken")
    return allocated.select(
        "doc_id", "size", "source_size", "target", allocated_words, "copies"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every fiftieth id, with the index's measured recall."""
    vectors = inputs.embeddings(spark, data_dir)
    index = build_index(vectors, NUM_NEIGHBOURS)
    neighbours = index.search(
        vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0), NUM_NEIGHBOURS
    )
    return neighbours.withColumn("index_recall", F.lit(index.recall))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, holding out 20% of the labels for evaluation."""
    docs = inputs.documents(spark, data_dir)
    ranker = fit_quality_ranker(docs, inputs.labels(spark, data_dir))
    scored = score_quality(docs, ranker, pass_mark=QUALITY_THRESHOLD)
    return _format_predictions(scored, "score", _is_quality_holdout())


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    docs = inputs.documents(spark, data_dir)
    counts = count_tokens(docs, inputs.resolve_tokenizer_path(BYTE_TOKENIZER_FILE))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its transitive near-duplicate group."""
    groups = NEAR_DUPLICATE_SIMHASH.groups(inputs.documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, holding out 25% of the labels for evaluation."""
    docs = inputs.documents(spark, data_dir)
    is_holdout = _assign_fold(4) == 2
    model = fit_toxicity(docs, inputs.labels(spark, data_dir).filter(~is_holdout))
    return _format_predictions(score_toxicity(docs, model), "toxicity", is_holdout)


def load_piece_model() -> PieceModel:
    """Load the production SentencePiece model."""
    return PieceModel.load(inputs.resolve_tokenizer_path(PIECE_MODEL_FILE))


def fit_quality_ranker(docs: DataFrame, labels: DataFrame) -> QualityRanker:
    """Fit the production quality ranker, excluding the held-out labels."""
    return fit_to_labels(docs, labels.filter(~_is_quality_holdout()))


def _is_quality_holdout() -> Column:
    return _assign_fold(5) == 0


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _format_predictions(
    scored: DataFrame, score_col: str, is_holdout: Column
) -> DataFrame:
    predictions = scored.select(
        "doc_id",
        is_holdout,
        score_col,
        (F.col(score_col) >= QUALITY_THRESHOLD).cast("int"),
    )
    return predictions.toDF("doc_id", "held_out", "score", "predicted")


def _span_report_columns(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    def serialize_spans(span_array: Column) -> Column:
        entries = F.transform(
            span_array, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    counts = [
        F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in base_kinds
    ]
    digest = F.sha2(serialize_spans(filter_by_kind(*base_kinds)), 256)
    return [*counts, digest.alias("base_sha256"), serialize_spans(spans).alias("spans")]
