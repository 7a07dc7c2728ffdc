"""Detect PII by scoring candidate spans with gradient-boosted trees and calibrated thresholds.

The fitted trees are compiled to a single SQL expression, so candidates are extracted, scored and
masked within each row. Inference needs no shuffle and runs entirely in the JVM.
"""

import codecs
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.keys import hash_bucket
from playlake.llm.expressions import let, empty_if_null, running
from playlake.llm.pii.candidates import (
    LOOSE_GENERATORS,
    STRICT_GENERATORS,
    find_loose_candidates,
    find_strict_spans,
)
from playlake.llm.training import bounded_sample
from playlake.scratch import materialize

STRICT_KINDS = tuple(generator.kind for generator in STRICT_GENERATORS)
KINDS = STRICT_KINDS + tuple(generator.kind for generator in LOOSE_GENERATORS)

_BYTE_ORDER_MARK = codecs.BOM_UTF32_BE


@dataclass(frozen=True)
class PiiDetector:
    """A SQL expression for the model's margin on a `candidate`, and a margin threshold per kind."""

    margin_sql: str
    thresholds: dict[str, float]


def fit_detector(
    examples: DataFrame,
    target_precision: float = 0.98,
    max_candidates: int = 100_000,
    num_trees: int = 12,
    max_depth: int = 6,
) -> PiiDetector:
    """Train a detector on rows of `text` and `marked`, an array of PII spans (`start`, `end`).

    Samples up to `max_candidates` candidates and trains on two thirds of them. The rest are held
    out to find the lowest threshold that reaches `target_precision` for each kind. A kind that
    cannot reach it is never selected, so with no examples only the strict formats are detected.
    """
    candidates = examples.select(
        F.xxhash64("text").alias("example"),
        "marked",
        F.explode(find_loose_candidates(empty_if_null("text"))).alias("candidate"),
    )
    span = F.col("candidate.span")
    is_pii = F.exists("marked", lambda x: (x.start == span.start) & (x.end == span.end))
    label = F.when(is_pii, 1).otherwise(0).alias("label")
    labelled = materialize(candidates.select("example", "candidate", label))
    labelled = materialize(
        bounded_sample(labelled, ["example", "candidate"], max_candidates)
    )

    is_holdout = hash_bucket(["example"], 3) == 0
    features = array_to_vector(F.col("candidate.features")).alias("features")
    train_df = labelled.filter(~is_holdout).select(features, "label").coalesce(1)
    if train_df.isEmpty():
        return PiiDetector("0D", {})
    model = GBTClassifier(
        maxIter=num_trees, maxDepth=max_depth, stepSize=0.3, seed=0
    ).fit(train_df)
    margin_sql = " + ".join(
        f"{weight}D * {_tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))}"
        for weight, tree in zip(model.treeWeights, model.trees)
    )
    holdout_df = labelled.filter(is_holdout).select(
        span.kind, F.expr(margin_sql), "label"
    )
    return PiiDetector(
        margin_sql,
        _calibrate_thresholds(
            holdout_df.toDF("kind", "margin", "label"), target_precision
        ),
    )


def find_personal_data(
    docs: DataFrame, detector: PiiDetector, text: str = "text"
) -> DataFrame:
    """Add `personal_data`, an array of (`kind`, `start`, `end`) sorted by start, longest first.

    Offsets are zero-based code points, and ends are exclusive. Every valid strict-format match is
    included. A loose candidate is included if it meets its threshold and no other span contains it.

    All rows are preserved, including duplicates, and an existing `personal_data` column is
    replaced. Null or empty text has no spans. Text is never truncated. Empty input returns no rows.
    """
    text_col = empty_if_null(text)
    candidates = docs.select(
        F.struct("*").alias("row"),
        find_strict_spans(text_col).alias("strict"),
        find_loose_candidates(text_col).alias("loose"),
    )
    cases = "".join(
        f"'{kind}', {margin}D, " for kind, margin in detector.thresholds.items()
    )
    threshold_sql = f"decode(candidate.span.kind, {cases}NULL, CAST(NULL AS double))"
    selected = F.expr(
        f"filter(loose, candidate -> {detector.margin_sql} >= {threshold_sql}).span"
    )
    spans = _drop_nested_spans(F.concat("strict", selected))
    annotated = candidates.select(
        F.col("row").withField("personal_data", spans).alias("row")
    )
    return annotated.select(F.inline(F.array("row")))


def mask_personal_data(
    docs: DataFrame, detector: PiiDetector, text: str = "text"
) -> DataFrame:
    """Run `find_personal_data` and replace each span with a mask such as `[EMAIL]`.

    Overlapping spans share the first span's mask. Text with no spans, including null, is unchanged.
    """
    spans = F.col("personal_data")
    masked = F.when(F.size(spans) > 0, _mask_spans(F.col(text), spans)).otherwise(
        F.col(text)
    )
    return find_personal_data(docs, detector, text).withColumn(text, masked)


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert a tree's `toDebugString` lines, starting at the root, to nested SQL conditionals."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"{line.removeprefix('Predict: ')}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines)
    next(lines)
    return f"if(candidate.features[{feature}] <= {threshold}D, {left_sql}, {_tree_to_sql(lines)})"


def _calibrate_thresholds(
    holdout_df: DataFrame, target_precision: float
) -> dict[str, float]:
    """Find each kind's lowest threshold that meets the target at a majority-positive margin."""
    margin_counts = holdout_df.groupBy("kind", "margin").agg(
        F.sum("label").alias("marked"), F.count("*").alias("proposed")
    )
    window = Window.partitionBy("kind").orderBy(F.desc("margin"))
    meets_target = F.sum("marked").over(window) >= target_precision * F.sum(
        "proposed"
    ).over(window)
    mostly_positive = 2 * F.col("marked") > F.col("proposed")
    midpoint = (
        F.col("margin") + F.coalesce(F.lead("margin").over(window), "margin")
    ) / 2
    thresholds = margin_counts.select(
        "kind", F.when(meets_target & mostly_positive, midpoint).alias("threshold")
    )
    return dict(thresholds.dropna().groupBy("kind").agg(F.min("threshold")).collect())


def _drop_nested_spans(spans: Column) -> Column:
    """Sort spans and drop any loose span contained in an earlier span."""

    def sort_key(span: Column, index: Column) -> Column:
        return F.struct(span.start, -span.end, index, span.alias("span"))

    def drop_nested(sorted_spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda span, i: span.kind.isin(*STRICT_KINDS)
                | (span.end > max_ends[i]),
            )

        return let(_running_max_end(sorted_spans), filter_spans)

    return let(F.sort_array(F.transform(spans, sort_key))["span"], drop_nested)


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of each span's predecessors, then the overall maximum."""
    return running(F.array_prepend(spans["end"], 0), F.greatest)


def _mask_spans(text: Column, spans: Column) -> Column:
    def build_masked_text(bindings: Column) -> Column:
        utf32 = bindings["wide"]
        max_ends = bindings["reach"]

        def slice_text(start: Column, end: Column) -> Column:
            segment = utf32.substr(4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), segment), "UTF-32")

        def build_masked_segment(span: Column, i: Column) -> Column:
            mask = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(
                span.start >= max_ends[i],
                F.concat(slice_text(max_ends[i], span.start), mask),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(spans, build_masked_segment), ""), suffix
        )

    # UTF-32 uses four bytes per code point, so slicing avoids a scan from the start of the text.
    utf32 = F.encode(F.make_valid_utf8(text), "UTF-32")
    return let(
        F.struct(utf32.alias("wide"), _running_max_end(spans).alias("reach")),
        build_masked_text,
    )
