"""FracMinHash sketches, which keep every shingle hash below a fixed fraction of the hash range.

Unlike fixed-size sketches, these grow with the text, and all of them sample the same shingles.
This supports containment queries, such as finding a paragraph in a book, and merging sketches
(Irber et al.: Lightweight compositional analysis of metagenomes with FracMinHash, 2022).

Everything runs in the JVM. Per-document sketches are column expressions and need no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions import ColumnOrName, as_column
from playlake.llm.expressions import WORD_PATTERN, let, extract_matches, empty_if_null
from playlake.operators.joins import lookup_join
from playlake.scratch import materialize

_HASH_BITS = 63


@dataclass(frozen=True)
class ScaledSketch:
    """FracMinHash sketch builder. Sketches are only comparable if built with the same settings."""

    fraction: float = 1 / 8
    shingle_words: int = 5

    def __post_init__(self):
        if not 0 < self.fraction <= 1 or self.shingle_words < 1:
            raise ValueError(
                "A sketch needs a fraction in (0, 1] and at least one word a shingle"
            )

    def of(self, text: ColumnOrName) -> Column:
        """Sketch the full lowercased text as a sorted array of distinct sampled shingle hashes.

        Text shorter than a shingle is treated as one shingle. If no hash is below the threshold,
        the minimum hash is kept so that short texts remain distinguishable. The sketch is empty
        only if the text is null or has no words. Identical texts produce identical sketches.
        """
        words = extract_matches(F.lower(empty_if_null(text)), WORD_PATTERN)
        return let(let(words, self._shingle_hashes), self._retained)

    def merged(self, *sketches: ColumnOrName) -> Column:
        """Merge sketches into a sketch of the union of their shingles. Nulls are ignored."""
        return let(F.flatten(F.array_compact(F.array(*sketches))), self._retained)

    def pooled(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Build a corpus-level sketch with one row per distinct `hash`."""
        return docs.select(F.explode(self.of(text_col)).alias("hash")).distinct()

    def containment_in(
        self,
        docs: DataFrame,
        pool: DataFrame,
        key_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Return each row's key and the estimated `containment` of its text in a pooled corpus.

        Containment is null for text with no words. Rows are scored independently, even with
        duplicate or null keys. Other columns are ignored, and empty input returns an empty result.
        """
        sketches = docs.select(
            F.monotonically_increasing_id(), key_col, self.of(text_col)
        )
        sketches = materialize(sketches.toDF("row", "key", "sketch"))
        hashes = sketches.select("row", "key", F.explode_outer("sketch").alias("hash"))
        joined = lookup_join(
            hashes, pool.withColumn("found", F.lit(True)), ["hash"], "left"
        )
        ratio = F.try_divide(F.count("found"), F.count("hash"))
        return (
            joined.groupBy("row", "key")
            .agg(ratio)
            .drop("row")
            .toDF(key_col, "containment")
        )

    def _shingle_hashes(self, words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            shingle = (
                F.get(words, start + offset) for offset in range(self.shingle_words)
            )
            return F.shiftrightunsigned(F.xxhash64(*shingle), 64 - _HASH_BITS)

        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - self.shingle_words, F.lit(0))
        )
        return F.when(F.size(words) > 0, F.transform(starts, hash_shingle)).otherwise(
            F.array()
        )

    def _retained(self, hashes: Column) -> Column:
        threshold = F.lit(int(self.fraction * 2**_HASH_BITS) - 1)
        cutoff = F.greatest(threshold, F.array_min(hashes))
        sampled = let(
            cutoff, lambda max_hash: F.filter(hashes, lambda value: value <= max_hash)
        )
        return F.sort_array(F.array_distinct(sampled))


def containment(query: ColumnOrName, reference: ColumnOrName) -> Column:
    """Estimate the fraction of `query`'s shingles that occur in `reference`, given their sketches.

    An empty `query` scores 1 if `reference` is also empty, otherwise 0. Null input returns null.
    """
    return _overlap_ratio(query, reference, F.array_size(query))


def estimate_jaccard(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles. Two empty sketches score 1."""
    return _overlap_ratio(left, right, F.array_size(F.array_union(left, right)))


def as_hex(sketch: ColumnOrName) -> Column:
    """Encode a sketch as a string with 16 lowercase hex digits per hash."""
    hex_hashes = F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0"))
    return F.lower(F.array_join(hex_hashes, ""))


def _overlap_ratio(
    left: ColumnOrName, right: ColumnOrName, denominator: Column
) -> Column:
    intersection_size = F.array_size(F.array_intersect(left, right))
    are_equal = as_column(left) == as_column(right)
    return F.coalesce(
        F.try_divide(intersection_size, denominator), are_equal.cast("double")
    )
