"""Mix corpus sources to target weights using Pareto order sampling.

A source whose target is 2.4 times its size contributes two full copies of every document. The
remaining 0.4 is a fixed-size sample, measured in words. Each document is assigned an inclusion
probability and ranked by random odds divided by its inclusion odds, and the lowest ranks are
selected (Rosén: On sampling with probability proportional to size, 1997).

To avoid sorting a source, a histogram of the ranks locates the bin containing the sample cutoff,
and only that bin is refined. The result is a plan with one row per source. Each document's copy
count is computed from that plan, so the texts do not need to be shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.llm.expressions import word_count
from playlake.operators.joins import lookup_join
from playlake.operators.ranking import max_row_per_key, number_rows
from playlake.scratch import materialize

# Ranks are fixed-point log odds with this many fractional bits.
RANK_BITS = 48
# Log2 of the bin width per pass. A bin holds at most about 1/32, then 1/32,768, of a source.
BIN_BITS = (45, 35)
# Kept finite so that documents with inclusion probability 1 still spread across many bins.
_MAX_LOG_ODDS = 100.0

# Adds a `weight` column to a DataFrame with one row per `source`.
Weights = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weights:
    """Assign weights by source name. The key None matches documents with a null source."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), value)
        for name, value in weights.items()
    )
    weight = F.coalesce(*cases, F.lit(default_weight))
    return lambda sources: sources.withColumn("weight", weight)


def repeating_weights(pattern: Sequence[float]) -> Weights:
    """Assign weights from `pattern` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(sources.orderBy(F.asc_nulls_last("source")), "number")
        pattern_idx = ((F.col("number") - 1) % len(pattern)).cast("int")
        return numbered.withColumn("weight", F.lit(list(pattern))[pattern_idx]).drop(
            "number"
        )

    return assign_weights


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a corpus mix. Document size is measured in words.

    A total of `budget` times the corpus size is allocated to the sources by weight. Each target is
    capped at `max_copies` times the source size, and the excess is redistributed by weight.
    A document's inclusion probability scales with its size to the power `size_bias`; 0 gives all
    documents in a source the same probability.

    Each source's output is within half a document of its target. The random draw depends only on
    `seed` and the document keys, so it is reproducible. Documents with the same key and size, such
    as duplicate rows or rows with a null key, tie and are selected or skipped together. A null
    source is treated as a regular source. Null or empty texts have size 0 and get no copies, and
    empty input produces an empty mix. Texts are never truncated. Other columns do not affect
    sampling.
    """

    weights: Weights
    budget: float = 1.0
    max_copies: int = 3
    size_bias: float = 0.5
    seed: int = 0
    key: str = "doc_id"
    source: str = "source"
    text: str = "text"

    def __post_init__(self):
        if not self.budget >= 0 or self.max_copies < 1:
            raise ValueError(
                "A mix needs a budget of at least 0 and must allow at least one copy"
            )

    def allocate(self, docs: DataFrame) -> DataFrame:
        """Return each row's key, `size` and `copies`, and its `source_size` and source `target`."""
        sizes = materialize(docs.select(*self._measures()))
        with_plan = lookup_join(sizes, self._plan(sizes), ["stratum"])
        key = F.col("key").alias(self.key)
        return with_plan.select(
            key, "size", self._copies().alias("copies"), "source_size", "target"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, repeating each full row by its copy count from `allocate`."""
        sizes = materialize(docs.select(*self._measures()))
        rows = docs.select(*self._measures(), F.struct("*").alias("row"))
        with_plan = lookup_join(rows, self._plan(sizes), ["stratum"], key_source=sizes)
        repeats = F.array_repeat(F.lit(True), self._copies())
        return with_plan.select("row", F.explode(repeats)).select("row.*")

    def _measures(self) -> list[Column]:
        # Wrap the source in a struct to make the join key null-safe.
        stratum = F.struct(F.col(self.source).alias("source")).alias("stratum")
        return [
            F.col(self.key).alias("key"),
            stratum,
            word_count(self.text).alias("size"),
        ]

    def _plan(self, sizes: DataFrame) -> DataFrame:
        """Return each source's target, full copy count, probability scale and rank cutoff."""
        # The row count per source is bounded by the word count of its longest document.
        by_size = materialize(
            sizes.groupBy("stratum", "size").agg(F.sum("size").alias("words"))
        )
        targets = materialize(self._targets(by_size))
        size_classes = lookup_join(
            by_size.filter(F.col("size") > 0), targets, ["stratum"]
        )
        sampling_weight = F.col("words") * F.pow("size", self.size_bias)
        scale = _water_level(
            F.col("remainder"), F.col("words"), sampling_weight, F.col("stratum")
        )
        scales = size_classes.select("stratum", scale.alias("scale")).distinct()
        plan = materialize(targets.join(scales, "stratum", "left"))
        return materialize(plan.join(self._rank_limits(sizes, plan), "stratum", "left"))

    def _targets(self, by_size: DataFrame) -> DataFrame:
        sources = by_size.groupBy("stratum").agg(F.sum("words").alias("source_size"))
        sources = self.weights(sources.withColumn("source", F.col("stratum.source")))
        sources = materialize(sources)
        size = F.col("source_size")
        weight = F.col("weight").cast("double")
        cap = self.max_copies * size
        total = self.budget * sources.agg(F.zeroifnull(F.sum(size))).first()[0]
        level = _iterative_water_level(sources.filter(weight > 0), total, cap, weight)
        target = F.when(weight > 0, F.least(cap, level * weight)).otherwise(0.0)
        targets = sources.select("stratum", size, target.alias("target"))
        full_copies = F.zeroifnull(F.floor(F.try_divide("target", size))).cast("int")
        return targets.withColumns(
            {"whole": full_copies, "remainder": F.col("target") - full_copies * size}
        )

    def _rank_limits(self, sizes: DataFrame, plan: DataFrame) -> DataFrame:
        """Find the rank cutoff whose sampled word count is closest to each source's remainder."""
        to_sample = plan.filter(F.col("remainder") > 0)
        candidates = lookup_join(
            sizes.filter(F.col("size") > 0), to_sample, ["stratum"]
        ).select(
            "stratum",
            "size",
            self._rank().alias("rank"),
            F.col("remainder").alias("lacking"),
        )
        for bits in BIN_BITS:
            binned = candidates.withColumn("bin", F.shiftright("rank", bits))
            cutoff_bins = materialize(_find_cutoff_bins(binned).drop("words"))
            candidates = materialize(
                lookup_join(binned.drop("lacking"), cutoff_bins, ["stratum", "bin"])
            )
        cutoff_bins = _find_cutoff_bins(candidates.withColumn("bin", F.col("rank")))
        include_cutoff = (F.col("words") <= 2 * F.col("lacking")).cast("int")
        return cutoff_bins.select(
            "stratum", (F.col("bin") + include_cutoff).alias("rank_limit")
        )

    def _rank(self) -> Column:
        """Return a document's rank: log(random odds / inclusion odds), in fixed point."""
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), "key"), 12) + 0.5
        ) / 2.0**52
        prob = F.col("scale") * F.pow("size", self.size_bias)
        inclusion_log_odds = F.when(prob < 1, _log_odds(prob)).otherwise(_MAX_LOG_ODDS)
        return F.floor((_log_odds(uniform) - inclusion_log_odds) * 2**RANK_BITS)

    def _copies(self) -> Column:
        copies = F.col("whole") + F.when(
            self._rank() < F.col("rank_limit"), 1
        ).otherwise(0)
        return F.when(F.col("size") > 0, copies).otherwise(0)


def _iterative_water_level(
    df: DataFrame, total: float, cap: Column, weight: Column
) -> float:
    """Find the water-filling level at which `least(cap, level * weight)` sums to `total`.

    Each iteration redistributes the excess from capped rows to the others. It runs as a single
    distributed aggregation, so it scales to one row per web domain.
    """
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        sums = F.zeroifnull(F.sum(F.when(is_capped, cap))), F.sum(
            F.when(~is_capped, weight)
        )
        capped_total, uncapped_weight = df.agg(*sums).first()
        if (
            not uncapped_weight
            or (next_level := (total - capped_total) / uncapped_weight) <= level
        ):
            return level
        level = next_level


def _water_level(total: Column, cap: Column, weight: Column, group: Column) -> Column:
    """Find each group's water-filling level, at which `least(cap, level * weight)` sums to `total`.

    Rows reach their caps in order of `cap / weight`. Capping either too few or too many rows
    underestimates the level, so the maximum candidate is the correct one.
    """
    group_window = Window.partitionBy(group)
    running_window = group_window.orderBy(F.try_divide(cap, weight).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    capped_total = F.sum(cap).over(group_window) - F.sum(cap).over(running_window)
    return F.max(
        F.try_divide(total - capped_total, F.sum(weight).over(running_window))
    ).over(group_window)


def _find_cutoff_bins(binned: DataFrame) -> DataFrame:
    """Return each stratum's cutoff `bin`, its `words`, and the deficit before it (`lacking`)."""
    bins = binned.groupBy("stratum", "lacking", "bin").agg(F.sum("size").alias("words"))
    words_before = F.sum("words").over(
        Window.partitionBy("stratum").orderBy("bin")
    ) - F.col("words")
    needed_bins = bins.withColumn("lacking", F.col("lacking") - words_before).filter(
        F.col("lacking") > 0
    )
    return max_row_per_key(needed_bins, ["stratum"], ["bin"])


def _log_odds(prob: Column) -> Column:
    return F.log(prob) - F.log1p(-prob)
