"""Fuzzy join on edit distance, without an all-pairs comparison.

If a string is split into k + 1 segments, k edits leave at least one intact, with a bounded shift.
So an equi-join on segments finds every match (Li, Deng, Wang and Feng: Pass-Join, VLDB 2011).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.operators.joins import fanout_join

_SEGMENT_KEY = ("_length", "_part", "_segment")


def edit_distance_join(
    probes: DataFrame,
    targets: DataFrame,
    on: Sequence[str],
    probe_col: str,
    target_col: str,
    max_edits: int,
) -> DataFrame:
    """Return distinct pairs with equal `on` keys whose strings are within `max_edits` edits.

    The added `distance` counts insertions, deletions and substitutions of code points.
    """
    num_segments = max_edits + 1
    target_segments = (
        targets.withColumn("_length", F.length(target_col))
        .withColumn("_part", F.explode(F.lit(list(range(num_segments)))))
        .withColumn("_segment", _segment(target_col, num_segments, F.lit(0)))
    )
    probe_segments = (
        probes.select(
            "*",
            F.inline(_segment_alignments(max_edits)).alias(
                "_surplus", "_part", "_shift"
            ),
        )
        .withColumn("_length", F.length(probe_col) - F.col("_surplus"))
        .withColumn("_segment", _segment(probe_col, num_segments, F.col("_shift")))
        .drop("_surplus", "_shift")
    )
    return (
        fanout_join(probe_segments, target_segments, [*on, *_SEGMENT_KEY])
        .drop(*_SEGMENT_KEY)
        .withColumn("distance", F.levenshtein(probe_col, target_col, max_edits))
        .filter(F.col("distance") >= 0)
        .distinct()
    )


def _segment(text_col: str, num_segments: int, shift: Column) -> Column:
    """Extract segment `_part`, using its bounds in a target of `_length` offset by `shift`."""
    start = F.floor(F.col("_length") * F.col("_part") / num_segments)
    end = F.floor(F.col("_length") * (F.col("_part") + 1) / num_segments)
    return F.substring(
        text_col, (start + shift + 1).cast("int"), (end - start).cast("int")
    )


def _segment_alignments(max_edits: int) -> Column:
    """Return every (probe length minus target length, segment index, shift) to check for a match.

    At least one intact segment has no more edits on either side than it has segments on that side.
    """
    offsets = range(-max_edits, max_edits + 1)
    alignments = (
        f"({length_diff}, {segment_index}, {shift})"
        for length_diff in offsets
        for segment_index in range(max_edits + 1)
        for shift in offsets
        if abs(shift) <= segment_index
        and abs(length_diff - shift) <= max_edits - segment_index
    )
    return F.expr(f"array({', '.join(alignments)})")
