"""Approximate aggregations that use bounded-size sketches to avoid large shuffles."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.calendar import month_start
from playlake.functions.text import all_non_empty
from playlake.plans.events import (
    FREE,
    PAID,
    SESSION_KEY,
    filter_plays,
    filter_session_events,
    user_rows,
)
from playlake.schemas import BIGINT, BINARY, DATE, STRING, fields
from playlake.sources.layouts import clustered
from playlake.sources.parquet import TableSpec

LISTENER_SKETCHES = TableSpec(
    "listener_sketches",
    fields(artist=STRING, month=DATE, log_rows=BIGINT, sketch=BINARY),
    partition_by=("month",),
    layout=clustered("month"),
)

# 2**13 registers: at most about 4 KB per sketch, and a standard error of 1.2%.
HLL_REGISTER_BITS = 13
# Buckets for merging per-partition frequent-item sketches, so no single task reads them all.
SKETCH_MERGE_BUCKETS = 256


def monthly_listener_sketches(log: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of listeners per artist and month."""
    return (
        user_rows(filter_plays(log))
        .filter(all_non_empty("artist"))
        .groupBy("artist", month_start("ts").alias("month"))
        .agg(
            F.count("*").alias("log_rows"),
            F.hll_sketch_agg("user_id", HLL_REGISTER_BITS).alias("sketch"),
        )
    )


def estimate_listeners(sketches: DataFrame) -> DataFrame:
    """Estimate each artist's listeners per month and, by merging sketches, over `all` months."""
    period = F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("all")))
    return (
        sketches.withColumn("period", period)
        .groupBy("artist", "period")
        .agg(
            F.sum("log_rows").alias("log_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("listeners"),
        )
    )


def session_length_percentiles(
    log: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate duration percentiles for free, paid and all sessions.

    Each estimate is an observed duration with a relative rank error of at most 1 / `accuracy`.
    """
    sessions = (
        filter_session_events(log)
        .groupBy(*SESSION_KEY)
        .agg(
            (F.max("ts") - F.min("ts")).alias("duration_ms"),
            F.when(F.bool_or(F.col("level") == PAID), PAID)
            .otherwise(FREE)
            .alias("level"),
        )
    )
    fractions = [percentile / 100 for percentile in percentiles]
    segments = (
        sessions.withColumn("segment", F.explode(F.array("level", F.lit("all"))))
        .groupBy("segment")
        .agg(
            F.lit(list(percentiles)).alias("percentile"),
            F.count("*").alias("sessions"),
            F.percentile_approx("duration_ms", fractions, accuracy).alias(
                "duration_ms"
            ),
        )
    )
    estimates = F.inline(F.arrays_zip("percentile", "duration_ms"))
    return segments.select("segment", "sessions", estimates).select(*segments.columns)


def find_frequent_titles(log: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find all titles with at least `min_share` of the play rows, and none below half that share.

    Builds frequent-item sketches in one scan, with a count error of at most 3.5 / `max_tracked` of
    all rows. The error stays below `min_share` / 5, and the threshold is 0.75 * `min_share`.
    """
    max_tracked = math.ceil(20 / min_share)
    top_k = math.ceil(2 / min_share)
    plays = filter_plays(log).filter(F.col("song").isNotNull())
    sketches = (
        plays.withColumn("merger", F.spark_partition_id() % SKETCH_MERGE_BUCKETS)
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(song, {max_tracked})").alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_titles = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return merged.select(
        top_titles.alias("song", "estimated_rows"), "total_rows"
    ).filter(F.col("estimated_rows") >= 0.75 * min_share * F.col("total_rows"))
