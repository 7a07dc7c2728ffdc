"""Session reports: summaries, concurrent sessions and skip rates."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.calendar import HOUR_MS, SECOND_MS
from playlake.operators.sequences import (
    with_running_aggregates,
    running_max,
    reverse_running_min,
    running_sum,
)
from playlake.plans.events import (
    SESSION_KEY,
    is_error,
    is_play,
    deduplicate_events,
    deduplicate_plays,
    filter_session_events,
)
from playlake.scratch import materialize


def summarize_sessions(log: DataFrame) -> DataFrame:
    """Return one row per session with its time range, event counts, and entry and exit pages.

    Events are pre-aggregated by page and artist. That step has only numeric aggregates, which
    avoids a sort-based aggregation.
    """
    played_artist = F.when(is_play(), F.col("artist")).alias("played_artist")
    event_cols = ["ts", "item_in_session", "page", "status", played_artist]
    # Pack the timestamp and item number into one numeric sort key. Null item numbers sort first.
    item_number = F.coalesce(
        F.col("item_in_session").cast("decimal(20)"), F.lit(Decimal(-(10**19)))
    )
    sort_key = F.col("ts").cast("decimal(16)") * Decimal(10**20) + item_number
    pre_aggregated = (
        deduplicate_events(filter_session_events(log), *SESSION_KEY, *event_cols)
        .groupBy(*SESSION_KEY, "page", "played_artist")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
            F.count("*").alias("events"),
            F.count_if(is_play()).alias("plays"),
            F.count_if(is_error()).alias("errors"),
        )
    )
    return pre_aggregated.groupBy(*SESSION_KEY).agg(
        F.timestamp_millis(F.min("first_ts")).alias("started"),
        F.timestamp_millis(F.max("last_ts")).alias("ended"),
        (F.max("last_ts") - F.min("first_ts")).alias("duration_ms"),
        *(F.sum(name).alias(name) for name in ("events", "plays", "errors")),
        F.count("played_artist").alias("artists"),
        F.min(F.struct("first", "page")).page.alias("entry_page"),
        F.max(F.struct("last", "page")).page.alias("exit_page"),
    )


def find_shared_accounts(log: DataFrame) -> DataFrame:
    """List the users whose sessions overlap in time.

    Counts open sessions with a sweep line over their start and end times, avoiding a self-join.
    """
    events = filter_session_events(log)
    intervals = events.groupBy(*SESSION_KEY).agg(
        F.min("ts").alias("start"), F.max("ts").alias("end")
    )
    # Encode starts as even and ends as odd, so sessions that share only an endpoint still overlap.
    boundary = F.explode(F.array(2 * F.col("start"), 2 * F.col("end") + 1))
    deltas = materialize(
        intervals.select("user_id", boundary.alias("step"))
        .groupBy("user_id", "step")
        .agg(F.sum(F.when(F.col("step") % 2 == 0, 1).otherwise(-1)).alias("change"))
    )
    running_counts = with_running_aggregates(
        deltas,
        ["user_id"],
        "step",
        2 * HOUR_MS,
        open_before=running_sum("change", strict=True),
        step_before=running_max("step", strict=True),
    )
    change = F.col("change")
    is_isolated_end = (
        (change < 0) & (F.col("open_before") == 1) & (F.col("step_before") % 2 == 0)
    )
    session_count = F.sum(F.greatest(change, F.lit(0)))
    user_stats = running_counts.groupBy("user_id").agg(
        session_count.alias("sessions"),
        (session_count - F.count_if(is_isolated_end)).alias("overlapping"),
        F.max(F.col("open_before") + change).alias("peak_sessions"),
    )
    location_counts = events.groupBy("user_id").agg(
        F.count_distinct("location").alias("locations")
    )
    return user_stats.filter(F.col("peak_sessions") > 1).join(
        location_counts, "user_id"
    )


def skip_rates(log: DataFrame) -> DataFrame:
    """Compute each song's skip rate: how often the session's next play starts before halfway."""
    plays = materialize(
        deduplicate_plays(
            filter_session_events(log),
            *SESSION_KEY,
            "ts",
            "song",
            "artist",
            length=F.max("length"),
        )
    )
    with_next_ts = with_running_aggregates(
        plays,
        SESSION_KEY,
        "ts",
        HOUR_MS,
        next_ts=reverse_running_min("ts", strict=True),
    )
    gap_seconds = (F.col("next_ts") - F.col("ts")) / SECOND_MS
    is_skipped = gap_seconds < F.col("length") / 2
    return (
        with_next_ts.dropna(subset=["next_ts", "song", "artist"])
        .filter(F.col("length") > 0)
        .groupBy("song", "artist")
        .agg(F.count("*").alias("judged"), F.count_if(is_skipped).alias("skipped"))
        .withColumn("skip_rate", F.col("skipped") / F.col("judged"))
    )
