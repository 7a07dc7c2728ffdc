"""Log delivery checks for missing files and for duplicate, late or lost events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.text import all_non_empty
from playlake.operators.sequences import fill_missing_dates, with_previous
from playlake.plans.events import SESSION_KEY, delay_days, deduplicate_events

ITEMS_PER_CHUNK = 10_000


def audit_daily_files(log: DataFrame) -> DataFrame:
    """Count total, duplicate, late and null-timestamp rows per file date; empty days show zeros.

    One copy of an event in its earliest file counts as the original and the rest as duplicates.
    """
    daily_stats = log.groupBy("file_date").agg(
        F.count("*").alias("row_count"),
        F.count_if(delay_days() > 0).alias("late_rows"),
        F.count_if(F.col("ts").isNull()).alias("undated_rows"),
        F.max(delay_days()).alias("max_delay_days"),
    )
    unique_counts = (
        deduplicate_events(log, file_date=F.min("file_date"))
        .groupBy("file_date")
        .count()
    )
    return (
        fill_missing_dates(daily_stats, "file_date")
        .join(unique_counts, "file_date", "left")
        .fillna(0, ["row_count", "late_rows", "undated_rows", "count"])
        .select(
            "file_date",
            "row_count",
            (F.col("row_count") - F.col("count")).alias("repeated_rows"),
            "late_rows",
            "undated_rows",
            "max_delay_days",
        )
    )


def find_sequence_gaps(log: DataFrame) -> DataFrame:
    """Find the ranges of item numbers missing from each session, which indicate lost events."""
    item_number = F.col("item_in_session")
    valid_events = log.filter(
        all_non_empty("user_id") & F.col("session_id").isNotNull() & (item_number >= 0)
    )
    session_items = valid_events.select(*SESSION_KEY, item_number).distinct()
    expected_number = F.zeroifnull(F.col("previous.item_in_session") + 1)
    return (
        with_previous(session_items, SESSION_KEY, ["item_in_session"], ITEMS_PER_CHUNK)
        .filter(item_number > expected_number)
        .select(
            *SESSION_KEY,
            expected_number.alias("first_missing"),
            (item_number - 1).alias("last_missing"),
            (item_number - expected_number).alias("missing_items"),
        )
    )
