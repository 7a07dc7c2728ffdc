"""Event and play definitions, filters and deduplication for a log with at-least-once delivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions import ColumnOrName
from playlake.functions.calendar import utc_day
from playlake.functions.keys import FINGERPRINT_COLUMNS, fingerprint
from playlake.functions.text import all_non_empty, null_if_empty
from playlake.schemas import LOG_EVENT

# The `page` values used by the jobs.
NEXT_SONG = "NextSong"
UPGRADE_VIEW = "Upgrade"
UPGRADE_ORDER = "Submit Upgrade"
DOWNGRADE_ORDER = "Submit Downgrade"

# The subscription levels.
FREE = "free"
PAID = "paid"

# Deduplication keys: rows that match on these columns are the same play or event.
PLAY_KEY = (
    "ts",
    "user_id",
    "level",
    "song",
    "artist",
    "session_id",
    "location",
    "user_agent",
)
EVENT_KEY = tuple(LOG_EVENT.names)
# Session ids are reused between users.
SESSION_KEY = ("user_id", "session_id")


def is_play() -> Column:
    """Return whether a log row records the start of a song."""
    return F.col("page") == NEXT_SONG


def is_error() -> Column:
    """Return whether the app responded with an error status."""
    return F.col("status") >= 400


def delay_days() -> Column:
    """Return the arrival delay in days from the event to its `file_date`, null if `ts` is null."""
    return F.datediff("file_date", utc_day("ts"))


def listener() -> Column:
    """Return `user_id` aliased as `listener`, null for logged-out visitors."""
    return null_if_empty("user_id").alias("listener")


def play_counts_by_level() -> dict[str, Column]:
    """Return named aggregates that count plays in total and per subscription level."""
    by_level = {
        f"{level}_plays": F.count_if(F.col("level") == level) for level in (FREE, PAID)
    }
    return {"plays": F.count("*"), **by_level}


def filter_plays(log: DataFrame) -> DataFrame:
    """Filter to song play events, including duplicates."""
    return log.filter(is_play())


def user_rows(log: DataFrame) -> DataFrame:
    """Filter to rows with a user id and a timestamp."""
    return log.filter(all_non_empty("user_id") & F.col("ts").isNotNull())


def filter_session_events(log: DataFrame) -> DataFrame:
    """Filter to rows with a user id, a session id and a timestamp."""
    return user_rows(log).filter(F.col("session_id").isNotNull())


def plays(log: DataFrame) -> DataFrame:
    """Return one row per play, with the `PLAY_KEY` columns."""
    return filter_plays(log).select(*PLAY_KEY).distinct()


def deduplicate_plays(
    log: DataFrame, *columns: ColumnOrName, **aggregates: Column
) -> DataFrame:
    """Return one row per play, selecting only `columns`, which must derive from `PLAY_KEY`.

    `aggregates` are computed over each play's duplicates, e.g. `length=F.max("length")`. The rest
    of the key is shuffled only as a fingerprint.
    """
    return _deduplicate_by_key(filter_plays(log), PLAY_KEY, columns, aggregates)


def deduplicate_events(
    log: DataFrame, *columns: ColumnOrName, **aggregates: Column
) -> DataFrame:
    """Return one row per event of any page type; otherwise like `deduplicate_plays`."""
    return _deduplicate_by_key(log, EVENT_KEY, columns, aggregates)


def _deduplicate_by_key(
    df: DataFrame,
    dedup_key: tuple[str, ...],
    columns: tuple[ColumnOrName, ...],
    aggregates: dict[str, Column],
) -> DataFrame:
    group_cols = [*fingerprint(dedup_key), *columns]
    if not aggregates:
        return df.select(*group_cols).distinct().drop(*FINGERPRINT_COLUMNS)
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return df.groupBy(*group_cols).agg(*agg_exprs).drop(*FINGERPRINT_COLUMNS)
