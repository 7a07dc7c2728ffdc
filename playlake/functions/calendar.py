"""UTC date and time helpers for epoch milliseconds.

Values are derived from the epoch value rather than a timestamp, so they are independent of the
session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlake.functions import ColumnOrName, as_column

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS
HOURS_PER_WEEK = 7 * 24


def epoch_ms(day: date) -> int:
    """Return the start of a UTC day in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def add_months(month: date, months: int) -> date:
    """Add `months` to `month` and return the first day of the resulting month."""
    year, month_index = divmod(month.year * 12 + month.month - 1 + months, 12)
    return date(year, month_index + 1, 1)


def in_time_range(millis: ColumnOrName, start: date, end: date) -> Column:
    """Check whether a time is in [`start`, `end`). Supports Parquet predicate pushdown."""
    return (as_column(millis) >= epoch_ms(start)) & (as_column(millis) < epoch_ms(end))


def floor_to(millis: ColumnOrName, interval_ms: int) -> Column:
    """Round epoch milliseconds down to a multiple of `interval_ms`, such as an hour."""
    return as_column(millis) - F.pmod(millis, F.lit(interval_ms))


def utc_day(millis: ColumnOrName) -> Column:
    """Return the UTC date."""
    return F.date_from_unix_date(F.floor(as_column(millis) / DAY_MS).cast("int"))


def utc_hour(millis: ColumnOrName) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return (F.pmod(millis, F.lit(DAY_MS)) / HOUR_MS).cast("int")


def utc_weekday(millis: ColumnOrName) -> Column:
    """Return the day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return F.dayofweek(utc_day(millis))


def week_start(millis: ColumnOrName) -> Column:
    """Return the Monday that starts the week."""
    return F.trunc(utc_day(millis), "week")


def month_start(millis: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return F.trunc(utc_day(millis), "month")


def time_parts(millis: ColumnOrName) -> dict[str, Column]:
    """Return the timestamp and its parts. `week` is the ISO week; `year` is the calendar year."""
    day = utc_day(millis)
    return {
        "start_time": F.timestamp_millis(millis),
        "hour": utc_hour(millis),
        "day": F.dayofmonth(day),
        "week": F.weekofyear(day),
        "month": F.month(day),
        "year": F.year(day),
        "weekday": F.dayofweek(day),
    }
