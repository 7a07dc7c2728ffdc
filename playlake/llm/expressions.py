"""String and array column expressions shared across operators. All run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlake.functions import ColumnOrName, as_column

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def empty_if_null(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(as_column(text), F.lit(""))


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of a pattern, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def word_count(text: ColumnOrName) -> Column:
    """Return the word count as a bigint, or 0 for null."""
    return F.regexp_count(empty_if_null(text), F.lit(WORD_PATTERN)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`.

    An expression referenced inside a higher-order function is otherwise re-evaluated per element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array with `combine`, such as a cumulative sum.

    The stride doubles on each pass, which takes O(n log n) where appending would take O(n^2).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda total, i: F.when(
                i >= stride, combine(acc[i - stride], total)
            ).otherwise(total),
        )

    def scan(array: Column) -> Column:
        max_exponent = F.floor(F.log2(F.greatest(F.size(array), F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), max_exponent), array, scan_step)

    return let(values, scan)
