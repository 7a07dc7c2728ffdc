"""String predicates and text normalization."""

import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlake.functions import ColumnOrName, as_column


def all_non_empty(*columns: ColumnOrName) -> Column:
    """Check whether all columns are non-null, non-empty strings. The result is never null."""
    conditions = (text.isNotNull() & (text != "") for text in map(as_column, columns))
    return reduce(lambda left, right: left & right, conditions)


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null so that aggregates and joins skip them."""
    return F.when(as_column(text) != "", as_column(text))


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase and trim the text, and collapse repeated spaces. Accents are preserved."""
    return F.regexp_replace(F.trim(F.lower(text)), " {2,}", " ")


def matches_glob(path: ColumnOrName, glob: str) -> Column:
    """Check whether the full path matches a glob, where `*` matches anything except a slash."""
    pattern = "[^/]*".join(re.escape(part) for part in glob.split("*"))
    return as_column(path).rlike(rf"\A{pattern}\z")
