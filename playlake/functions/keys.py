"""Keys derived from row values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

FINGERPRINT_COLUMNS = ("key_high", "key_low")

# Low bits of monotonically_increasing_id() that hold the row index; the rest hold the partition id.
_ROW_BITS = 33


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return a 128-bit hash of the columns as the two bigint columns in `FINGERPRINT_COLUMNS`.

    Use it to avoid shuffling long values, such as user agents, that are only needed for equality
    checks. The probability of any collision among ten trillion distinct rows is below 1e-12.
    """
    # xxhash64 skips nulls, so prepend a null flag to distinguish (null, 'a') from ('a', null).
    hash_args = ", ".join(f"`{name}` IS NULL, `{name}`" for name in columns)
    return [
        F.expr(f"xxhash64({seed}, {hash_args})").alias(alias)
        for seed, alias in enumerate(FINGERPRINT_COLUMNS)
    ]


def content_id(columns: Sequence[str]) -> Column:
    """Return a deterministic SHA-256 hex id of the column values, distinguishing null from empty."""
    return F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)


def hash_bucket(columns: Sequence[str], num_buckets: Column | int) -> Column:
    """Return a bucket id in [0, `num_buckets`) that is stable across runs and task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets)).cast("int")


def salt(columns: Sequence[str], num_buckets: Column | int) -> Column:
    """Like `hash_bucket`, but also spread duplicate rows that are in different partitions.

    Unlike a random salt, it is independent of row order, so it is stable across task retries.
    """
    return F.pmod(
        F.xxhash64(*columns, F.spark_partition_id()), F.lit(num_buckets)
    ).cast("int")


def row_position_columns() -> dict[str, Column]:
    """Return the partition id (`_task`) and zero-based row index within it (`_row`).

    Materialize these columns before using them.
    """
    row_index = F.monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)
    return {"_task": F.spark_partition_id(), "_row": row_index}
