"""Change history for user subscription levels and catalog songs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.calendar import HOUR_MS
from playlake.operators.ranking import number_rows
from playlake.operators.sequences import (
    with_running_aggregates,
    reverse_running_min,
    running_sum,
    with_previous,
)
from playlake.plans.events import user_rows
from playlake.plans.star import SONGS
from playlake.plans.upserts import one_row_per_song
from playlake.schemas import BOOLEAN, INT, STRING, TIMESTAMP, fields
from playlake.scratch import materialize
from playlake.sources.parquet import TableSpec

LEVEL_HISTORY = TableSpec(
    "level_history",
    fields(
        user_id=STRING,
        version=INT,
        level=STRING,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
        is_current=BOOLEAN,
    ),
)

TRACKED_FIELDS = ("artist_id", "duration", "title", "year")
DELIVERIES_PER_CHUNK = 10_000


def build_level_history(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per continuous period a user spent at one level.

    Each row is valid until the next begins. If several levels share a timestamp, the maximum is
    used, so `paid` takes precedence over `free`.
    """
    levels = user_rows(log).filter(F.col("level").isNotNull())
    levels = levels.groupBy("user_id", "ts").agg(F.max("level").alias("level"))
    changes = materialize(
        with_previous(levels, ["user_id"], ["ts"], HOUR_MS)
        .filter(~F.col("level").eqNullSafe(F.col("previous.level")))
        .drop("previous")
    )
    periods = with_running_aggregates(
        changes,
        ["user_id"],
        "ts",
        HOUR_MS,
        version=running_sum(F.lit(1)),
        next_change=reverse_running_min("ts", strict=True),
    )
    return periods.select(
        "user_id",
        F.col("version").cast("int"),
        "level",
        F.timestamp_millis("ts").alias("valid_from"),
        F.timestamp_millis("next_change").alias("valid_to"),
        F.col("next_change").isNull().alias("is_current"),
    )


def classify_catalog_changes(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Classify each update as `insert`, `update` or `none` against the song's previous state."""
    order_by = ["delivered_at", "file_path"]
    incoming = updates.filter(F.col("song_id").isNotNull()).select(
        *SONGS.schema.names, *order_by
    )
    versions = incoming.unionByName(one_row_per_song(catalog), allowMissingColumns=True)
    # Chunk by row number rather than time, because any number of updates can share a timestamp.
    numbered = number_rows(
        versions.orderBy("song_id", *map(F.asc_nulls_first, order_by)), "number"
    )
    lagged = with_previous(numbered, ["song_id"], ["number"], DELIVERIES_PER_CHUNK)
    previous = F.col("previous")
    diff_exprs = (
        F.when(~F.col(name).eqNullSafe(previous[name]), name) for name in TRACKED_FIELDS
    )
    changed_fields = F.when(previous.isNotNull(), F.concat_ws(",", *diff_exprs))
    change_type = F.when(previous.isNull(), "insert").when(changed_fields == "", "none")
    return lagged.filter(F.col("file_path").isNotNull()).select(
        "file_path",
        "song_id",
        change_type.otherwise("update").alias("change"),
        changed_fields.alias("changed_fields"),
    )
