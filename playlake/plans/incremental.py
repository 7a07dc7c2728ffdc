"""Append-only loads of the songplays fact table from new logs and late-arriving catalog records.

Each row stores a fingerprint of its play and catalog record, and only rows with a new fingerprint
are appended. This deduplicates redelivered plays, makes reruns idempotent, and lets a retry
complete a partially written load. Existing files are never rewritten, so ids remain stable.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.calendar import time_parts
from playlake.functions.keys import (
    FINGERPRINT_COLUMNS,
    fingerprint,
    row_position_columns,
)
from playlake.operators.joins import lookup_join, bloom_prefilter
from playlake.operators.ranking import number_duplicates
from playlake.operators.sizing import fits_broadcast, max_shuffle_partitions
from playlake.plans.events import PLAY_KEY, filter_plays
from playlake.plans.star import SONGPLAYS, match_titles
from playlake.schemas import BIGINT, DATE, LOG_EVENT, STRING, TIMESTAMP, fields
from playlake.scratch import materialize, temporary_steps
from playlake.sources.filesystem import join_path
from playlake.sources.layouts import clustered
from playlake.sources.parquet import Table, TableSpec, empty_dataframe
from playlake.sources.snapshots import Ledger, SnapshotTable

INCREMENTAL_SONGPLAYS = replace(
    SONGPLAYS,
    name="growing_songplays",
    schema=fields(
        *SONGPLAYS.schema,
        song=STRING,
        first_file_date=DATE,
        matched_at=TIMESTAMP,
        **dict.fromkeys(FINGERPRINT_COLUMNS, BIGINT),
    ),
    row_id=None,
)
PENDING_PLAYS = TableSpec(
    "waiting_plays",
    fields(*(LOG_EVENT[name] for name in PLAY_KEY), first_file_date=DATE),
)
RECOVERED_PLAYS = replace(PENDING_PLAYS, name="recovered", layout=clustered("song"))
USED_RECORDS = TableSpec(
    "used_records", fields(title=STRING, song_id=STRING, artist_id=STRING)
)
MATCH_RECORDS = TableSpec(
    "match_records", fields(title=STRING, song_id=STRING, artist_id=STRING, copy=BIGINT)
)


def match_records(catalog: DataFrame) -> DataFrame:
    """Prepare the catalog for matching. Duplicates are numbered because each yields a fact row."""
    records = catalog.filter(F.col("title").isNotNull()).select(
        "title", "song_id", "artist_id"
    )
    return number_duplicates(records, "copy")


def match_plays(
    played: DataFrame, records: DataFrame, key_source: DataFrame
) -> DataFrame:
    """Run `match_titles`, using a Bloom filter to drop most unmatched plays before any shuffle."""
    if not fits_broadcast(records):
        played = bloom_prefilter(
            played, records.withColumnRenamed("title", "song"), ["song"]
        )
    return match_titles(played, records, key_source)


def load_new_files(fact: Table, new_log: DataFrame, records: DataFrame) -> None:
    """Append the plays in `new_log` to the fact table. `records` comes from `match_records`."""
    plays = _select_plays(new_log)
    append_matches(fact, match_plays(plays, records, plays), plays)


def append_unmatched_plays(
    pending: SnapshotTable, new_log: DataFrame, catalog: DataFrame
) -> None:
    """Add plays whose title is not in the catalog to the pending plays table."""
    plays = _select_plays(new_log).filter(F.col("song").isNotNull())
    with temporary_steps(pending.spark):
        unmatched = _exclude_titles(plays, _distinct_titles(catalog))
        pending.publish(_deduplicate_deliveries(pending.read().unionByName(unmatched)))


def backfill(fact: Table, pending: SnapshotTable, updates: DataFrame) -> None:
    """Backfill pending plays with one fact row per distinct update record matching their title.

    `updates` must contain all catalog updates to date. Recovered plays are retained and rematched
    when another record arrives for their title, so the result is independent of batching. The
    writes are ordered so that the next run recovers from a failure between any two of them.
    """
    recovered = Table(pending.spark, pending.path, RECOVERED_PLAYS)
    used_records = SnapshotTable(pending.spark, pending.path, USED_RECORDS)
    record_key = USED_RECORDS.schema.names
    distinct_updates = updates.groupBy(*record_key).agg(
        F.min("delivered_at").alias("matched_at"), F.lit(1).cast("bigint").alias("copy")
    )
    new_records = distinct_updates.select(*record_key).subtract(used_records.read())
    with temporary_steps(pending.spark):
        matched = materialize(
            lookup_join(pending.read(), _distinct_titles(updates), ["song"], "semi")
        )
        rematched = lookup_join(
            recovered.read(), _distinct_titles(new_records), ["song"], "semi"
        )
        plays = materialize(_deduplicate_deliveries(matched.unionByName(rematched)))
        append_matches(fact, match_titles(plays, distinct_updates, plays), plays)
        recovered.append(matched)
    pending.publish(
        lookup_join(pending.read(), _distinct_titles(updates), ["song"], "anti")
    )
    used_records.publish(distinct_updates)


def append_matches(
    fact: Table, matches: DataFrame, played: DataFrame, all_new: bool = False
) -> None:
    """Append the (play, numbered record) pairs missing from the fact table, assigning new ids.

    Existing rows are checked only in the period covered by `ts` in `played`; `all_new` skips the
    check. Among duplicate pairs, the one from the earliest file is kept. A single range shuffle on
    time co-locates duplicates with existing fingerprints and gives each new file its own time range.
    """
    period_filter = _build_period_filter(played)
    df = matches.unionByName(
        empty_dataframe(fact.spark, fact.spec.schema), allowMissingColumns=True
    )
    if not all_new:
        existing = fact.read().filter(period_filter)
        existing = existing.select(
            F.unix_millis("start_time").alias("ts"), "user_id", *FINGERPRINT_COLUMNS
        )
        df = df.unionByName(existing, allowMissingColumns=True)
    # Fingerprints do not compress, so compute them for new rows after the shuffle.
    hash_cols = zip(
        FINGERPRINT_COLUMNS, fingerprint([*PLAY_KEY, "song_id", "artist_id", "copy"])
    )
    dedup_window = Window.partitionBy(
        "year", "month", "ts", "user_id", *FINGERPRINT_COLUMNS
    )
    ordered_window = dedup_window.orderBy(
        "_is_new", F.asc_nulls_last("first_file_date")
    )
    df = (
        df.repartitionByRange("ts", "user_id")
        .withColumns({"_is_new": F.isnull(FINGERPRINT_COLUMNS[0]), **time_parts("ts")})
        .withColumns({name: F.coalesce(name, expr) for name, expr in hash_cols})
        .withColumn("_turn", F.row_number().over(ordered_window))
    )
    _append_with_ids(
        fact, df.filter((F.col("_turn") == 1) & F.col("_is_new")), period_filter
    )


def _append_with_ids(fact: Table, df: DataFrame, period_filter: Column) -> None:
    """Append rows, assigning ids in the write tasks so that a retry cannot create duplicate ids."""
    # An odd step means that an append has started but its ids have not been recorded yet.
    step_ledger = Ledger(fact.spark, join_path(fact.path, "_append_steps"))
    if step_ledger.last() % 2:
        _update_id_high_water_mark(fact, fact.read())
    else:
        step_ledger.record(step_ledger.last() + 1)
    num_tasks = max_shuffle_partitions(df)
    task = F.col("_task")
    row_id = F.when(
        task < num_tasks, _used_ids(fact).last() + F.col("_row") * num_tasks + task
    )
    row_id = row_id.otherwise(
        F.raise_error("The shuffle partitions changed during the load")
    )
    target = Table(fact.spark, fact.lake, replace(fact.spec, layout=None))
    target.append(
        df.withColumns(row_position_columns()).withColumn("songplay_id", row_id)
    )
    _update_id_high_water_mark(fact, fact.read().filter(period_filter))
    step_ledger.record(step_ledger.last() + 1)


def _update_id_high_water_mark(fact: Table, existing: DataFrame) -> None:
    id_ledger = _used_ids(fact)
    next_id = existing.agg(F.max("songplay_id") + 1).first()[0] or 0
    if next_id > id_ledger.last():
        id_ledger.record(next_id)


def _used_ids(fact: Table) -> Ledger:
    return Ledger(fact.spark, join_path(fact.path, "_used_ids"))


def prune_to_play_period(df: DataFrame, plays: DataFrame) -> DataFrame:
    """Prune `df` to the month partitions in `plays`, skipping files from before the first play."""
    return df.filter(_build_period_filter(plays))


def _build_period_filter(plays: DataFrame) -> Column:
    year_month = F.zeroifnull(F.col("year") * 100 + F.col("month"))
    period = plays.withColumns(time_parts("ts")).agg(
        F.collect_set(year_month), F.min("ts")
    )
    months, min_ts = period.first()
    is_in_range = F.col("start_time") >= F.timestamp_millis(F.lit(min_ts))
    return year_month.isin(months) & (is_in_range | F.isnull("start_time"))


def _select_plays(log: DataFrame) -> DataFrame:
    return filter_plays(log).select(
        *PLAY_KEY, F.col("file_date").alias("first_file_date")
    )


def _deduplicate_deliveries(plays: DataFrame) -> DataFrame:
    return plays.groupBy(*PLAY_KEY).agg(
        F.min("first_file_date").alias("first_file_date")
    )


def _exclude_titles(plays: DataFrame, titles: DataFrame) -> DataFrame:
    """Return plays whose title is not in `titles`.

    If `titles` is too large to broadcast, the unmatched titles are computed first so that most
    plays are filtered out before the shuffle.
    """
    if fits_broadcast(titles):
        return plays.join(F.broadcast(titles), "song", "anti")
    played_titles = plays.select("song").distinct().withColumn("is_known", F.lit(False))
    all_titles = played_titles.union(titles.withColumn("is_known", F.lit(True)))
    title_flags = all_titles.groupBy("song").agg(
        F.bool_or("is_known").alias("is_known")
    )
    unmatched = materialize(title_flags.filter(~F.col("is_known")).select("song"))
    return lookup_join(
        bloom_prefilter(plays, unmatched, ["song"]), unmatched, ["song"], "semi"
    )


def _distinct_titles(records: DataFrame) -> DataFrame:
    return records.select(F.col("title").alias("song")).distinct()
