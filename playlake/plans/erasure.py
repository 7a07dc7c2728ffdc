"""User data erasure for a persisted star schema, preserving play counts."""

import warnings
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.calendar import epoch_ms
from playlake.functions.text import all_non_empty
from playlake.operators.joins import lookup_join
from playlake.plans import maintenance
from playlake.plans.star import Star
from playlake.scratch import materialize, temporary_steps
from playlake.session import run_concurrently
from playlake.sources.parquet import Table

# Fact table columns that identify the user.
PII_COLUMNS = ("user_id", "session_id", "location", "user_agent")


def inactive_users(log: DataFrame, since: date) -> DataFrame:
    """Return each `user_id` with no events of any page type on or after `since`."""
    recent_count = F.count_if(F.col("ts") >= epoch_ms(since)).alias("recent")
    users = log.filter(all_non_empty("user_id")).groupBy("user_id").agg(recent_count)
    return users.filter(F.col("recent") == 0).select("user_id")


def erase_users(star: Star, users: DataFrame) -> Star:
    """Delete the given users from the users table and null their `PII_COLUMNS` in the fact table.

    All fact rows and their ids are preserved, and only month partitions containing these users are
    rewritten. Null and empty ids are ignored. Rerun after an interruption; rerunning after success
    changes no files. Staging directories left by a killed writer are reported in a warning but not
    removed.
    """
    with temporary_steps(star.spark):
        user_ids = materialize(
            users.filter(all_non_empty("user_id")).select("user_id").distinct()
        )
        run_concurrently(
            star.spark,
            lambda: _delete_rows(star.users, user_ids),
            lambda: _anonymize_plays(star.songplays, user_ids),
        )
    for folder in (*star.users.work_folders(), *star.songplays.work_folders()):
        warnings.warn(
            f"Remove {folder}: a stopped write may have left erased data", stacklevel=2
        )
    return star


def _delete_rows(users: Table, user_ids: DataFrame) -> None:
    maintenance.recover(users)
    if not lookup_join(
        users.read().select("user_id"), user_ids, ["user_id"], "semi"
    ).isEmpty():
        maintenance.rewrite(
            users, lookup_join(users.read(), user_ids, ["user_id"], "anti")
        )


def _anonymize_plays(fact: Table, user_ids: DataFrame) -> None:
    maintenance.recover(fact)
    partition_hash = F.xxhash64(*fact.spec.partition_by)
    user_partitions = fact.read().select("user_id", partition_hash.alias("partition"))
    matched = lookup_join(user_partitions, user_ids, ["user_id"], "semi")
    # Only one hash per month partition is collected to the driver.
    affected_partitions = matched.agg(F.collect_set("partition")).first()[0]
    if not affected_partitions:
        return
    df = fact.read().filter(partition_hash.isin(affected_partitions))
    flagged = lookup_join(
        df, user_ids.withColumn("erased", F.lit(True)), ["user_id"], "left"
    )
    masked_cols = {
        name: F.when(F.isnull("erased"), F.col(name)) for name in PII_COLUMNS
    }
    maintenance.rewrite(fact, flagged.withColumns(masked_cols))
