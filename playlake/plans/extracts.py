"""A small, self-contained sample of the inputs for local runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake import schemas
from playlake.functions.keys import hash_bucket
from playlake.functions.text import all_non_empty
from playlake.operators.joins import lookup_join
from playlake.plans.events import is_play
from playlake.scratch import materialize
from playlake.session import run_concurrently
from playlake.sources.parquet import Table, TableSpec

# Named after the inputs so that the extract can be used as a data directory.
SAMPLED_LOG = TableSpec("listen_log.parquet", schemas.LISTEN_LOG)
SAMPLED_CATALOG = TableSpec("song_catalog.parquet", schemas.CATALOG_RECORD)


def is_sampled(modulus: int) -> Column:
    """Sample users by a hash of their id, deterministically and independently of activity."""
    return all_non_empty("user_id") & (hash_bucket(["user_id"], modulus) == 0)


def extract_users(
    log: DataFrame, catalog: DataFrame, out_dir: str, modulus: int = 10
) -> DataFrame:
    """Write all log rows for 1 in `modulus` users, plus catalog records for the titles they played.

    Returns counts of log rows and catalog-matched plays for every user, sampled or not, to show
    how representative the sample is.
    """
    spark = log.sparkSession
    played_title = F.when(is_play(), F.col("song")).alias("title")
    activity = materialize(
        log.filter(all_non_empty("user_id")).groupBy("user_id", played_title).count()
    )
    sampled_titles = activity.filter(is_sampled(modulus)).select("title").distinct()
    sampled_records = lookup_join(catalog, sampled_titles, ["title"], "semi")
    run_concurrently(
        spark,
        lambda: Table(spark, out_dir, SAMPLED_LOG).overwrite(
            log.filter(is_sampled(modulus))
        ),
        lambda: Table(spark, out_dir, SAMPLED_CATALOG).overwrite(sampled_records),
    )
    known_titles = catalog.select("title", F.lit(1).alias("known")).distinct()
    return (
        lookup_join(activity, known_titles, ["title"], "left")
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("log_rows"),
            F.sum(F.col("count") * F.zeroifnull("known")).alias("matched_rows"),
        )
        .withColumn("sampled", is_sampled(modulus))
    )
