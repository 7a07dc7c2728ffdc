"""Test that skew-aware joins match a plain join and distribute hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from playlake.operators import joins
from playlake.operators.joins import fanout_join, lookup_join
from playlake.operators.sizing import is_estimated_broadcastable
from playlake.scratch import materialize
from playlake.session import session_settings
from tests.compare import max_partition_share, explain_plan, collect_sorted_rows


def make_skewed_df(spark, num_rows: int, value_col: str):
    """Build a DataFrame in which half of the rows have key 0 and a few have a null key."""
    key = F.expr("CASE WHEN id % 2 = 0 THEN 0 WHEN id % 25 > 0 THEN id % 40 END").alias(
        "key"
    )
    return spark.range(num_rows).select(key, F.col("id").alias(value_col))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join(cluster_like, how):
    skewed_df = make_skewed_df(cluster_like, 2_000, "row")
    lookup_df = cluster_like.range(30).selectExpr(
        "nullif(id % 20, 19) AS key", "id AS detail"
    )
    joined_df = lookup_join(skewed_df, lookup_df, ["key"], how)
    assert "_tile_row" in explain_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("salted_keys", [1, 1_000])
def test_fanout_join_matches_plain_join(cluster_like, monkeypatch, salted_keys):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", salted_keys)
    left = make_skewed_df(cluster_like, 600, "left")
    right = make_skewed_df(cluster_like, 200, "right")
    assert collect_sorted_rows(
        fanout_join(left, right, ["key"])
    ) == collect_sorted_rows(left.join(right, "key"))


def test_hot_key_is_distributed_across_partitions(many_tasks):
    left = make_skewed_df(many_tasks, 4_000, "left")
    right = make_skewed_df(many_tasks, 20, "right")
    assert max_partition_share(left.join(right, "key")) > 0.9
    assert max_partition_share(fanout_join(left, right, ["key"])) < 0.15
    assert (
        max_partition_share(
            lookup_join(left, many_tasks.range(40).toDF("key"), ["key"])
        )
        < 0.2
    )


def test_duplicate_rows_are_distributed_across_partitions(many_tasks):
    duplicates_df = many_tasks.range(4_000, numPartitions=40).select(
        F.lit(0).alias("key")
    )
    lookup_df = many_tasks.range(40).selectExpr("int(id) AS key")
    assert (
        max_partition_share(lookup_join(materialize(duplicates_df), lookup_df, ["key"]))
        < 0.5
    )


@pytest.mark.parametrize("join", [lookup_join, fanout_join])
def test_broadcasts_only_within_size_threshold(spark, join):
    left = make_skewed_df(spark, 2_000, "left")
    right = make_skewed_df(spark, 200, "right")
    assert "BroadcastHashJoin" in explain_plan(join(left, right, ["key"]))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "Broadcast" not in explain_plan(join(left, right, ["key"]))


@pytest.mark.parametrize("join", [lookup_join, fanout_join])
def test_broadcast_size_check_accounts_for_explode(spark, join):
    right = spark.range(2_000).selectExpr(
        "explode(sequence(id * 1000, id * 1000 + 999)) AS key"
    )
    assert is_estimated_broadcastable(right)
    joined_df = join(spark.range(5).toDF("key"), right, ["key"])
    assert "Broadcast" not in explain_plan(joined_df)
    assert joined_df.count() == 5
