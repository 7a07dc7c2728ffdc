"""Repartitioning strategies that control how many files a table write produces.

A task writes one file per table partition it has rows for. Without repartitioning, a write can
produce tasks x partitions files; with one task per partition, a large partition causes a straggler.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators.sizing import shuffle_tasks

Layout = Callable[[DataFrame], DataFrame]


def clustered(*keys: str) -> Layout:
    """Return a layout that clusters rows by key and lets Spark split skewed keys across tasks.

    Keys are SQL expressions. File size follows `spark.sql.adaptive.advisoryPartitionSizeInBytes`.
    """

    def rebalance(df: DataFrame) -> DataFrame:
        keyed_df = df.withColumn("_cluster", F.hash(*map(F.expr, keys)))
        return keyed_df.hint("rebalance", "_cluster").drop("_cluster")

    return rebalance


def range_partitioned(*columns: str) -> Layout:
    """Return a layout that range-partitions rows evenly across tasks, even for small inputs.

    Use this for many small partitions, where creating files costs more than writing their rows.
    The last column should subdivide any table partition that is larger than one range.
    """

    def repartition(df: DataFrame) -> DataFrame:
        tasks = shuffle_tasks(df)
        cores = df.sparkSession.sparkContext.defaultParallelism
        # Round up to full waves: tasks are long, so a few more than cores would double the runtime.
        num_partitions = math.ceil(tasks / cores) * min(tasks, cores)
        return df.repartitionByRange(num_partitions, *columns)

    return repartition
