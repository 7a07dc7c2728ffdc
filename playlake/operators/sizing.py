"""Size-based broadcast and partitioning decisions. These affect the plan, never the result."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Scan splits are at least 4 MB, so an input below this size per core leaves most cores idle.
SMALL_BYTES_PER_CORE = 2 * 1024 * 1024
MIN_BYTES_PER_TASK = 32 * 1024
# Estimates use compressed file sizes; the same rows are several times larger in a shuffle.
INPUT_BYTES_PER_SHUFFLE_TASK = 16 * 1024 * 1024
# Per-row hash table overhead, on top of the row's values.
ROW_OVERHEAD_BYTES = 16


def is_estimated_broadcastable(df: DataFrame) -> bool:
    """Tell whether Spark estimates the rows to be within `spark.sql.autoBroadcastJoinThreshold`."""
    return _estimated_bytes(df) <= _broadcast_threshold(df)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether both the estimated and measured sizes are within the broadcast threshold.

    The estimate uses compressed file sizes and ignores `explode`, so millions of identical rows can
    appear small. A DataFrame that passes the estimate is therefore also measured.
    """
    if not is_estimated_broadcastable(df):
        return False
    row_bytes = F.octet_length(F.struct("*").cast("string")) + ROW_OVERHEAD_BYTES
    return df.agg(F.zeroifnull(F.sum(row_bytes))).first()[0] <= _broadcast_threshold(df)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input too small to use every core, ahead of expensive per-row work.

    Larger inputs and streams are returned unchanged, without a shuffle.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = _estimated_bytes(df)
    num_tasks = min(cores, size // MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and size < cores * SMALL_BYTES_PER_CORE
        else df
    )


def coalesce_small_files(df: DataFrame) -> DataFrame:
    """Coalesce a scan of many small files to a partition count based on their total size.

    Spark counts each file as at least 4 MB, so a task reads only a few of them, and every task adds
    the overhead of its own shuffle or output files.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(
        max(2 * cores, _estimated_bytes(df) // INPUT_BYTES_PER_SHUFFLE_TASK)
    )


def shuffle_tasks(df: DataFrame) -> int:
    """Return a partition count for a shuffle AQE cannot coalesce, capped at the session setting."""
    spark = df.sparkSession
    tasks_by_size = _estimated_bytes(df) // INPUT_BYTES_PER_SHUFFLE_TASK
    num_tasks = max(tasks_by_size, spark.sparkContext.defaultParallelism)
    return min(num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))


def max_shuffle_partitions(df: DataFrame) -> int:
    """Return the default number of shuffle partitions, before AQE coalesces them."""
    return df.sparkSession._jsparkSession.sessionState().conf().numShufflePartitions()


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
