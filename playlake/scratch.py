"""Scratch directories on shared storage that survives executor loss.

Jobs that write their output clean up their intermediate tables on exit. A function that returns a
lazy DataFrame cannot know when cleanup is safe, so call it within `temporary_steps`, or set a
retention policy on the shared directory.
"""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from playlake.session import run_concurrently
from playlake.sources.filesystem import join_path, get_fs_and_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_materialization_folder: ContextVar[str | None] = ContextVar(
    "steps_folder", default=None
)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="playlake-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return join_path(shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in the shared directory and return a DataFrame that reads it back.

    This truncates the lineage in a way that survives executor loss. Unlike `checkpoint()`, it
    also allows downstream column pruning and lets Spark choose join strategies by actual size.
    """
    spark = rows.sparkSession
    path = join_path(
        _materialization_folder.get() or shared_folder(spark),
        f"step-{uuid.uuid4().hex}",
    )
    rows.write.parquet(path, compression="snappy")
    materialized = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized] = path
    return materialized


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`.

    Call this only after all downstream results are written. Other DataFrames are ignored.
    """
    for df in dfs:
        if df in _materialized_paths:
            fs, path = get_fs_and_path(df.sparkSession, _materialized_paths.pop(df))
            fs.delete(path, True)


def materialize_and_release(upstream: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize `rows`, then release `upstream`, which must have no remaining consumers."""
    materialized = materialize(rows)
    release(upstream)
    return materialized


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Redirect `materialize` output to a temporary directory that is deleted on exit."""
    folder = new_folder(spark, "steps")
    token = _materialization_folder.set(folder)
    try:
        yield
    finally:
        _materialization_folder.reset(token)
        fs, path = get_fs_and_path(spark, folder)
        fs.delete(path, True)
