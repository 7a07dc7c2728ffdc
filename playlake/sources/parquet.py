"""Parquet tables with a declared schema."""

import os
import secrets
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlake.operators.sizing import coalesce_small_files
from playlake.schemas import BIGINT, STRING, fields
from playlake.scratch import materialize
from playlake.sources import small_files
from playlake.sources.filesystem import (
    list_child_names,
    create_marker,
    exists,
    join_path,
    mounted_path,
)
from playlake.sources.layouts import Layout

_STAGING_FOLDER_PREFIXES = ("_temporary", ".spark-staging-")
_NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout.

    Attributes:
        name: The table's directory name in the lake.
        schema: All columns in read order, including partition columns.
        partition_by: The partition columns.
        layout: How to repartition rows before writing; None keeps the existing partitioning.
        row_id: A bigint column that `Table.overwrite` fills with unique, non-negative IDs.
        compression: The Parquet codec.
        tiny_partitions: Whether there are many partitions of a few rows, keyed by strings or ints.
    """

    name: str
    schema: StructType
    partition_by: Sequence[str] = ()
    layout: Layout | None = None
    row_id: str | None = None
    compression: str = "gzip"
    tiny_partitions: bool = False

    @property
    def key(self) -> str:
        """The key column that other tables reference, always the first in the schema."""
        return self.schema.names[0]

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition `df` for writing using the table's layout, if any."""
        return self.layout(df) if self.layout else df


class Table:
    """A Parquet table in a lake directory. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, lake: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.lake = lake
        self.path = join_path(lake, spec.name)

    def exists(self) -> bool:
        """Return whether the table's directory exists, even if no write has completed."""
        return exists(self.spark, self.path)

    def read(self, **partition: int) -> DataFrame:
        """Read the table, or list and read a single partition: `read(year=2018, month=11)`.

        Partition columns keep their declared types. A missing table or partition reads as empty.
        """
        return self._scan(join_path(self.path, *self._subfolders(partition)))

    def read_all(self, *columns: str, **partition: int) -> DataFrame:
        """Read the given columns (default: all) for a full scan of the table or a partition.

        Tiny partitions are read once, eagerly, and compacted into the shared scratch directory.
        """
        column_names = columns or self.spec.schema.names
        subdirs = self._subfolders(partition)
        if not (
            self.spec.tiny_partitions
            and exists(self.spark, join_path(self.path, *subdirs))
        ):
            return self.read(**partition).select(*column_names)
        local_dir = mounted_path(self.spark, self.path)
        if not (local_dir and os.path.isdir(local_dir)):
            return materialize(self.read(**partition).select(*column_names))
        schema = fields(*(self.spec.schema[name] for name in column_names))
        return materialize(
            small_files.read_partitions(self.spark, local_dir, schema, subdirs)
        )

    def read_files(self, glob: str, with_partitions: bool = False) -> DataFrame:
        """Read files matching a glob relative to the table, e.g. `year=2018/month=*/*.parquet`.

        Partition columns are not stored in the files; `with_partitions` derives them from paths.
        """
        columns_to_drop = () if with_partitions else self.spec.partition_by
        return self._scan(join_path(self.path, glob)).drop(*columns_to_drop)

    def read_as(self, schema: StructType) -> DataFrame:
        """Read an existing table using `schema` instead of its declared schema."""
        return self._open(self.path, schema)

    def files(self) -> DataFrame:
        """List non-empty files with partition columns, `file_path`, `file_size` and row `count`."""
        if not self.exists():
            partition_fields = (
                self.spec.schema[name] for name in self.spec.partition_by
            )
            schema = fields(
                *partition_fields, file_path=STRING, file_size=BIGINT, count=BIGINT
            )
            return empty_dataframe(self.spark, schema)
        metadata_columns = ["_metadata.file_path", "_metadata.file_size"]
        return self.read().groupBy(*self.spec.partition_by, *metadata_columns).count()

    def work_folders(self) -> list[str]:
        """List the staging directories of uncommitted writes, which readers ignore."""
        names = list_child_names(self.spark, self.path)
        return [
            join_path(self.path, name)
            for name in names
            if name.startswith(_STAGING_FOLDER_PREFIXES)
        ]

    def overwrite(self, df: DataFrame) -> "Table":
        """Overwrite the entire table, including any files left by interrupted writes."""
        df = self.spec.arrange(df)
        if self.spec.row_id:
            # Assign IDs in the write task, after the last shuffle, so retries can't duplicate them.
            df = df.withColumn(self.spec.row_id, F.monotonically_increasing_id())
        spec = self.spec
        can_use_arrow = spec.tiny_partitions and spec.compression in small_files.CODECS
        if can_use_arrow and (local_dir := mounted_path(self.spark, self.path)):
            self._replace_all(
                empty_dataframe(self.spark, spec.schema), **_NO_SUCCESS_MARKER
            )
            output_df = self._declared(df)
            small_files.write_partitions(
                output_df, local_dir, spec.partition_by, spec.compression
            )
            create_marker(self.spark, join_path(self.path, "_SUCCESS"))
        else:
            self._replace_all(df)
        return self

    def replace_partitions(
        self, df: DataFrame, layout: Layout | None = None
    ) -> "Table":
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        writer = self._writer((layout or self.spec.arrange)(df)).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").save(self.path)
        return self

    def append(self, df: DataFrame) -> "Table":
        """Append `df` to the table as new files."""
        # Hadoop commits everything in the attempt's staging directory, including output from an
        # interrupted job. A random attempt ID prevents this write from committing those files.
        attempt_id = 1 + secrets.randbelow(2**31 - 1)
        writer = self._writer(self.spec.arrange(df)).mode("append")
        writer.option("mapreduce.job.application.attempt.id", attempt_id).save(
            self.path
        )
        return self

    def _subfolders(self, partition: Mapping[str, int]) -> list[str]:
        leading_columns = self.spec.partition_by[: len(partition)]
        if set(partition) != set(leading_columns):
            raise ValueError(
                f"{self.spec.name} is partitioned by {list(self.spec.partition_by)}"
            )
        return [f"{name}={partition[name]:d}" for name in leading_columns]

    def _scan(self, path: str) -> DataFrame:
        if not exists(self.spark, path):
            return empty_dataframe(self.spark, self.spec.schema)
        return self._open(path, self.spec.schema).select(*self.spec.schema.names)

    def _open(self, path: str, schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        if not self.spec.tiny_partitions:
            return reader.parquet(path)
        # For tiny files, the thread overhead of vectored I/O outweighs its benefit.
        reader = reader.option("parquet.hadoop.vectored.io.enabled", False)
        return coalesce_small_files(reader.parquet(path))

    def _replace_all(self, df: DataFrame, **options: str) -> None:
        writer = self._writer(df).mode("overwrite").options(**options)
        writer.option("partitionOverwriteMode", "static").save(self.path)

    def _declared(self, df: DataFrame) -> DataFrame:
        return df.select(*self.spec.schema.names).to(self.spec.schema)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = (
            self._declared(df)
            .write.format("parquet")
            .partitionBy(*self.spec.partition_by)
        )
        return writer.option("compression", self.spec.compression)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with `schema` that the optimizer recognizes as empty."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).filter(F.lit(False))
