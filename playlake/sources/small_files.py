"""Arrow-based I/O for tables with many tiny partitions on a mounted file system.

Without its native library, Hadoop spawns a `chmod` process for every local directory, file and
checksum file, which takes far longer than writing a few rows. To avoid this, Spark partitions and
sorts the rows as usual, but its tasks write the files with Arrow.

Spark's reader launches a task to list each directory and collects the full listing on the driver,
and an executor's tasks contend to copy the Hadoop configuration for each file. For a full scan of
a table or partition, Spark instead distributes the directories across tasks, which list them and
read their files with Arrow.
"""

import os
import re
import shutil
import uuid
from collections.abc import Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playlake.functions.text import null_if_empty
from playlake.schemas import STRING

CODECS = ("gzip", "snappy", "zstd")
ROWS_PER_BATCH = 4096

# Below this row count, dictionary encoding costs more time and space than it saves.
_MIN_ROWS_FOR_DICTIONARY = 64
# Without buffering, every page header, page and footer part is a separate file system call.
_WRITE_BUFFER_BYTES = 1 << 16
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_HIDDEN_NAME = re.compile(r"\.|_[^=]*$|.*\._COPYING_$")
_ESCAPED_IN_FOLDERS = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def write_partitions(
    df: DataFrame, folder: str, partition_by: Sequence[str], codec: str
) -> None:
    """Fill a table without rows, partitioned by text or integers, in a folder that all hosts mount.

    The files stay hidden until every task has finished. Each is named after its task, so a repeated
    task replaces its own files.
    """
    staging_dir = os.path.join(folder, f"_temporary-{uuid.uuid4().hex}")
    suffix = f"{uuid.uuid4().hex}.{codec.replace('gzip', 'gz')}.parquet"
    keys = list(partition_by)
    # Empty strings and nulls map to the same partition directory.
    string_keys = (key for key in keys if df.schema[key].dataType == STRING)
    df = df.withColumns({key: null_if_empty(key) for key in string_keys})

    # Nested functions are pickled by value, so executors do not need this package installed.
    def format_partition_dir(key: str, value: str | int | None) -> str:
        text = "" if value is None else str(value)
        escaped = _ESCAPED_IN_FOLDERS.sub(lambda match: f"%{ord(match[0]):02X}", text)
        return f"{key}={escaped or _NULL_PARTITION_VALUE}"

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            data, offset = batch.drop_columns(keys), 0
            for partition, group in groupby(
                zip(*(batch[key].to_pylist() for key in keys))
            ):
                length = sum(1 for _ in group)
                yield partition, data.slice(offset, length)
                offset += length

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        for index, (partition, group) in enumerate(
            groupby(split_by_key(batches), itemgetter(0))
        ):
            file_name = f"part-{task_context.partitionId():05d}-{index}-{suffix}"
            partition_dir = os.path.join(
                staging_dir, *map(format_partition_dir, keys, partition)
            )
            os.makedirs(partition_dir, exist_ok=True)
            temp_path = os.path.join(
                partition_dir, f".attempt-{task_context.taskAttemptId()}"
            )
            partition_batches = map(itemgetter(1), group)
            head = list(islice(partition_batches, 2))
            options = {
                "compression": codec,
                "store_schema": False,
                "write_page_checksum": True,
            }
            options["use_dictionary"] = sum(map(len, head)) >= _MIN_ROWS_FOR_DICTIONARY
            with pa.BufferedOutputStream(
                pa.OSFile(temp_path, "wb"), _WRITE_BUFFER_BYTES
            ) as file:
                with pq.ParquetWriter(file, head[0].schema, **options) as writer:
                    for batch in chain(head, partition_batches):
                        writer.write_batch(batch)
            os.replace(temp_path, os.path.join(partition_dir, file_name))
        yield from ()

    os.mkdir(staging_dir)
    try:
        df.sortWithinPartitions(*keys).mapInArrow(
            write_files, "written boolean"
        ).collect()
        for name in os.listdir(staging_dir):
            os.rename(os.path.join(staging_dir, name), os.path.join(folder, name))
    finally:
        shutil.rmtree(staging_dir, ignore_errors=True)


def read_partitions(
    spark: SparkSession, folder: str, schema: StructType, subdirs: Sequence[str] = ()
) -> DataFrame:
    """Read the columns in `schema` from all files of a table that is mounted on all hosts.

    Each column is taken from the partition path, then from the file, and defaults to null.
    `subdirs` gives the path components of one partition and limits listing and reading to it.
    """
    arrow_schema = to_arrow_schema(schema)
    batch_size = ROWS_PER_BATCH

    # Nested functions are pickled by value, so executors do not need this package installed.
    def list_entries(path: str) -> Iterator[str]:
        if not os.path.isdir(path):
            yield path
            return
        with os.scandir(path) as entries:
            yield from (
                entry.path for entry in entries if not _HIDDEN_NAME.match(entry.name)
            )

    def walk(path: str) -> Iterator[str]:
        for entry in list_entries(path):
            yield from walk(entry) if os.path.isdir(entry) else [entry]

    def parse_partition_values(path: str) -> Iterator[tuple[str, pa.Scalar]]:
        for name in path[len(folder) :].split(os.sep)[:-1]:
            key, _, text = name.partition("=")
            if key in arrow_schema.names:
                dtype = arrow_schema.field(key).type
                parse = int if pa.types.is_integer(dtype) else unquote
                yield key, pa.scalar(
                    None if text == _NULL_PARTITION_VALUE else parse(text), dtype
                )

    def read_file(path: str) -> Iterator[pa.Table]:
        partition_values = dict(parse_partition_values(path))
        data_columns = [
            name for name in arrow_schema.names if name not in partition_values
        ]
        with pa.OSFile(path) as file:
            reader = pq.ParquetFile(file, page_checksum_verification=True)
            for batch in reader.iter_batches(
                batch_size, columns=data_columns, use_threads=False
            ):
                for key, value in partition_values.items():
                    batch = batch.append_column(key, pa.repeat(value, batch.num_rows))
                yield pa.Table.from_batches([batch])

    def concat_to_batches(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        table = pa.concat_tables(
            [arrow_schema.empty_table(), *tables], promote_options="permissive"
        )
        return (
            table.select(arrow_schema.names)
            .cast(arrow_schema)
            .combine_chunks()
            .to_batches()
        )

    def read_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        buffer, num_rows = [], 0
        for table in (
            table for path in paths for file in walk(path) for table in read_file(file)
        ):
            buffer.append(table)
            num_rows += table.num_rows
            if num_rows >= batch_size:
                yield from concat_to_batches(buffer)
                buffer, num_rows = [], 0
        yield from concat_to_batches(buffer)

    roots = (
        [os.path.join(folder, *subdirs)] if subdirs else sorted(list_entries(folder))
    )
    sc = spark.sparkContext
    # Distribute the paths as an RDD. Otherwise Spark would estimate the table's size from the size
    # of the paths and might broadcast it.
    paths_rdd = sc.parallelize(roots, 1 if subdirs else None).flatMap(list_entries)
    keyed_rdd = paths_rdd.map(lambda path: ((path,), None)).partitionBy(
        2 * sc.defaultParallelism
    )
    return spark.createDataFrame(keyed_rdd.keys(), "path string").mapInArrow(
        read_paths, schema
    )
