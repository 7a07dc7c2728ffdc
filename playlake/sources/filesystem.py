"""Hadoop file system operations that Spark's readers and writers do not expose."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join_path(root: str, *parts: str) -> str:
    """Append parts to a path or URI, with or without a trailing slash."""
    return "/".join([str(root).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether any file or directory matches a path or glob."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return bool(fs.globStatus(hadoop_path))


def depth(spark: SparkSession, path: str) -> int:
    """Return the depth of `path` relative to the file system root."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def folders_between(spark: SparkSession, root: str, file_path: str) -> list[str]:
    """Return the names of the directories between `root` and a file under it."""
    relative_depth = depth(spark, file_path) - depth(spark, root)
    return file_path.split("/")[-relative_depth:-1]


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local path of a `file:` location, or None for any other scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path or URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
