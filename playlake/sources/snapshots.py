"""Versioned snapshots for tables that are rewritten from their own data and need atomic commits."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from playlake.sources.filesystem import list_child_names, create_marker, join_path
from playlake.sources.parquet import Table, TableSpec


class Ledger:
    """A monotonically increasing counter, stored in marker file names to rule out partial writes.

    Markers are grouped into page directories named after their first value to keep listings short.
    """

    PAGE_SIZE = 500

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def last(self) -> int:
        """Return the highest recorded value, or 0 if there is none."""
        page, values = self._last_page()
        return max(values, default=page)

    def record(self, value: int) -> None:
        """Record `value`, failing if another writer has recorded an equal or higher one."""
        page, values = self._last_page()
        if value <= max(values, default=page):
            raise RuntimeError(f"{self.folder} has already reached {value}")
        page = page if len(values) < self.PAGE_SIZE else value
        create_marker(self.spark, join_path(self.folder, str(page), str(value)))

    def _last_page(self) -> tuple[int, list[int]]:
        page = max(self._numbers_in(self.folder), default=0)
        return page, self._numbers_in(join_path(self.folder, str(page)))

    def _numbers_in(self, folder: str) -> list[int]:
        return [
            int(name) for name in list_child_names(self.spark, folder) if name.isdigit()
        ]


class SnapshotTable:
    """A table that writes each version to a separate directory and commits it with a marker file.

    Partial writes are never visible and are overwritten by the next write. Versions rotate through
    three directories, so storage stays bounded and readers of the previous version are unaffected.
    Concurrent writers are not supported.
    """

    SLOTS = 3

    def __init__(self, spark: SparkSession, lake: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.path = join_path(lake, spec.name)
        self._versions = Ledger(spark, join_path(self.path, "_versions"))

    def version(self) -> int:
        """Return the latest version number. Versions start at 1; version 0 is the empty table."""
        return self._versions.last()

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.version() > 0

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest version, or a specific one that `version()` has just returned."""
        return self._slot(self.version() if version is None else version).read()

    def publish(self, df: DataFrame) -> "SnapshotTable":
        """Write and commit `df` as the next version."""
        version = self.version() + 1
        self._slot(version).overwrite(df)
        self._versions.record(version)
        return self

    def append(self, df: DataFrame) -> "SnapshotTable":
        """Append `df` to the latest version as new files, like `Table.append`."""
        version = self.version()
        if not version:
            return self.publish(df)
        self._slot(version).append(df)
        return self

    def _slot(self, version: int) -> Table:
        return Table(
            self.spark,
            self.path,
            replace(self.spec, name=f"slot-{version % self.SLOTS}"),
        )
