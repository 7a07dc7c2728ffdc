"""Shared fixtures for Spark sessions and data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from playlake.operators.joins import TILE_ROWS_SETTING
from playlake.session import build_session

pytest.register_assert_rewrite("tests.compare")

# Disable automatic broadcast joins and lower the hot-key threshold, so small inputs take the same
# code paths as large ones on a cluster. The time zone has a fractional-hour offset from UTC.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    TILE_ROWS_SETTING: "50",
    "spark.sql.session.timeZone": "America/St_Johns",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.log.level": "OFF",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster_like(spark: SparkSession) -> SparkSession:
    """A separate session configured with `CLUSTER_LIKE_SETTINGS`."""
    return _session_with(spark, CLUSTER_LIKE_SETTINGS)


@pytest.fixture(scope="session")
def many_tasks(spark: SparkSession) -> SparkSession:
    """Like `cluster_like`, but with 16 uncoalesced shuffle partitions, so skew can be measured."""
    shuffle_settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return _session_with(spark, {**CLUSTER_LIKE_SETTINGS, **shuffle_settings})


@pytest.fixture(scope="session")
def sample_data() -> str:
    """A data directory with about 24,000 log rows."""
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample_data() -> str:
    """A data directory with enough users to measure the accuracy of models and estimates."""
    return _data_folder("sf0.1")


@pytest.fixture
def lake(tmp_path: Path) -> str:
    """A temporary directory for a single test's tables."""
    return str(tmp_path / "lake")


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def _session_with(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session
