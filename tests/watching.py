"""Test helpers that capture a job's streaming queries and write plans."""

import pytest

from playlake.sources.parquet import Table
from playlake.streaming.job import StreamingJob
from tests.compare import explain_plan


def capture_streaming_queries(monkeypatch: pytest.MonkeyPatch) -> list:
    """Patch StreamingJob.start to append each started query to the returned list."""
    queries, original_start = [], StreamingJob.start

    def start_spy(*args, **kwargs):
        started_queries = original_start(*args, **kwargs)
        queries.extend(started_queries)
        return started_queries

    monkeypatch.setattr(StreamingJob, "start", start_spy)
    return queries


def capture_write_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Patch Table._writer to append the query plan of each write to the returned list."""
    plans, original_writer = [], Table._writer

    def writer_spy(table, df):
        plans.append(explain_plan(df))
        return original_writer(table, df)

    monkeypatch.setattr(Table, "_writer", writer_spy)
    return plans
