"""Tests for erasing users from stored tables across job failures. All users are synthetic."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from playlake.plans.erasure import erase_users, inactive_users
from playlake.plans.star import SONGPLAYS, Star
from playlake.sources.parquet import Table
from tests.compare import collect_sorted_rows
from tests.rows import make_event, make_log, to_epoch_ms, record

ERASED_USER = {
    "user_id": "gone",
    "first_name": "gone",
    "location": "gone",
    "user_agent": "gone",
}
LOG = [
    make_event(**ERASED_USER, session_id=1),
    make_event(**ERASED_USER, session_id=2),
    make_event(**ERASED_USER, ts=None),
    make_event(user_id="stays", location="North, XX"),
    make_event(user_id="stays", ts=to_epoch_ms("2018-12-24")),
    make_event(user_id="", ts=to_epoch_ms("2018-10-01")),
    make_event(user_id=None, ts=to_epoch_ms("2018-10-01")),
]


def test_user_with_any_event_on_or_after_cutoff_is_active(spark):
    cutoff_ms = to_epoch_ms("2018-12-01")
    log = [
        *LOG,
        make_event(user_id="early", ts=cutoff_ms - 1),
        make_event(user_id="undated", ts=None),
        make_event(user_id="browses"),
        make_event(user_id="browses", ts=cutoff_ms, page="Home"),
    ]
    inactive_df = inactive_users(make_log(spark, log), date(2018, 12, 1))
    assert collect_sorted_rows(inactive_df) == [("early",), ("gone",), ("undated",)]
