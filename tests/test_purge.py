"""Tests for the purge job's output, report and scan volume. All messages and chats are synthetic."""

import json
from collections import Counter
from unittest.mock import Mock

import pytest

from tagloom.jobs import feeds
from tagloom.operators import broadcasts
from tagloom.plans import purge
from tests.support import (
    cdc_message,
    cdc_feed_rows,
    sum_plan_metric,
    collect_sorted_tuples,
    write_tables,
)


def view(seq, uid):
    return seq, 0, None, json.dumps({"common": {"uid": uid}})


def action(action_id, uid):
    return action_id, uid, "view", 1, None, None


# The "{", "[]" and null payloads represent malformed messages.
RETAINED_ROWS = {
    "cdc_feed": cdc_feed_rows(
        [cdc_message("user_info", {"id": 3}, 1), "{", None], first_seq=10
    ),
    "page_log": [
        *(view(n, 3) for n in range(10, 60)),
        view(60, None),
        *[(61, 0, None, "[]")] * 2,
    ],
    "user_actions": [action(3, 3), action(3, 3), action(4, None)],
    "body_measurements": [],
    "service_chats": [],
}
PURGED_ROWS = {
    "cdc_feed": cdc_feed_rows(
        cdc_message("user_info", None, 1, op="d", before={"id": n}) for n in (1, 2)
    ),
    "page_log": [view(1, 1), view(2, "1")],
    "user_actions": [action(1, 1), action(1, 1), action(2, 2)],
    "body_measurements": [],
    "service_chats": [(1, 2, "user", None, None)],
}
EXPECTED_REPORT = [
    ("body_measurements", 0, 0, 0, 0),
    ("cdc_feed", 3, 2, 2, 2),
    ("page_log", 53, 2, 2, 1),
    ("service_chats", 0, 0, 1, 1),
    ("user_actions", 3, 0, 3, 2),
]


@pytest.fixture
def source(tmp_path):
    tables = {
        name: PURGED_ROWS[name] + RETAINED_ROWS[name]
        for name in purge.PERSONAL_DATA_TABLES
    }
    return write_tables(tmp_path / "source", tables)


def assert_only_retained_rows(spark, output_dir):
    for name, rows in RETAINED_ROWS.items():
        output_df = spark.read.parquet(str(output_dir / "purged" / f"{name}.parquet"))
        assert Counter(map(tuple, output_df.collect())) == Counter(rows)


@pytest.mark.parametrize("broadcast_bytes", [broadcasts.MAX_BROADCAST_BYTES, 0])
def test_purge_handles_nulls_duplicates_malformed_rows_and_empty_outputs(
    spark, source, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_BYTES", broadcast_bytes)
    assert (
        collect_sorted_tuples(feeds.deleted_user_purge(spark, source, tmp_path))
        == EXPECTED_REPORT
    )
    assert_only_retained_rows(spark, tmp_path)


def test_report_scans_valid_retained_rows_only_once(spark, source, monkeypatch):
    report_spy = Mock(wraps=purge.report)
    monkeypatch.setattr(purge, "report", report_spy)
    feeds.deleted_user_purge(spark, source)
    report_spy.assert_called_once()
    rows_scanned = sum_plan_metric(
        report_spy.call_args.args[0], "Scan parquet", "numOutputRows"
    )
    assert rows_scanned == sum(
        retained + malformed + removed
        for _, retained, malformed, removed, _ in EXPECTED_REPORT
    )


def test_report_remains_valid_after_output_is_overwritten(spark, source, tmp_path):
    first_report = feeds.deleted_user_purge(spark, source, tmp_path)
    feeds.deleted_user_purge(spark, write_tables(tmp_path / "empty", {}), tmp_path)
    assert collect_sorted_tuples(first_report) == EXPECTED_REPORT
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None
