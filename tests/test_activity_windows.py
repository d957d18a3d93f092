"""Test the window counts behind surge alerts and their shuffle volume, using synthetic actions."""

from collections import Counter
from datetime import datetime, timedelta

import pytest

from tagloom.periods import HOUR_MS
from tagloom.plans.actions import SURGE_WINDOW_MS, build_activity_windows
from tagloom.streaming.actions import activity_burst_stream
from tests.support import (
    create_df,
    sum_plan_metric,
    collect_sorted_tuples,
    write_tables,
)


def actions_df(spark, rows):
    raw_df = create_df(spark, rows, "action_id bigint, uid bigint, micros bigint")
    return raw_df.selectExpr("action_id", "uid", "timestamp_micros(micros) AS ts")


def test_most_isolated_actions_are_shuffled_once_after_deduplication(spark):
    rows = [(n, n, n * SURGE_WINDOW_MS * 1000) for n in range(200)]
    windows_df = build_activity_windows(actions_df(spark, rows))
    shuffled_after_dedup = sum_plan_metric(
        windows_df, "Exchange", "shuffleRecordsWritten"
    ) - len(rows)
    assert shuffled_after_dedup < 1.5 * len(rows)


@pytest.mark.parametrize("window_ms", [SURGE_WINDOW_MS, 7])
def test_window_counts_are_exact_with_boundaries_nulls_and_duplicate_ids(
    spark, window_ms
):
    boundaries = [
        n * window_ms * 1000 + offset
        for n in (*range(-9, 10), 30)
        for offset in (-1, 0, 1)
    ]
    rows = [(n, n % 2, micros) for n, micros in enumerate(boundaries)]
    rows += [
        *rows[::3],
        (0, 0, 5),
        (0, 0, 6),
        (0, 3, 5),
        (None, 3, 5),
        (1, None, 5),
        (2, 1, None),
    ]
    counts = Counter(
        (uid, (micros // (window_ms * 1000) + 1) * window_ms)
        for _, uid, micros in set(rows)
        if None not in (uid, micros)
    )
    window_keys = {
        (uid, end + shift) for uid, end in counts for shift in (0, window_ms)
    }
    expected = [
        (uid, end, counts[uid, end], counts[uid, end - window_ms])
        for uid, end in window_keys
    ]
    assert collect_sorted_tuples(
        build_activity_windows(actions_df(spark, rows), window_ms)
    ) == sorted(expected)


@pytest.mark.parametrize("max_lateness_ms", [None, HOUR_MS])
def test_late_actions_retract_alerts_at_any_window_offset(
    spark, tmp_path, max_lateness_ms
):
    user_ids = range(9)

    def make_views(action_numbers, minute):
        start = datetime(2025, 5, 1, 12, minute)
        return [
            (100 * uid + n, uid, "view", 1, "x", start + timedelta(minutes=2 * uid))
            for uid in user_ids
            for n in action_numbers
        ]

    first_batch = make_views(range(20), minute=2) + make_views(range(20, 23), minute=1)
    late_batch = make_views(range(20, 24), minute=1)
    for batch, expected in [
        (first_batch, [(uid, 20, 3) for uid in user_ids]),
        (late_batch, []),
    ]:
        source_dir = write_tables(tmp_path / "source", {"user_actions": batch})
        alerts_df = activity_burst_stream(
            spark, source_dir, tmp_path, max_lateness_ms=max_lateness_ms
        )
        assert collect_sorted_tuples(alerts_df.drop("window_end")) == expected
