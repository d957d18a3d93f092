"""Tests for the contents and shuffle volume of live visitor profiles. All events are synthetic."""

import json

from tagloom.plans import behavior
from tagloom.session import materialize
from tagloom.streaming.visitors import behavior_scores_stream
from tests.support import (
    create_df,
    sum_plan_metric,
    collect_sorted_tuples,
    write_tables,
)

EVENT_SCHEMA = (
    "uid string, os string, ch string, md string, ba string, search_item string"
)
OBSERVATION_SCHEMA = "uid string, attribute string, seen string, events bigint"


def test_events_across_partitions_are_shuffled_per_device_not_per_value(spark):
    num_visitors, num_partitions = 50, 10
    events = spark.range(
        0, num_visitors * num_partitions, 1, num_partitions
    ).selectExpr(
        f"string(id % {num_visitors}) AS uid",
        *(f"'{name}' AS {name}" for name in ("os", "ch", "md", "ba")),
        f"IF(id < {num_visitors}, 'term', NULL) AS search_item",
    )
    counts = behavior.merge_attribute_counts(
        create_df(spark, [], OBSERVATION_SCHEMA),
        behavior.count_attribute_values(events),
    )
    assert (
        sum_plan_metric(counts, "Exchange", "shuffleRecordsWritten")
        <= events.count() + counts.count()
    )


def test_attribute_counts_merge_across_devices_with_null_empty_and_duplicate_values(
    spark,
):
    stored_counts = [
        ("1", "pv", "", 4),
        ("1", "os", "iOS", 4),
        ("1", "search_item", "old", 1),
    ]
    events = [
        *[("1", "iOS", "", "a", None, "new")] * 2,
        ("1", "iOS", None, "b", None, "new"),
        ("1", "", None, "b", None, ""),
        ("-1", None, None, None, None, None),
        (None, "iOS", None, None, None, "old"),
    ]
    new_counts = behavior.count_attribute_values(create_df(spark, events, EVENT_SCHEMA))
    assert collect_sorted_tuples(
        behavior.merge_attribute_counts(
            create_df(spark, stored_counts, OBSERVATION_SCHEMA), new_counts
        )
    ) == [
        (None, "os", "iOS", 1, True),
        (None, "pv", "", 1, True),
        (None, "search_item", "old", 1, True),
        ("-1", "pv", "", 1, True),
        ("1", "ch", "", 2, True),
        ("1", "md", "a", 2, True),
        ("1", "md", "b", 2, True),
        ("1", "os", "", 1, True),
        ("1", "os", "iOS", 7, False),
        ("1", "pv", "", 8, True),
        ("1", "search_item", "", 1, True),
        ("1", "search_item", "new", 3, True),
        ("1", "search_item", "old", 1, False),
    ]


def shuffle_bytes_per_row(df):
    shuffle_bytes = sum_plan_metric(df, "Exchange", "dataSize")
    return shuffle_bytes / sum_plan_metric(df, "Exchange", "shuffleRecordsWritten")


def test_latest_snapshots_preserve_nulls_with_low_shuffle_overhead(spark, tmp_path):
    def make_page_view(seq, uid, os):
        return seq, 0, None, json.dumps({"common": {"uid": uid, "os": os}, "ts": seq})

    first_batch = [
        make_page_view(0, None, ""),
        *(make_page_view(seq, "1", "Android 14") for seq in range(1, 10)),
    ]
    for batch in (first_batch, [make_page_view(10, "1", "iOS 17")]):
        source = write_tables(tmp_path / "source", {"page_log": batch})
        snapshots = behavior_scores_stream(spark, source, tmp_path)
    assert collect_sorted_tuples(
        snapshots.select("uid", "pv", "os", "search_item", "b1_category")
    ) == [
        ("-1", 1, "", "", None),
        ("1", 10, "Android,iOS", "", None),
    ]
    assert shuffle_bytes_per_row(snapshots) < 1.5 * shuffle_bytes_per_row(
        materialize(snapshots).repartition("uid")
    )
