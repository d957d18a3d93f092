"""Tests for query plan properties that affect job scalability."""

from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import spark_partition_id

from tagloom import catalog
from tagloom.jobs import feeds, lookups, orders, visitors
from tagloom.operators import broadcasts
from tagloom.periods import Lookback
from tagloom.plans import estimates
from tagloom.plans import orders as order_plans
from tagloom.shop import Shop
from tagloom.sources.inputs import Inputs
from tests.support import (
    assert_same_rows,
    collect_dicts,
    run_reference_sql,
    collect_sorted_tuples,
)

FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "age_model_confusion",
        "anonymous_attribution",
        "approx_audience_overlap",
        "lookup_miss_report",
        "order_detail_pairs",
        "order_lines_user_as_of",
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, awkward_dir, plan_of, name):
    plan = plan_of(catalog.jobs()[name](spark, awkward_dir))
    assert not [operator for operator in FORBIDDEN_PLAN_NODES if operator in plan]


def test_filters_do_not_duplicate_json_parsing(spark, awkward_dir, plan_of):
    records = orders.order_records(spark, awkward_dir).where(
        "uid = '1' AND total_amount > 5"
    )
    assert plan_of(records).count("from_json(") == 1


def test_device_events_shuffles_once_and_prunes_columns(spark, awkward_dir, plan_of):
    plan = plan_of(visitors.device_events(spark, awkward_dir))
    assert plan.count("hashpartitioning(") == 1
    assert "ReadSchema: struct<seq:bigint,ingest_ms:bigint,value:string>" in plan


def test_lookback_filter_is_pushed_down_to_actions_scan(spark, awkward_dir, plan_of):
    plan = plan_of(Shop(spark, awkward_dir).clean_actions(Lookback()))
    assert "GreaterThanOrEqual(ts," in plan and "LessThan(ts," in plan


def test_archive_read_prunes_date_partitions(spark, awkward_dir, tmp_path, plan_of):
    feeds.raw_topic_archive(spark, awkward_dir, tmp_path)
    since = {"page_log": date(2025, 5, 14)}
    archive_inputs = Inputs(
        "no-such-folder", archive=str(tmp_path / "archive"), since=since
    )
    events = visitors.device_events(spark, archive_inputs)
    assert "PartitionFilters: [isnotnull(arrival_day" in plan_of(events)
    expected = collect_dicts(
        visitors.device_events(spark, Inputs(str(awkward_dir), since=since))
    )
    assert 0 < len(expected) < len(run_reference_sql(awkward_dir, "device_events"))
    assert_same_rows(collect_dicts(events), expected)


def test_lookups_return_same_rows_with_broadcast_disabled(
    spark, awkward_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(broadcasts, "TINY_FILE_BYTES", 0)
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    report = lookups.lookup_miss_report(session, awkward_dir)
    assert "Broadcast" not in plan_of(report)
    assert_same_rows(
        collect_dicts(report), run_reference_sql(awkward_dir, "lookup_miss_report")
    )


def measure_task_skew(df) -> tuple[int, float]:
    partition_sizes = [
        row[1] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return sum(partition_sizes), max(partition_sizes) / sum(partition_sizes)


def test_hot_order_pairs_are_narrow_and_distributed_across_partitions(spark):
    records = spark.range(1000).selectExpr(
        "id AS seq", "'hot' AS order_id", "id * 100 AS ts_ms"
    )
    updates = records.selectExpr(
        "*", "seq * 7919 % 1009 AS create_time", "seq AS consignee"
    )
    details = records.selectExpr("*", "string(seq) AS detail_id", "seq AS sku_id")
    candidates = order_plans.build_line_candidates(updates, details)
    pair_count, max_partition_share = measure_task_skew(candidates)
    assert (
        pair_count == 1_000_000
        and max_partition_share < 0.6
        and len(candidates.columns) == 5
    )

    create_times = [seq * 7919 % 1009 for seq in range(1000)]
    new_max_seqs = [
        seq
        for seq in range(1000)
        if create_times[seq] > max(create_times[:seq], default=-1)
    ]
    lines = order_plans.order_lines(updates, details.where("seq < 100"))
    assert collect_sorted_tuples(lines.select("consignee", "sku_id")) == list(
        product(new_max_seqs, range(100))
    )


def test_category_pairs_are_distributed_across_partitions_without_broadcast(
    spark, plan_of
):
    purchases = spark.range(900).selectExpr(
        "id AS uid", "string(id) AS category", "'purchase' action"
    )
    overlap = estimates.estimate_audience_overlap(purchases)
    pair_count, max_partition_share = measure_task_skew(overlap)
    assert pair_count == 900 * 899 // 2 and max_partition_share < 0.4
    assert "Broadcast" not in plan_of(overlap)
