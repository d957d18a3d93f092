"""Tests for batch job outputs, including the effect of reruns and job settings."""

import csv
import re
from datetime import date, timedelta

import pytest
from tagloom.jobs import actions, age, body, feeds, gender, orders, user_tags
from tagloom.periods import DAY_MS
from tagloom.plans.age_model import DESIGN_WEIGHTS, PRODUCTION_WEIGHTS
from tagloom.plans.heights import SizeChart
from tests.support import (
    assert_same_rows,
    cdc_message,
    cdc_feed_rows,
    collect_dicts,
    run_log,
    run_reference_sql,
    collect_sorted_tuples,
    write_tables,
)

FORTNIGHT = timedelta(days=14)


def read_parquet(spark, path):
    return spark.read.parquet(str(path))


def test_accepted_and_rejected_actions_are_written_to_separate_partitions(
    spark, awkward_dir, tmp_path
):
    actions.action_cleaning(spark, awkward_dir, tmp_path)
    statuses = {
        outcome: {
            row.status
            for row in read_parquet(spark, tmp_path / "actions" / outcome).collect()
        }
        for outcome in ("outcome=accepted", "outcome=rejected")
    }
    assert list(statuses.values()) == [
        {"ok"},
        {"incomplete", "unknown_action", "burst"},
    ]


def test_backfill_writes_rejected_messages_with_reason(spark, tmp_path):
    missing_key_message = cdc_message("order_info", {"id": ""}, 0)
    feed = [
        cdc_message(
            "order_info", {"id": 1, "create_time": 0, "total_amount": "5999.00"}, 0
        ),
        cdc_message("order_detail", {"id": 2, "order_id": 1}, 120_000),
        missing_key_message,
    ]
    source = write_tables(tmp_path / "source", {"cdc_feed": cdc_feed_rows(feed)})
    weights = {**PRODUCTION_WEIGHTS, "price": 0.5}
    (line,) = orders.order_scores_backfill(
        spark, source, tmp_path, time_zone="Asia/Shanghai", weights=weights
    ).collect()
    assert (line.pay_time_slot, line.amount_50, line.tname_50) == ("早晨", 0.3, None)
    rejected = read_parquet(spark, tmp_path / "order_records" / "outcome=rejected")
    assert collect_sorted_tuples(rejected.select("seq", "fault", "value")) == [
        (3, "no_key", missing_key_message)
    ]


def test_rerun_overwrites_only_its_date_partition(spark, awkward_dir, tmp_path):
    run_dates = [date(2025, 5, 14), date(2025, 5, 15)]
    for run_date in run_dates:
        gender.gender_tag_daily(spark, awkward_dir, tmp_path, run_date=run_date)
    gender.gender_tag_daily(
        spark, write_tables(tmp_path / "empty", {}), tmp_path, run_date=run_dates[1]
    )
    stored_dates = (
        read_parquet(spark, tmp_path / "gender_tags").select("run_date").distinct()
    )
    assert collect_sorted_tuples(stored_dates) == [(run_dates[0],)]


def test_archiving_one_day_preserves_other_partitions(spark, tmp_path):
    source = write_tables(
        tmp_path / "source", {"cdc_feed": [(1, 0, "a"), (2, DAY_MS, None)]}
    )
    feeds.raw_topic_archive(spark, source, tmp_path)
    write_tables(source, {"cdc_feed": [(3, 1, "b"), (4, DAY_MS, "中")]})
    archive = feeds.raw_topic_archive(spark, source, tmp_path, day=date(1970, 1, 2))
    assert collect_sorted_tuples(archive) == [
        ("cdc_feed", date(1970, 1, 1), 1, 0, 1, 1, 1),
        ("cdc_feed", date(1970, 1, 2), 2, 1, 3, 2, 4),
    ]


def test_export_writes_earliest_rows_as_standard_csv(spark, awkward_dir, tmp_path):
    feeds.raw_csv_export(spark, awkward_dir, tmp_path, max_rows=50)
    (path,) = (tmp_path / "exports" / "page_log").glob("*.csv")
    with path.open(encoding="utf-8", newline="") as file:
        exported = [(int(row["seq"]), row["value"]) for row in csv.DictReader(file)]
    expected = run_reference_sql(awkward_dir, "raw_csv_export")[:50]
    assert exported == [(row["seq"], row["value"] or "") for row in expected]
    assert run_log(tmp_path)[0]["rows"] == 50


def test_weight_loads_are_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    body.weight_tag_daily(spark, awkward_dir, tmp_path, from_seq=400)
    body.weight_tag_daily(spark, awkward_dir, tmp_path)
    tags = body.weight_tag_daily(
        spark, awkward_dir, tmp_path, run_date=date(2025, 4, 20)
    )
    assert_same_rows(
        collect_dicts(tags), run_reference_sql(awkward_dir, "weight_tag_daily")
    )


def test_tag_table_upsert_is_independent_of_batch_boundaries(
    spark, awkward_dir, tmp_path
):
    user_tags.tag_table_upsert(
        spark, awkward_dir, tmp_path, first_load_before=date(2025, 5, 1)
    )
    table = user_tags.tag_table_upsert(spark, awkward_dir, tmp_path)
    assert_same_rows(
        collect_dicts(table), run_reference_sql(awkward_dir, "tag_table_upsert")
    )


def test_publish_skips_duplicate_and_oversized_messages(spark, awkward_dir, tmp_path):
    sizes = sorted(
        len(r["value"].encode())
        for r in run_reference_sql(awkward_dir, "tag_table_publish")
    )
    limit = sizes[len(sizes) // 2]
    for _ in range(2):
        topic = user_tags.tag_table_publish(
            spark, awkward_dir, tmp_path, max_message_bytes=limit
        )
    assert topic.count() == sum(size <= limit for size in sizes) < len(sizes)
    assert (
        read_parquet(spark, tmp_path / "oversized_tag_messages").count()
        == len(sizes) - topic.count()
    )


def test_height_jobs_accept_custom_charts(spark, awkward_dir):
    size_estimates = body.height_from_sizes(
        spark, awkward_dir, chart=SizeChart({"M": 1}, [(36.5, 37.5, 2)])
    )
    heights = collect_sorted_tuples(
        size_estimates.select("kind", "height_cm").distinct()
    )
    assert heights == [("clothing_size", 1), ("shoe_size", 2)]
    child_estimates = body.child_height_estimate(
        spark, awkward_dir, heights_by_age=[50]
    )
    assert collect_sorted_tuples(
        child_estimates.select("child_age", "height_cm").distinct()
    ) == [(0, 50)]


def test_social_dimension_is_included_when_weighted(spark, awkward_dir):
    inferred = age.age_band_inference(spark, awkward_dir, weights=DESIGN_WEIGHTS)
    assert max(row.dimensions for row in inferred.collect()) == 7
    with pytest.raises(ValueError, match="colour"):
        age.age_band_inference(spark, awkward_dir, weights={"colour": 1.0})
