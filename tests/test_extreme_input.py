"""Test that every job handles empty tables and messages with extreme numeric values."""

import json
import re
from itertools import product
from pathlib import Path

import pytest

from tagloom import catalog
from tests.awkward import START_MS, make_edge_case_tables
from tests.support import (
    cdc_message,
    check_jobs_concurrently,
    batch_job_params,
    write_tables,
)

JOB_BATCHES = batch_job_params(sorted(catalog.jobs()))
BOUNDARY_VALUES = (-(2**63), 0, START_MS, START_MS * 1000, 2**63 - 1)
MAX_DECIMAL_STRING = "9" * 14 + ".99"


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def absurd_dir(tmp_path_factory):
    cdc_messages, page_views = [], []
    for key, ts_ms, field_value in product(BOUNDARY_VALUES, repeat=3):
        order = {
            "id": key,
            "user_id": key,
            "create_time": field_value,
            "total_amount": MAX_DECIMAL_STRING,
        }
        measurement = {"uid": key, "height": MAX_DECIMAL_STRING, "unit_height": "m"}
        cdc_messages += [
            cdc_message(
                "user_info",
                {"id": key, "birthday": key or field_value, "gender": "F"},
                ts_ms,
            ),
            cdc_message("user_info_sup_msg", measurement, field_value),
            cdc_message("order_info", order, ts_ms),
            cdc_message(
                "order_detail", {"id": 1, "order_id": key, "sku_id": field_value}, ts_ms
            ),
        ]
        page_views.append(
            json.dumps(
                {"common": {"uid": key or None, "mid": "m", "os": ""}, "ts": ts_ms}
            )
        )
    prices = [
        ("rule", f"P:-{MAX_DECIMAL_STRING}"),
        *[("order", f"P,x,{MAX_DECIMAL_STRING}")] * 3,
    ]
    feeds = {
        "cdc_feed": [
            (2**63 - n, START_MS, value) for n, value in enumerate(cdc_messages, 1)
        ],
        "page_log": [
            (n - 2**63, START_MS, None, value) for n, value in enumerate(page_views)
        ],
        "price_feed": [(n, START_MS, *line) for n, line in enumerate(prices)],
    }
    return write_tables(
        tmp_path_factory.mktemp("absurd"), {**make_edge_case_tables(seed=3), **feeds}
    )


def documented_columns(name: str) -> list[tuple[str, str]]:
    markdown = (Path(__file__).parents[1] / "docs" / "results.md").read_text(
        encoding="utf-8"
    )
    section = markdown.split(f"## {name}\n")[1].split("\n## ")[0]
    return re.findall(r"`(\w+) (\S+)`", section.split("- Returns:")[1])


def assert_nothing_found(spark, folder, name):
    result_df = catalog.jobs()[name](spark, folder)
    assert result_df.dtypes == documented_columns(name)
    rows = result_df.collect()
    if name == "tag_quality_report":
        assert [row[1:] for row in rows] == [(0, 0, 0, 0, 0)] * 5
    elif name == "deleted_user_purge":
        assert [row[1:] for row in rows] == [(0, 0, 0, 0)] * 5
    else:
        assert rows == []


def run_to_the_end(spark, folder, name):
    catalog.jobs()[name](spark, folder).write.format("noop").mode("overwrite").save()


@pytest.mark.parametrize("names", JOB_BATCHES)
def test_empty_tables_return_empty_results_with_documented_schema(
    spark, empty_dir, names
):
    check_jobs_concurrently(spark, assert_nothing_found, empty_dir, names)


@pytest.mark.parametrize("names", JOB_BATCHES)
def test_extreme_timestamps_ids_and_amounts_do_not_overflow(spark, absurd_dir, names):
    check_jobs_concurrently(spark, run_to_the_end, absurd_dir, names)
