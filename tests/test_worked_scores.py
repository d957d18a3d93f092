"""Hand-computed age score and segment tests on synthetic users, covering ties and boundaries."""

import json
from datetime import date, datetime

import pytest

from tagloom.jobs import age, visitors
from tagloom.periods import DAY_MS, HOUR_MS, MINUTE_MS, epoch_day
from tests.support import (
    cdc_message,
    cdc_feed_rows,
    collect_sorted_tuples,
    write_tables,
)

FIRST_MS, END_MS = (epoch_day(date(2025, month, 15)) * DAY_MS for month in (4, 5))

# 1970-01-01 is the sentinel value for a missing birthday.
BIRTHDAYS = {1: date(2001, 1, 1), 2: date(2007, 6, 22), 3: date(1970, 1, 1)}

# (user ID, creation time, order total, SKU of the order's only line)
ORDERS = [
    (1, FIRST_MS + 6 * HOUR_MS - 1, "999.99", 1),
    (1, FIRST_MS + 22 * HOUR_MS, "1000", 2),
    (2, FIRST_MS, "1000.01", 3),
    (3, END_MS - 1, None, 404),
    (4, FIRST_MS - 1, "5", 1),
    (4, END_MS, "5", 1),
    (-1, FIRST_MS, "5", 1),
]

# (user ID, minutes since the start of the lookback window, OS, search term)
VIEWS = [
    (1, 0, "Android 14", "phone"),
    (1, 1, "Android 14", "phone"),
    (1, 2, "iOS 17", "pan"),
    (1, 2, "iOS 17", "unlisted"),
    (2, 0, "ios", None),
    (4, -1, "iOS", "phone"),
]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    feed, log = [], []
    for n, (uid, created_ms, total, sku) in enumerate(ORDERS):
        order = {
            "id": n,
            "user_id": uid,
            "create_time": created_ms,
            "total_amount": total,
        }
        detail = {"id": n, "order_id": n, "sku_id": sku}
        feed += [
            cdc_message("order_info", order, 1),
            *[cdc_message("order_detail", detail, 1)] * 2,
        ]
    for uid, birthday in BIRTHDAYS.items():
        feed.append(
            cdc_message(
                "user_info", {"id": uid, "birthday": epoch_day(birthday) * DAY_MS}, 1
            )
        )
    for n, (uid, minutes, os_name, term) in enumerate(VIEWS * 2):
        page = {"item": term, "item_type": "keyword"}
        message = {"common": {"uid": uid, "os": os_name}, "page": page}
        log.append((n, FIRST_MS + minutes * MINUTE_MS, None, json.dumps(message)))
    action_types = ["review", "share", "share", "share", "view"]
    action_time = datetime(2025, 5, 1)
    tables = {
        "cdc_feed": cdc_feed_rows(feed),
        "page_log": log,
        "user_actions": [
            (n, 1, action_type, 1, "x", action_time)
            for n, action_type in enumerate(action_types)
        ],
        "sku_info": [(n, n) for n in (1, 2, 3)],
        "spu_info": [(n, n, n) for n in (1, 2, 3)],
        "base_trademark": [(1, "苹果"), (2, "TCL"), (3, "tcl")],
        "base_category3": [(1, "phone", 1), (2, "pan", 2), (3, "tea", 3)],
        "base_category2": [(n, "middle", n) for n in (1, 2, 3)],
        "base_category1": [
            (n, name, None, None) for n, name in enumerate(["手机", "厨具", "茶"], 1)
        ],
        "category_compare_dic": [(1, "手机", "科技与数码"), (2, "手机", "性价比")],
    }
    return write_tables(tmp_path_factory.mktemp("scores"), tables)


def test_profile_accumulates_across_windows(spark, source):
    history_df = visitors.behavior_scores_backfill(spark, source).filter("uid = '1'")
    columns = ("window_end", "pv", "os", "search_item", "judge_os", "b1_category")
    assert collect_sorted_tuples(history_df.select(*columns)) == [
        (FIRST_MS + 2 * MINUTE_MS, 2, "Android", "phone", "Android", "手机"),
        (
            FIRST_MS + 4 * MINUTE_MS,
            4,
            "Android,iOS",
            "pan,phone,unlisted",
            "iOS",
            "厨具,手机",
        ),
    ]


def test_running_profile_deduplicates_events_and_search_terms(spark, source):
    profile_df = visitors.running_user_profile(spark, source).filter("uid = '1'")
    assert collect_sorted_tuples(
        profile_df.select("seq", "pv", "os", "search_terms")
    ) == [
        (0, 1, "Android", 1),
        (1, 2, "Android", 1),
        (2, 3, "Android,iOS", 2),
        (3, 4, "Android,iOS", 3),
    ]


def test_social_dimension_reallocates_weight_from_search_and_device(spark, source):
    row = age.age_band_with_social(spark, source).filter("uid = 1").first()
    assert (row.dimensions, row.total_18_24) == (
        7,
        pytest.approx(0.5275 - 0.055 + 0.0775),
    )


def test_refit_normalizes_smoothed_rates_by_highest_band_rate(spark, source):
    refit_df = age.age_coefficient_refit(spark, source).filter("feature = '凌晨'")
    rows = collect_sorted_tuples(refit_df.select("band", "users", "coefficient"))
    assert [row[1:] for row in rows] == [(2, 1.0)] + [
        (0, pytest.approx((1 / 2) / (3 / 4)))
    ] * 5
