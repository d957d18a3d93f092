"""Jobs on a handful of made-up rows, with results worked out by hand."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from tagloom.jobs import actions, discounts, feeds, gender, orders, user_tags, users
from tagloom.jobs.body import size_chart_refit
from tagloom.jobs.visitors import anonymous_attribution, identity_clusters
from tagloom.periods import DAY_MS, MINUTE_MS, epoch_day
from tagloom.plans import user_tags as tag_plans
from tests.support import (
    cdc_message,
    cdc_feed_rows,
    collect_sorted_tuples,
    write_tables,
)

MAY_1 = date(2025, 5, 1)
MAY_15 = date(2025, 5, 15)
AFFINITIES = [(1, "f", "female", Decimal(1)), (2, "m", "male", Decimal(1))]


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given tables, and return the named columns of its rows, or all."""

    def rows(job, *columns, **tables):
        result = job(spark, write_tables(tmp_path / job.__name__, tables))
        return collect_sorted_tuples(result.select(*columns or "*"))

    return rows


def user(uid, ts_ms, **fields):
    return cdc_message("user_info", {"id": uid, **fields}, ts_ms)


def user_delete_message(uid, ts_ms):
    return cdc_message("user_info", None, ts_ms, op="d", before={"id": uid})


def user_supplement_message(uid, ts_ms, **fields):
    return cdc_message("user_info_sup_msg", {"uid": uid, **fields}, ts_ms)


def page_view_rows(*sightings):
    messages = (
        {"common": {"uid": uid, "mid": mid}, "ts": ts} for uid, mid, ts in sightings
    )
    return [
        (seq, 0, None, json.dumps(message)) for seq, message in enumerate(messages, 1)
    ]


def test_deleted_users_get_no_latest_tags_unless_they_return(run):
    feed = [
        user(1, 1),
        user_delete_message(1, 2),
        user(2, 1),
        user_delete_message(2, 2),
        user(2, 2),
    ]
    feed.append(user_supplement_message(2, DAY_MS))
    columns = ("user_id", "user_seq", "sup_seq")
    assert run(user_tags.user_tags_latest, *columns, cdc_feed=cdc_feed_rows(feed)) == [
        (2, 5, 6)
    ]


def test_versions_end_at_a_real_change_or_a_delete(run):
    feed = [user(1, 10, gender="F"), user(1, 20, gender="F", name="x")]
    feed += [user_delete_message(1, 40), user(1, 30)]
    columns = ("gender", "valid_from", "valid_to")
    found = run(users.user_version_history, *columns, cdc_feed=cdc_feed_rows(feed))
    assert found == [(None, 30, 40), ("F", 10, 30)]


def test_records_exactly_thirty_minutes_apart_still_pair(run):
    limit = 30 * MINUTE_MS
    feed = [
        user(1, 0),
        user_supplement_message(1, limit),
        user(2, 0),
        user_supplement_message(2, limit + 1),
    ]
    feed.append(user_supplement_message(3, 0))
    columns = ("uid", "reason", "nearest_gap_ms")
    found = run(user_tags.user_join_loss_audit, *columns, cdc_feed=cdc_feed_rows(feed))
    assert found == [(2, "too_far", limit + 1), (3, "no_user", None)]


def test_a_detail_just_over_two_minutes_away_is_lost(run):
    def detail(number, ts_ms):
        fields = {"id": number, "order_id": 1, "split_total_amount": "9.995"}
        return cdc_message("order_detail", fields, ts_ms)

    feed = [
        cdc_message("order_info", {"id": 1}, 0),
        detail(1, 120_000),
        detail(2, 120_001),
    ]
    found = run(orders.order_join_loss_audit, cdc_feed=cdc_feed_rows(feed))
    assert found == [("1", "too_far", 2, 1, Decimal("10.00"))]


def test_a_stored_tag_table_is_not_loaded_from_the_start_again(
    spark, tmp_path, monkeypatch
):
    feed = [
        user(1, 1),
        user_supplement_message(1, 1),
        user(2, 1),
        user_supplement_message(2, 1),
    ]
    source = write_tables(tmp_path / "source", {"cdc_feed": cdc_feed_rows(feed)})
    user_tags.tag_table_upsert(spark, source, tmp_path)
    write_tables(
        source,
        {"cdc_feed": cdc_feed_rows([user_supplement_message(2, 2)], first_seq=5)},
    )
    newest_tags, sizes = tag_plans.newest_tags, []

    def counting(main, *others):
        sizes.append(main.count())
        return newest_tags(main, *others)

    monkeypatch.setattr(tag_plans, "newest_tags", counting)
    table = user_tags.tag_table_upsert(spark, source, tmp_path, from_seq=5)
    assert collect_sorted_tuples(table.select("user_id", "sup_seq")) == [(1, 2), (2, 5)]
    assert sizes[-1] == 1


def test_a_gender_period_ends_when_its_actions_leave_the_thirty_days(run):
    tables = {
        "base_category1": AFFINITIES,
        "user_actions": [
            (1, 7, "purchase", 1, "f", datetime(2025, 4, 1, 23, 59)),
            (2, 7, "purchase", 1, "m", datetime(2025, 4, 10)),
        ],
    }
    assert run(gender.gender_tag_history, **tables) == [
        (7, date(2025, 4, 2), date(2025, 4, 10), "female", 9),
        (7, date(2025, 5, 2), date(2025, 5, 10), "male", 9),
    ]


def test_gender_tags_come_and_go_at_the_edges_of_the_lookback(run):
    oldest = datetime(2025, 4, 14)
    newest = datetime(2025, 5, 14)
    seen = [(1, "f", oldest), (2, "m", newest), (3, "f", oldest), (3, "m", newest)]
    tables = {
        "base_category1": AFFINITIES,
        "user_actions": [
            (n, uid, "view", 1, *rest) for n, (uid, *rest) in enumerate(seen)
        ],
        "cdc_feed": cdc_feed_rows(
            user(uid, 1, gender=own) for uid, own in enumerate("FFm", 1)
        ),
    }
    assert run(gender.gender_tag_changes, **tables) == [
        (1, "removed", "female", None),
        (2, "added", None, "male"),
        (3, "changed", "female", "male"),
    ]
    assert run(gender.gender_model_confusion, **tables) == [
        ("female", "male", 1, 0.5, 0.5),
        ("female", "unknown", 1, 0.5, 1.0),
        ("unknown", "male", 1, 1.0, 0.5),
    ]


def test_birthday_edits_are_told_apart_by_what_they_change(run):
    days = [date(1990, 1, 19), date(1990, 1, 19), date(1990, 1, 20), date(1991, 1, 20)]
    birthdays = [None, *(epoch_day(day) * DAY_MS for day in days), None]
    feed = cdc_feed_rows(user(1, 5, birthday=birthday) for birthday in birthdays)
    assert run(users.birthday_edit_monitor, cdc_feed=feed) == [
        (date(1970, 1, 1), 4, 1, 1, 1, 1, 1)
    ]


def test_a_user_counts_once_per_size_however_they_spell_it(run):
    stated = [(1, "height", "160"), (2, "height", "171")]
    stated += [
        (1, "clothing_size", " m"),
        (1, "clothing_size", "M"),
        (2, "clothing_size", "M "),
    ]
    rows = [
        (n, *record, None, "device", datetime(2025, 5, 1))
        for n, record in enumerate(stated)
    ]
    found = run(size_chart_refit, body_measurements=rows)
    assert found == [("clothing_size", "M", 2, 165.5, 160, 171)]


def test_schema_changes_are_numbered_by_time_and_copies_count_once(run):
    feed = [
        cdc_message("t", None, ts_ms, ddl=ddl)
        for ts_ms, ddl in [(9, "b"), (5, "a"), (9, "b")]
    ]
    columns = ("seq", "ddl", "copies", "version")
    found = run(feeds.schema_change_log, *columns, cdc_feed=cdc_feed_rows(feed))
    assert found == [(1, "b", 2, 2), (2, "a", 1, 1)]


def test_typed_records_keep_text_as_written_and_default_only_counts(run):
    feed = cdc_feed_rows(
        [
            user_supplement_message("7", 5, height=1.81, weight=" 60").replace(
                "1.81", "1.80"
            ),
            cdc_message("parcel_info", {"uid": 7, "weight": 2}, 5),
            cdc_message(
                "order_detail",
                {"order_id": 3, "order_price": "free", "sku_num": "2"},
                5,
            ),
            cdc_message("order_detail", {"order_id": ""}, 5),
        ]
    )
    supplements = run(users.user_sup_records, cdc_feed=feed)
    assert supplements == [(1, 7, None, "1.80", None, " 60", None, 5)]
    details = run(orders.order_detail_records, cdc_feed=feed)
    assert details == [(3, 5, None, "3", 0, None, 2, 0, None, None, None, None)]


def test_devices_chain_accounts_unless_more_than_five_share_them(run):
    chain = [(1, "a", 0), (2, "a", 0), (2, "b", 0), (3, "b", 0)]
    no_links = [(-1, "b", 0), (4, "", 0), (5, "", 0)]
    public = [(uid, "kiosk", 0) for uid in range(1, 7)]
    assert run(
        identity_clusters, page_log=page_view_rows(*chain, *no_links, *public)
    ) == [
        *((uid, 1, 3, 2) for uid in (1, 2, 3)),
        *((uid, uid, 1, 0) for uid in (4, 5, 6)),
    ]


def test_an_anonymous_view_goes_to_the_earlier_of_two_equally_near_users(run):
    limit = 30 * MINUTE_MS
    log = page_view_rows(
        (1, "a", 2 * limit), (2, "a", 0), (None, "a", limit), (-1, "a", 3 * limit + 1)
    )
    found = run(anonymous_attribution, "seq", "uid", "gap_ms", page_log=log)
    assert found == [(3, "2", -limit), (4, None, None)]


def test_lateness_counts_from_exactly_three_and_twenty_seconds(run):
    feed = [
        user(1, ts_ms) for ts_ms in (30_000, 27_001, 27_000, 10_001, 10_000, None)
    ] + ["{"]
    found = run(feeds.late_message_audit, cdc_feed=cdc_feed_rows(feed))
    assert found == [("cdc_feed", date(1970, 1, 1), 6, 4, 2, 30_000, 1)]


def test_each_unusable_message_is_set_aside_with_its_reason(run):
    feed = [None, " ", "[]", "{}", user(1, 1)]
    found = run(feeds.message_quarantine, "seq", "reason", cdc_feed=cdc_feed_rows(feed))
    assert found == [
        (1, "null_payload"),
        (2, "empty"),
        (3, "unreadable"),
        (4, "no_source"),
    ]


def test_fields_are_counted_by_presence_and_json_type(run):
    feed = [user(1, 5, Name=None), user(2, 9, Name="x"), user("3", 7)]
    assert run(feeds.payload_field_drift, cdc_feed=cdc_feed_rows(feed)) == [
        ("user_info", "Name", 2, 1, 1, 1, 5, 9),
        ("user_info", "id", 3, 0, 0, 1, 5, 9),
    ]


def test_a_tag_mix_must_move_by_more_than_a_fifth_to_alert(run):
    feed = [
        message
        for day, genders in [(0, "FFFFF"), (1, "FFFFM"), (8, "FFMMM"), (16, "M")]
        for uid, own in enumerate(genders)
        for message in (
            user(uid, day * DAY_MS, gender=own),
            user_supplement_message(uid, day * DAY_MS),
        )
    ]
    found = run(user_tags.tag_drift_alerts, cdc_feed=cdc_feed_rows(feed))
    assert [row[2:] for row in found if row[0] == "gender"] == [
        (5, 0, None, False),
        (5, 5, pytest.approx(0.2), False),
        (5, 5, pytest.approx(0.4), True),
        (1, 0, None, False),
    ]


def test_a_volume_must_move_by_more_than_three_deviations_to_alert(run):
    counts = {
        "view": [2] * 7 + [2],
        "cart": [2] * 7 + [0],
        "share": [1, 2, 3, 4, 5, 6, 7, 10],
    }
    done = [
        (kind, day)
        for kind in counts
        for day in range(8)
        for _ in range(counts[kind][day])
    ]
    rows = [
        (n, 1, kind, 1, "x", datetime(2025, 5, day + 1))
        for n, (kind, day) in enumerate(done)
    ]
    found = run(actions.behavior_drift_alerts, user_actions=rows)
    assert [(row[0], *row[2:]) for row in found if row[3] is not None] == [
        ("cart", 0, 2.0, 0.0, None, True),
        ("share", 10, 4.0, pytest.approx(2), pytest.approx(3), False),
        ("view", 2, 2.0, 0.0, None, False),
    ]


def test_orders_are_repriced_under_the_last_rule(run):
    lines = [
        ("order", "P,a,10"),
        ("rule", "P:0.5"),
        ("order", "P,a,10"),
        ("rule", "P:0.25"),
    ]
    feed = [(seq, 0, *line) for seq, line in enumerate(lines)]
    assert run(discounts.discount_reprice_latest, price_feed=feed) == [
        ("P", 0.25, 2, 2, 15, 5, 2)
    ]


def test_a_purge_removes_only_those_who_stay_deleted(spark, tmp_path):
    feed = [
        *(user(1, 1), user_delete_message(1, 2), user_delete_message(2, 2), user(2, 3)),
        cdc_message("order_info", {"id": 2, "user_id": "1"}, 1),
        cdc_message("cart_info", None, 1, before={"uid": 1, "user_id": 2}),
        cdc_message("order_detail", {"id": 1}, 1),
        user(1, 1)[:-1],
    ]
    tables = {
        "cdc_feed": cdc_feed_rows(feed),
        "page_log": page_view_rows(("1", "a", 0), (None, "a", 0)),
        "service_chats": [
            (n, n, "agent", "x", datetime(2025, 5, 1)) for n in (1, 1, 2)
        ],
    }
    source = write_tables(tmp_path / "source", tables)
    assert collect_sorted_tuples(feeds.deleted_user_purge(spark, source, tmp_path)) == [
        ("body_measurements", 0, 0, 0, 0),
        ("cdc_feed", 4, 1, 4, 1),
        ("page_log", 1, 0, 1, 1),
        ("service_chats", 1, 0, 2, 1),
        ("user_actions", 0, 0, 0, 0),
    ]
    purged = tmp_path / "purged"
    chats = [
        spark.read.parquet(f"{folder}/service_chats.parquet")
        for folder in (purged, source)
    ]
    assert (
        chats[0].schema == chats[1].schema
        and collect_sorted_tuples(chats[0]) == collect_sorted_tuples(chats[1])[2:]
    )
    assert {
        row.removed for row in feeds.deleted_user_purge(spark, purged).collect()
    } == {0}
