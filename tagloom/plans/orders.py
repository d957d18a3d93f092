"""Parse orders and order details from the CDC feed and join them into order lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tagloom.functions.columns import first_matching_label
from tagloom.functions.text import to_long
from tagloom.functions.times import UTC, time_slot
from tagloom.operators.joins import (
    FAN_OUT,
    as_of_join,
    interval_join,
    with_nearest_match_gap,
)
from tagloom.operators.messages import long, money_field, filter_valid_records, text
from tagloom.operators.monotonic import DedupRule, dedupe_monotonic
from tagloom.periods import HOUR_MS, MINUTE_MS, SECOND_MS
from tagloom.plans.changes import (
    DETAIL_TABLE,
    ORDER_TABLE,
    validate_changes,
    parse_table_changes,
)
from tagloom.session import materialize, materialize_all

JOIN_WINDOW_MS = 2 * MINUTE_MS
MAX_OUT_OF_ORDER_MS = 3 * SECOND_MS

# A detail is re-emitted only with a corrected, later creation time, or after the one-hour TTL.
LINE_DEDUP_RULE = DedupRule(
    key="detail_id",
    time="ts_ms",
    ties=("order_seq", "detail_seq"),
    version="create_time",
    ttl_ms=HOUR_MS,
)

_ORDER_AMOUNT_COLUMNS = ("original_total_amount", "total_amount")
_DETAIL_AMOUNT_COLUMNS = (
    "order_price",
    "split_coupon_amount",
    "split_activity_amount",
    "split_total_amount",
)
_ZERO_FILL_COLUMNS = ("split_activity_amount", "split_total_amount")
_ORDER_ID_ERROR_RULES = {"no_key": "coalesce(order_id, '') = ''"}


def parse_orders(feed: DataFrame, time_zone: str = UTC) -> DataFrame:
    """Parse order records, adding their creation time slot and any validation ``fault``."""
    parsed = parse_table_changes(
        feed,
        ORDER_TABLE,
        order_id=text("after.id"),
        uid=text("after.user_id"),
        consignee=text("after.consignee"),
        create_time=long("after.create_time"),
        province_id=long("after.province_id"),
        **{name: money_field(f"after.{name}") for name in _ORDER_AMOUNT_COLUMNS},
    )
    return (
        validate_changes(parsed, _ORDER_ID_ERROR_RULES)
        .fillna(0, ["create_time", "province_id"])
        .withColumn("pay_time_slot", time_slot("create_time", time_zone))
        .selectExpr(
            "seq",
            "ts_ms",
            "order_id",
            "uid",
            "consignee",
            "create_time",
            *_ORDER_AMOUNT_COLUMNS,
            "province_id",
            "pay_time_slot",
            "fault",
            "value",
        )
    )


def order_records(feed: DataFrame, time_zone: str = UTC) -> DataFrame:
    """Return one typed row per valid order insert or update."""
    return filter_valid_records(parse_orders(feed, time_zone))


def parse_order_details(feed: DataFrame) -> DataFrame:
    """Parse order detail records, adding any validation ``fault``."""
    parsed = parse_table_changes(
        feed,
        DETAIL_TABLE,
        detail_id=text("after.id"),
        order_id=text("after.order_id"),
        sku_id=long("after.sku_id"),
        sku_name=text("after.sku_name"),
        sku_num=long("after.sku_num"),
        create_time=long("after.create_time"),
        **{name: money_field(f"after.{name}") for name in _DETAIL_AMOUNT_COLUMNS},
    )
    return (
        validate_changes(parsed, _ORDER_ID_ERROR_RULES)
        .fillna(0, ["sku_id", "sku_num", "create_time"])
        .selectExpr(
            "seq",
            "ts_ms",
            "detail_id",
            "order_id",
            "sku_id",
            "sku_name",
            "sku_num",
            "create_time",
            *_DETAIL_AMOUNT_COLUMNS,
            "fault",
            "value",
        )
    )


def detail_records(feed: DataFrame) -> DataFrame:
    """Return one typed row per valid order detail insert or update."""
    return filter_valid_records(parse_order_details(feed))


def join_order_details(
    orders: DataFrame, details: DataFrame, fan_out: int = FAN_OUT
) -> DataFrame:
    """Join order and detail records captured at most two minutes apart, one wide row per pair.

    Accepts two materialized batches or two streams. ``ts_ms`` and ``create_time`` are the order's.
    """
    return _select_pair_columns(
        _join_within_window(
            _prepare_orders_for_join(orders),
            _prepare_details_for_join(details),
            fan_out,
        )
    )


def build_line_candidates(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Join two materialized batches into candidate lines with only the deduplication columns.

    Later copies of a record can only produce duplicate lines, so they are dropped before the join
    to avoid row explosion.
    """
    order_groups = _prepare_orders_for_join(orders).groupBy(
        "order_id", "ts_ms", "create_time"
    )
    details_with_id = _prepare_details_for_join(details).filter("detail_id IS NOT NULL")
    detail_groups = details_with_id.groupBy("order_id", "detail_id", "detail_ms")
    join_inputs = materialize_all(
        order_groups.agg(F.min("order_seq").alias("order_seq")),
        detail_groups.agg(F.min("detail_seq").alias("detail_seq")),
    )
    return _join_within_window(*join_inputs).select(*LINE_DEDUP_RULE.columns)


def order_lines(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Build deduplicated order lines from two materialized batches.

    The remaining order and detail columns are joined back only after deduplication.
    """
    deduped = dedupe_monotonic(
        materialize(build_line_candidates(orders, details)), LINE_DEDUP_RULE
    )
    return _select_pair_columns(
        deduped.select("order_seq", "detail_seq")
        .join(_prepare_orders_for_join(orders), "order_seq")
        .join(_prepare_details_for_join(details).drop("order_id"), "detail_seq")
    )


def prune_line_inputs(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Prune order or detail records to what :func:`order_lines` needs to output ``columns``."""
    required_columns = {"seq", "order_id", *LINE_DEDUP_RULE.columns, *columns}
    return records.select(
        *(name for name in records.columns if name in required_columns)
    )


def _prepare_orders_for_join(orders: DataFrame) -> DataFrame:
    return orders.withColumnRenamed("seq", "order_seq")


def _prepare_details_for_join(details: DataFrame) -> DataFrame:
    fill_columns = [name for name in _ZERO_FILL_COLUMNS if name in details.columns]
    renamed = details.drop("create_time").withColumnsRenamed(
        {"seq": "detail_seq", "ts_ms": "detail_ms"}
    )
    return renamed.fillna(0, fill_columns)


def _join_within_window(
    orders: DataFrame, details: DataFrame, fan_out: int = FAN_OUT
) -> DataFrame:
    time_columns = ("ts_ms", "detail_ms")
    return interval_join(
        orders,
        details,
        "order_id",
        time_columns,
        JOIN_WINDOW_MS,
        MAX_OUT_OF_ORDER_MS,
        fan_out,
    )


def _select_pair_columns(pairs: DataFrame) -> DataFrame:
    keys = "order_seq, detail_seq"
    return pairs.selectExpr("order_seq", "detail_seq", f"* EXCEPT ({keys}, detail_ms)")


def with_buyer_attributes(lines: DataFrame, user_versions: DataFrame) -> DataFrame:
    """Look up the buyer's birthday and gender, if any, as of each order line's timestamp."""
    joined = as_of_join(
        lines.withColumn("buyer", to_long("uid")),
        user_versions.withColumnsRenamed({"uid": "buyer", "valid_from": "ts_ms"}),
        key="buyer",
        time="ts_ms",
        ties=["seq", "order_seq", "detail_seq"],
        name="version",
    )
    effective_version = expr("IF(version.valid_to <= ts_ms, NULL, version)")
    return joined.withColumn("version", effective_version).selectExpr(
        "order_seq",
        "detail_seq",
        "uid",
        "ts_ms",
        "version.seq AS version_seq",
        "version.birthday",
        "version.gender",
    )


def find_orders_with_missing_lines(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Find orders that lose lines to the join window or missing records, with the amount lost."""
    records = orders.selectExpr(
        "order_id", "ts_ms", "seq", "true AS is_order"
    ).unionByName(
        details.selectExpr(
            "order_id",
            "ts_ms",
            "seq",
            "false AS is_order",
            "detail_id",
            "split_total_amount",
        ),
        allowMissingColumns=True,
    )
    per_detail = (
        with_nearest_match_gap(
            records, "order_id", "ts_ms", "seq", is_partner="is_order", name="gap"
        )
        .groupBy("order_id", "detail_id")
        .agg(
            expr("bool_or(is_order) AS has_order"),
            expr(
                f"detail_id IS NOT NULL AND count_if(gap <= {JOIN_WINDOW_MS}) = 0 AS lost"
            ),
            expr("max_by(split_total_amount, struct(ts_ms, seq)) AS amount"),
        )
    )
    reason = first_matching_label(
        {
            "no_order": "NOT has_order",
            "no_details": "details = 0",
            "too_far": "lost_details > 0",
        }
    )
    return (
        per_detail.groupBy("order_id")
        .agg(
            expr("bool_or(has_order) AS has_order"),
            expr("count(detail_id) AS details"),
            expr("count_if(lost) AS lost_details"),
            expr(
                "CAST(coalesce(sum(IF(lost, amount, 0)), 0) AS DECIMAL(26, 2)) AS lost_amount"
            ),
        )
        .select(
            "order_id", reason.alias("reason"), "details", "lost_details", "lost_amount"
        )
        .filter("reason IS NOT NULL")
    )
