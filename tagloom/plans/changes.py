"""Parsing, routing and schema tracking for the change data capture (CDC) feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull

from tagloom.functions.columns import with_pushdown_barrier, first_matching_label
from tagloom.functions.text import all_non_empty
from tagloom.operators.messages import (
    Field,
    map_field,
    is_object_field,
    long,
    may_contain_sql,
    parse_messages,
    require_readable,
    text,
    variant,
    variant_text_sql,
)
from tagloom.operators.statistics import with_row_number
from tagloom.session import materialize

SHOP_DATABASE = "shop"
USER_TABLE = "user_info"
SUPPLEMENT_TABLE = "user_info_sup_msg"
ORDER_TABLE = "order_info"
DETAIL_TABLE = "order_detail"

REJECTED_ROUTE = "rejected"
ROUTES = (USER_TABLE, SUPPLEMENT_TABLE, REJECTED_ROUTE)

ENVELOPE_ERROR_RULES = {"unreadable": "NOT readable", "no_source": "NOT has_source"}

_SOURCE_TABLE_PATTERN = r'"source": ?\{[^{}]*?"table": ?"[^"\\]*+"'


def parse_changes(feed: DataFrame, strict: bool = False, **fields: Field) -> DataFrame:
    """Parse CDC messages, adding ``readable``, ``table_name``, ``ts_ms`` and the given fields.

    The event time ``ts_ms`` falls back to the ingestion time if it is missing or invalid. With
    ``strict``, an unparseable message fails the job.
    """
    parsed = parse_messages(
        feed, table_name=text("source.table"), ts_ms=long("ts_ms"), **fields
    )
    if strict:
        parsed = require_readable(parsed)
    return parsed.withColumn("ts_ms", expr("coalesce(ts_ms, ingest_ms)"))


def parse_table_changes(feed: DataFrame, table: str, **fields: Field) -> DataFrame:
    """Parse one table's messages, plus malformed messages whose source table is unknown.

    Adds ``has_source`` and ``is_delete``. Messages that clearly belong to another table are
    filtered out before parsing.
    """
    has_table_name = f"value RLIKE r'{_SOURCE_TABLE_PATTERN}'"
    candidates = feed.filter(
        f"value IS NULL OR {may_contain_sql(table)} OR NOT {has_table_name}"
    )
    parsed = parse_changes(
        candidates,
        has_source=is_object_field("source"),
        op=text("op"),
        has_after=is_object_field("after"),
        **fields,
    )
    return parsed.filter(f"NOT has_source OR table_name = '{table}'").withColumn(
        "is_delete", expr("has_source AND op <=> 'd' AND NOT has_after")
    )


def validate_changes(changes: DataFrame, error_rules: dict[str, str]) -> DataFrame:
    """Drop deletes and add ``fault``: the first matching error rule, or null for a valid change.

    ``error_rules`` maps error names to table-specific SQL conditions, in evaluation order.
    """
    return changes.filter("NOT is_delete").withColumn(
        "fault", first_matching_label(ENVELOPE_ERROR_RULES | error_rules)
    )


def filter_relay_messages(
    feed: DataFrame,
    database: str = SHOP_DATABASE,
    table_pattern: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return a database's parseable messages with their original payload and ``table_name``.

    ``table_pattern`` is a regular expression that must match the full table name. Messages without
    a table name are database-level events and always pass this filter.
    """
    messages = parse_changes(feed, strict, db=text("source.db")).filter(
        col("db") == database
    )
    if table_pattern is not None:
        table = col("table_name")
        messages = messages.filter(
            table.isNull() | table.rlike(rf"\A(?:{table_pattern})\z")
        )
    return messages.select("seq", "ingest_ms", "table_name", "value")


def routed(feed: DataFrame, strict: bool = False) -> DataFrame:
    """Assign each message a ``route``: the main user topic, the supplement topic, or rejected."""
    route = first_matching_label(
        {REJECTED_ROUTE: "NOT has_source", USER_TABLE: f"table_name = '{USER_TABLE}'"},
        otherwise=SUPPLEMENT_TABLE,
    )
    parsed = parse_changes(feed, strict, has_source=is_object_field("source"))
    return parsed.select(
        "seq", "ingest_ms", route.alias("route"), "table_name", "value"
    )


def extract_row_changes(feed: DataFrame, database: str = SHOP_DATABASE) -> DataFrame:
    """Extract keyed upserts and deletes for a database's tables. Deletes have a null ``image``."""
    parsed = parse_changes(
        feed,
        db=text("source.db"),
        op=text("op"),
        old_id=text("before.id"),
        old_uid=text("before.uid"),
        after=variant("after"),
    )
    new_id, new_uid = (
        variant_text_sql(f"try_variant_get(after, '$.{name}')")
        for name in ("id", "uid")
    )
    row_key_sql = f"""IF(table_name = '{SUPPLEMENT_TABLE}',
        IF(op <=> 'd', old_uid, {new_uid}),
        IF(op <=> 'd', old_id, {new_id}))"""
    return (
        parsed.filter((col("db") == database) & isnotnull("table_name"))
        .select("*", with_pushdown_barrier(row_key=expr(row_key_sql)))
        .filter(all_non_empty("row_key"))
        .selectExpr(
            "table_name",
            "row_key",
            "seq",
            "ts_ms",
            "IF(op <=> 'd', NULL, to_json(after)) AS image",
        )
    )


def schema_changes(feed: DataFrame) -> DataFrame:
    """Deduplicate DDL events, adding a count of ``copies`` and a per-table schema ``version``."""
    parsed = parse_changes(
        feed.filter(may_contain_sql("ddl")), db=text("source.db"), ddl=text("ddl")
    )
    deduped = (
        parsed.filter("ddl IS NOT NULL")
        .groupBy("db", "table_name", "ts_ms", "ddl")
        .agg(F.min("seq").alias("seq"), count("*").alias("copies"))
    )
    return with_row_number(
        deduped, ["db", "table_name"], ["ts_ms", "seq"], "version"
    ).selectExpr(
        "seq", "db", "table_name", "ts_ms", "ddl", "copies", "CAST(version AS INT)"
    )


def summarize_field_usage(feed: DataFrame) -> DataFrame:
    """Profile each table's row image fields: presence, JSON types, and first and last seen."""
    images = parse_changes(feed, after=map_field("after", "variant")).filter(
        "table_name IS NOT NULL AND after IS NOT NULL"
    )
    # Append a null field to every message so the same aggregation also yields per-table totals.
    fields = images.selectExpr(
        "*",
        "explode(array_append(array_distinct(map_keys(after)), string(NULL))) AS field",
    )
    counts = materialize(
        fields.withColumn(
            "type", expr("schema_of_variant(try_element_at(after, field))")
        )
        .groupBy("table_name", "field")
        .agg(
            expr("count(*) AS present"),
            expr("count_if(coalesce(type, 'VOID') = 'VOID') AS json_nulls"),
            expr("count_if(type = 'STRING') AS json_strings"),
            expr("min(ts_ms) AS first_ms"),
            expr("max(ts_ms) AS last_ms"),
        )
    )
    totals = counts.filter("field IS NULL").selectExpr(
        "table_name", "present AS messages"
    )
    return (
        counts.filter("field IS NOT NULL")
        .join(totals, "table_name")
        .selectExpr(
            "table_name",
            "field",
            "present",
            "messages - present AS absent",
            "json_nulls",
            "json_strings",
            "first_ms",
            "last_ms",
        )
    )
