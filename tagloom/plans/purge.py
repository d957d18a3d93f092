"""Identify rows of deleted accounts to purge from the raw tables that hold personal data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from tagloom.functions.columns import first_matching_label
from tagloom.operators.latest import get_latest_per_key
from tagloom.operators.messages import is_object_field, long, parse_messages, text
from tagloom.plans.changes import USER_TABLE

PERSONAL_DATA_TABLES = (
    "cdc_feed",
    "page_log",
    "user_actions",
    "body_measurements",
    "service_chats",
)


def find_deleted_users(changes: DataFrame) -> DataFrame:
    """Return the ids of users whose latest change is a delete, in a ``deleted`` column."""
    latest_changes = get_latest_per_key(changes, ["uid"], ["ts_ms", "seq"])
    return latest_changes.filter("is_delete").selectExpr("uid AS deleted")


def mark_rows_for_purge(
    rows: DataFrame, table: str, deleted_users: DataFrame
) -> DataFrame:
    """Return each row's ``outcome`` with either the original ``row`` or its ``deleted`` user id.

    Rows marked ``removed`` are purged; ``unreadable`` and ``ordinary`` rows are retained.
    """
    if table == "cdc_feed":
        rows_with_owner = _with_change_owner(
            rows.select(struct("*").alias("row"), "value")
        )
    elif table == "page_log":
        messages = rows.select(struct("*").alias("row"), "value")
        rows_with_owner = parse_messages(messages, owner=long("common.uid"))
    else:
        rows_with_owner = rows.selectExpr(
            "struct(*) AS row", "true AS readable", "uid AS owner"
        )
    joined = rows_with_owner.join(deleted_users, expr("owner = deleted"), "left")
    outcome = first_matching_label(
        {"removed": "deleted IS NOT NULL", "unreadable": "NOT readable"},
        otherwise="ordinary",
    )
    return joined.select(
        expr("IF(deleted IS NULL, row, NULL) AS row"),
        "deleted",
        outcome.alias("outcome"),
    )


def select_retained_rows(marked_rows: DataFrame) -> DataFrame:
    """Return the rows not marked for removal, in their original schema."""
    return marked_rows.filter("outcome != 'removed'").select("row.*")


def build_purge_report_entries(
    table: str, marked_rows: DataFrame, purged_copy: DataFrame
) -> DataFrame:
    """Count the rows in a table's purged copy, its unreadable rows and removed rows per user."""
    retained_count = purged_copy.selectExpr(
        "count(*) AS kept", "0L AS unreadable", "0L AS removed"
    )
    per_user = (
        marked_rows.filter("outcome != 'ordinary'")
        .groupBy("deleted")
        .agg(
            expr("count_if(outcome = 'unreadable') AS unreadable"),
            expr("count(deleted) AS removed"),
        )
    )
    entries = retained_count.unionByName(per_user, allowMissingColumns=True)
    return entries.withColumn("table_name", lit(table))


def report(entries: DataFrame) -> DataFrame:
    """Summarize retained, unreadable and removed rows and removed users per table."""
    return entries.groupBy("table_name").agg(
        *(F.sum(name).alias(name) for name in ("kept", "unreadable", "removed")),
        expr("count(deleted) AS removed_users"),
    )


def _with_change_owner(messages: DataFrame) -> DataFrame:
    id_fields = {
        f"{image}_{name}": long(f"{image}.{name}")
        for image in ("after", "before")
        for name in ("id", "uid", "user_id")
    }
    parsed = parse_messages(
        messages,
        table_name=text("source.table"),
        has_after=is_object_field("after"),
        **id_fields,
    )
    after_owner, before_owner = (
        f"IF(table_name = '{USER_TABLE}', {image}_id, coalesce({image}_uid, {image}_user_id))"
        for image in ("after", "before")
    )
    return parsed.withColumn(
        "owner", expr(f"IF(has_after, {after_owner}, {before_owner})")
    )
