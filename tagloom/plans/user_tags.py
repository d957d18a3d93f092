"""Build demographic tags by interval-joining user records with supplementary records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, json_tuple

from tagloom.functions.columns import first_matching_label
from tagloom.functions.demographics import (
    age_group,
    age_years,
    resolve_gender,
    zodiac_sign,
)
from tagloom.functions.encoding import encode_json
from tagloom.functions.times import UTC, local_date
from tagloom.functions.units import declared_height_cm, declared_weight_kg
from tagloom.operators.joins import (
    FAN_OUT,
    interval_join,
    get_latest_matched_rows,
    with_nearest_match_gap,
)
from tagloom.operators.latest import get_latest_per_key
from tagloom.periods import DEFAULT_YEAR, MINUTE_MS, SECOND_MS

JOIN_WINDOW_MS = 30 * MINUTE_MS
DISORDER_MS = 20 * SECOND_MS

# Sort key that orders a user's tag rows from oldest to newest.
TAG_ORDER = ("ts", "user_seq", "sup_seq")


def _prepare_users_for_join(
    users: DataFrame, year: int | Column, time_zone: str
) -> DataFrame:
    with_birth_date = users.withColumn("birth_date", local_date("birthday", time_zone))
    with_age = with_birth_date.withColumn("age", age_years("birth_date", year))
    with_tags = with_age.withColumns(
        {"age_group": age_group("age"), "constellation": zodiac_sign("birth_date")}
    )
    return with_tags.withColumnsRenamed(
        {"id": "user_id", "seq": "user_seq", "ts_ms": "ts"}
    )


def _prepare_supplements_for_join(supplements: DataFrame) -> DataFrame:
    normalized = supplements.withColumns(
        {
            "height_cm": declared_height_cm("height", "unit_height"),
            "weight_kg": declared_weight_kg("weight", "unit_weight"),
        }
    )
    prefixed_names = {name: f"sup_{name}" for name in ("seq", "ts_ms", "gender")}
    return normalized.drop("ingest_ms").withColumnsRenamed(
        {"uid": "user_id", **prefixed_names}
    )


def _select_tag_columns(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn(
        "gender", resolve_gender("gender", "sup_gender")
    ).selectExpr(
        "user_seq",
        "sup_seq",
        "user_id",
        "coalesce(login_name, '') AS login_name",
        "coalesce(name, '') AS name",
        "coalesce(phone_num, '') AS phone",
        "coalesce(email, '') AS email",
        "age",
        "age_group",
        "gender",
        "height_cm",
        "weight_kg",
        "constellation",
        "ts",
    )


def user_tags(
    users: DataFrame,
    supplements: DataFrame,
    year: int | Column = DEFAULT_YEAR,
    time_zone: str = UTC,
    fan_out: int = FAN_OUT,
    salted: bool = True,
) -> DataFrame:
    """Return one tag row per pair of user and supplementary records at most 30 minutes apart.

    Accepts two materialized batches or two streams. Each side's tags are computed before the join,
    once per record rather than once per pair.
    """
    pairs = interval_join(
        _prepare_users_for_join(users, year, time_zone),
        _prepare_supplements_for_join(supplements),
        key="user_id",
        times=("ts", "sup_ts_ms"),
        within_ms=JOIN_WINDOW_MS,
        disorder_ms=DISORDER_MS,
        fan_out=fan_out,
        salted=salted,
    )
    return _select_tag_columns(pairs)


def newest_tags(
    users: DataFrame, supplements: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return each user's latest :func:`user_tags` row without computing the full join."""
    keyed_supplements = supplements.withColumnRenamed("uid", "id")
    latest_matched = get_latest_matched_rows(
        users, keyed_supplements, "id", ("ts_ms", "ts_ms"), JOIN_WINDOW_MS, tie="seq"
    )
    tags = user_tags(latest_matched, supplements, year, salted=False)
    return get_latest_per_key(tags, ["user_id"], TAG_ORDER)


def filter_changed_users(
    users: DataFrame, supplements: DataFrame, from_seq: int
) -> tuple[DataFrame, DataFrame]:
    """Filter both inputs to users with a record in either one at or after ``from_seq``."""
    all_records = users.select("id", "seq").union(supplements.select("uid", "seq"))
    changed_ids = all_records.filter(f"seq >= {from_seq}").select("id").distinct()
    return (
        users.join(changed_ids, "id", "left_semi"),
        supplements.join(changed_ids.toDF("uid"), "uid", "left_semi"),
    )


def build_latest_tags(
    changes: DataFrame,
    supplements: DataFrame,
    year: int = DEFAULT_YEAR,
    time_zone: str = UTC,
) -> DataFrame:
    """Build one tag row per user from their latest record in each input, with no join window.

    Users whose latest change is a delete are excluded.
    """
    latest_changes = get_latest_per_key(changes, ["uid"], ["ts_ms", "seq"])
    current_users = latest_changes.filter("NOT is_delete").withColumnRenamed(
        "uid", "id"
    )
    latest_supplements = get_latest_per_key(supplements, ["uid"], ["ts_ms", "seq"])
    pairs = _prepare_users_for_join(current_users, year, time_zone).join(
        _prepare_supplements_for_join(latest_supplements), "user_id", "left"
    )
    return _select_tag_columns(pairs)


def serialize_tags(tags: DataFrame) -> DataFrame:
    """Serialize tags as string-valued JSON, omitting nulls; height and weight have one decimal."""
    measures = {
        name: col(name).cast("decimal(20, 1)") for name in ("height_cm", "weight_kg")
    }
    string_casts = (f"CAST({name} AS STRING)" for name in tags.columns)
    return encode_json(tags.withColumns(measures).selectExpr(*string_casts))


def summarize_tag_messages(messages: DataFrame) -> DataFrame:
    """Return each tag message with its field count and its numeric tags as raw strings."""
    numeric_tags = ("age", "height_cm", "weight_kg")
    fields = json_tuple("value", "user_id", *numeric_tags).alias(
        "user_id", *numeric_tags
    )
    return messages.select("value", fields).selectExpr(
        "user_id",
        "value",
        "size(json_object_keys(value)) AS field_count",
        *numeric_tags,
    )


def find_untagged_users(users: DataFrame, supplements: DataFrame) -> DataFrame:
    """Find users with no match in the join window, with the reason and the smallest time gap."""
    records = users.selectExpr(
        "id AS uid", "ts_ms", "seq", "true AS is_main"
    ).unionByName(supplements.selectExpr("uid", "ts_ms", "seq", "false AS is_main"))
    reason = first_matching_label(
        {"no_sup": "sup_records = 0", "no_user": "main_records = 0"}, "too_far"
    )
    return (
        with_nearest_match_gap(
            records, "uid", "ts_ms", "seq", is_partner="NOT is_main", name="gap"
        )
        .groupBy("uid")
        .agg(
            expr("count_if(is_main) AS main_records"),
            expr("count_if(NOT is_main) AS sup_records"),
            expr("min(gap) FILTER (WHERE is_main) AS nearest_gap_ms"),
        )
        .filter(f"nearest_gap_ms IS NULL OR nearest_gap_ms > {JOIN_WINDOW_MS}")
        .select(
            "uid",
            "main_records",
            "sup_records",
            reason.alias("reason"),
            "nearest_gap_ms",
        )
    )
