"""Parse user records from the CDC feed and derive each user's current state and history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr, struct

from tagloom.functions.demographics import (
    EPOCH_MILLIS,
    BirthdayFormat,
    age_group,
    age_years,
    zodiac_sign,
    zodiac_tag,
)
from tagloom.functions.times import local_date
from tagloom.operators.latest import get_latest_per_key
from tagloom.operators.messages import raw_json_field, long, filter_valid_records, text
from tagloom.operators.timeline import LastNonNull, Timeline
from tagloom.periods import DEFAULT_YEAR
from tagloom.plans.changes import (
    SUPPLEMENT_TABLE,
    USER_TABLE,
    validate_changes,
    parse_table_changes,
)

_USER_TEXT_FIELDS = ("login_name", "name", "phone_num", "email")
_SUPPLEMENT_TEXT_FIELDS = ("gender", "height", "unit_height", "weight", "unit_weight")
_USER_ERROR_RULES = {"no_key": "id IS NULL", "bad_birthday": "bad_birthday"}


def _parse_user_messages(feed: DataFrame, birthday_format: BirthdayFormat) -> DataFrame:
    parsed = parse_table_changes(
        feed,
        USER_TABLE,
        id=long("after.id"),
        deleted_id=long("before.id"),
        stated_birthday=long("after.birthday"),
        birthday_json=raw_json_field("after.birthday"),
        **{name: text(f"after.{name}") for name in (*_USER_TEXT_FIELDS, "gender")},
    )
    return parsed.selectExpr(
        "*",
        f"{birthday_format.millis_sql('stated_birthday')} AS birthday",
        "stated_birthday IS NULL AND coalesce(birthday_json, '') != '' AS bad_birthday",
    )


def parse_users(
    feed: DataFrame, birthday_format: BirthdayFormat = EPOCH_MILLIS
) -> DataFrame:
    """Parse user records, flagging a missing id or malformed birthday in ``fault``."""
    return validate_changes(
        _parse_user_messages(feed, birthday_format), _USER_ERROR_RULES
    ).selectExpr(
        "seq",
        "id",
        *_USER_TEXT_FIELDS,
        "birthday",
        "gender",
        "ts_ms",
        "ingest_ms",
        "fault",
        "value",
    )


def user_records(
    feed: DataFrame, birthday_format: BirthdayFormat = EPOCH_MILLIS
) -> DataFrame:
    """Return one typed row per valid user insert or update."""
    return filter_valid_records(parse_users(feed, birthday_format))


def parse_supplements(feed: DataFrame) -> DataFrame:
    """Parse supplementary gender, height and weight records, flagging errors in ``fault``."""
    parsed = parse_table_changes(
        feed,
        SUPPLEMENT_TABLE,
        uid=long("after.uid"),
        **{name: text(f"after.{name}") for name in _SUPPLEMENT_TEXT_FIELDS},
    )
    return validate_changes(parsed, {"no_key": "uid IS NULL"}).selectExpr(
        "seq", "uid", *_SUPPLEMENT_TEXT_FIELDS, "ts_ms", "ingest_ms", "fault", "value"
    )


def supplement_records(feed: DataFrame) -> DataFrame:
    """Return one typed row per valid insert or update of a supplementary record."""
    return filter_valid_records(parse_supplements(feed))


def user_changes(
    feed: DataFrame, birthday_format: BirthdayFormat = EPOCH_MILLIS
) -> DataFrame:
    """Return user inserts, updates and deletes, keyed by ``uid``."""
    return (
        _parse_user_messages(feed, birthday_format)
        .filter("has_source AND NOT bad_birthday")
        .selectExpr(
            "IF(is_delete, deleted_id, id) AS uid",
            *_USER_TEXT_FIELDS,
            "birthday",
            "gender",
            "ts_ms",
            "seq",
            "is_delete",
        )
        .filter("uid IS NOT NULL")
    )


def current_users(changes: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Return the latest record of each non-deleted user, with ``age_group`` as of ``year``.

    Users with a birth year in the future get no age group.
    """
    latest = get_latest_per_key(changes, ["uid"], ["ts_ms", "seq"]).filter(
        "NOT is_delete"
    )
    with_age = latest.withColumn("age", age_years(local_date("birthday"), year))
    return with_age.withColumn(
        "age_group", age_group(expr("IF(age >= 0, age, NULL)"))
    ).selectExpr("uid", *_USER_TEXT_FIELDS, "birthday", "gender", "age_group", "ts_ms")


def user_versions(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each user's birthday and gender, omitting deleted periods."""
    state_expr = "struct(is_delete, birthday, gender)"
    transitions = (
        Timeline.of(changes.drop(*_USER_TEXT_FIELDS), ["uid"], ["ts_ms", "seq"])
        .running(previous=LastNonNull(expr(state_expr), inclusive=False))
        .transform(lambda df: df.filter(f"previous IS DISTINCT FROM {state_expr}"))
        .running(valid_to=LastNonNull("ts_ms", inclusive=False, backward=True))
    )
    return transitions.rows.filter("NOT is_delete").selectExpr(
        "seq", "uid", "birthday", "gender", "ts_ms AS valid_from", "valid_to"
    )


def with_zodiac_tag(users: DataFrame) -> DataFrame:
    """Add ``birth_date`` and ``constellation`` columns derived from ``birthday``."""
    with_birth_date = users.withColumn("birth_date", local_date("birthday"))
    return with_birth_date.withColumn("constellation", zodiac_tag("birth_date"))


def count_birthday_edits(records: DataFrame) -> DataFrame:
    """Count birthday edits per day, including those that changed the zodiac sign or birth year."""
    edits = (
        Timeline.of(
            records.select("id", "ts_ms", "seq", "birthday"), ["id"], ["ts_ms", "seq"]
        )
        .running(previous=LastNonNull(struct("birthday"), inclusive=False))
        .rows.filter(
            "previous IS NOT NULL AND previous.birthday IS DISTINCT FROM birthday"
        )
        .withColumns(
            {
                "day": local_date("ts_ms"),
                "old_date": local_date("previous.birthday"),
                "new_date": local_date("birthday"),
            }
        )
    )
    return edits.groupBy("day").agg(
        expr("count(*) AS edits"),
        expr("count(DISTINCT id) AS users"),
        expr("count_if(previous.birthday IS NULL) AS filled"),
        expr("count_if(birthday IS NULL) AS cleared"),
        count_if(zodiac_sign("old_date") != zodiac_sign("new_date")).alias(
            "sign_changes"
        ),
        expr("count_if(year(old_date) != year(new_date)) AS year_changes"),
    )
