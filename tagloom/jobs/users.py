"""User jobs: typed records, current state, version history and the zodiac tag."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tagloom.periods import DEFAULT_RUN_DATE
from tagloom.plans import users
from tagloom.shop import Shop
from tagloom.sources.inputs import Source
from tagloom.sources.outputs import Outputs, Target


def user_records(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Parse raw user changes into typed records, quarantining invalid rows with the reason."""
    shop = Shop(spark, source)
    parsed = users.parse_users(shop.feed, shop.inputs.birthdays)
    return (
        Outputs.of(spark, target)
        .set_faults_aside("user_records", parsed)
        .drop("ingest_ms")
    )


def user_sup_records(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Parse raw supplement changes into typed records of gender, height and weight."""
    parsed = users.parse_supplements(Shop(spark, source).feed)
    valid_records = Outputs.of(spark, target).set_faults_aside(
        "user_sup_records", parsed
    )
    return valid_records.drop("ingest_ms")


def user_current_state(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Apply all inserts, updates and deletes to build the user snapshot used by the daily tags."""
    current_users = Shop(spark, source, run_date).current_users
    return Outputs.of(spark, target).write("current_users", current_users)


def user_version_history(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write each user's birthday and gender history with validity periods (SCD Type 2)."""
    versions = users.user_versions(Shop(spark, source).user_changes)
    return Outputs.of(spark, target).write("user_versions", versions)


def zodiac_tag_daily(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Recompute every current user's zodiac sign and overwrite the output table."""
    tags = users.with_zodiac_tag(Shop(spark, source).current_users)
    return Outputs.of(spark, target).write(
        "zodiac_tags", tags.select("uid", "birth_date", "constellation")
    )


def birthday_edit_monitor(spark: SparkSession, source: Source) -> DataFrame:
    """Count birthday edits per day, and how many changed the zodiac sign or birth year."""
    return users.count_birthday_edits(Shop(spark, source).user_records)
