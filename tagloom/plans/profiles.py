"""Build the profile table (all five tags for every current user) and campaign audiences."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, explode, expr, lit

from tagloom.functions.columns import typed_literal
from tagloom.functions.demographics import (
    AGE_GROUPS,
    HOUSEHOLD,
    ZODIAC_NOT_PROVIDED,
    ZODIAC_SIGNS,
)
from tagloom.functions.units import HEIGHT_RANGE_CM, WEIGHT_RANGE_KG
from tagloom.plans.age import with_age_tag
from tagloom.plans.gender import GENDERS
from tagloom.plans.users import with_zodiac_tag


@dataclass(frozen=True)
class Campaign:
    """An ad campaign with its target tags and top-level product category."""

    name: str
    gender: str
    age_bands: Sequence[str]
    category: str


CAMPAIGNS = (
    Campaign("beauty", "female", ("18-24", "25-29", "30-34"), "个护化妆"),
    Campaign("phones", "male", ("18-24", "25-29"), "手机"),
    Campaign("kitchen", HOUSEHOLD, ("35-39", "40-49", "50+"), "厨具"),
)

PROFILE_SCHEMA = (
    "uid bigint, age_band string, age_basis string, gender string, declared_gender string,"
    " weight_kg int, height_cm int, constellation string, changed_on date"
)

_CAMPAIGNS_TYPE = "array<struct<name: string, gender: string, age_bands: array<string>, category: string>>"


def profile_validation_rules() -> dict[str, Column]:
    """Return the condition that each non-null profile tag must satisfy."""
    return {
        "age_band": col("age_band").isin(*AGE_GROUPS),
        "gender": col("gender").isin(*GENDERS),
        "weight_kg": col("weight_kg").between(*WEIGHT_RANGE_KG),
        "height_cm": col("height_cm").between(*HEIGHT_RANGE_CM),
        "constellation": col("constellation").isin(*ZODIAC_SIGNS, ZODIAC_NOT_PROVIDED),
    }


def with_non_age_tags(
    users: DataFrame, genders: DataFrame, weights: DataFrame, heights: DataFrame
) -> DataFrame:
    """Add every tag except age to current users, dropping names and contact details."""
    return (
        with_zodiac_tag(users)
        .selectExpr("uid", "age_group", "gender AS declared_gender", "constellation")
        .join(genders.select("uid", "gender"), "uid", "left")
        .join(weights.select("uid", "weight_kg"), "uid", "left")
        .join(heights.select("uid", "height_cm"), "uid", "left")
    )


def build_user_profiles(tagged_users: DataFrame, inferred_ages: DataFrame) -> DataFrame:
    """Build profiles by adding the age tag to the output of :func:`with_non_age_tags`."""
    return with_age_tag(tagged_users, inferred_ages).selectExpr(
        "uid",
        "age_band",
        "basis AS age_basis",
        "gender",
        "declared_gender",
        "weight_kg",
        "height_cm",
        "constellation",
    )


def differences(
    stored: DataFrame, current: DataFrame, day: date
) -> tuple[DataFrame, DataFrame]:
    """Return new or changed profiles, stamped with ``day``, and the ids of users to delete."""
    upserts = current.subtract(stored.select(*current.columns))
    deletes = stored.select("uid").join(current, "uid", "left_anti")
    return upserts.withColumn("changed_on", lit(day)), deletes


def build_campaign_audiences(
    actions: DataFrame,
    ages: DataFrame,
    genders: DataFrame,
    campaigns: Sequence[Campaign],
) -> DataFrame:
    """Find each campaign's target users with cart or favorite actions but no category purchase."""
    is_interest = "action IN ('cart', 'favorite')"
    prospects = (
        actions.filter(
            col("category").isin([campaign.category for campaign in campaigns])
        )
        .filter(f"{is_interest} OR action = 'purchase'")
        .groupBy("uid", "category")
        .agg(
            expr(f"bool_and({is_interest}) AS undecided"),
            expr("count(*) AS interests"),
            expr("max(ts_ms) AS last_interest_ms"),
        )
        .filter("undecided")
    )
    matching_campaigns = F.filter(
        typed_literal([asdict(campaign) for campaign in campaigns], _CAMPAIGNS_TYPE),
        lambda campaign: (
            (campaign["category"] == col("category"))
            & (campaign["gender"] == col("gender"))
            & array_contains(campaign["age_bands"], col("age_band"))
        ),
    )
    return (
        prospects.join(ages.select("uid", "age_band"), "uid")
        .join(genders.select("uid", "gender"), "uid")
        .select(
            explode(matching_campaigns["name"]).alias("campaign"),
            "uid",
            "age_band",
            "interests",
            "last_interest_ms",
        )
    )
