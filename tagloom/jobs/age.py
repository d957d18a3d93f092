"""Age model jobs: per-dimension scoring, age band inference, daily tagging and evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tagloom.operators.broadcasts import as_lookup
from tagloom.operators.validation import validate
from tagloom.periods import DEFAULT_RUN_DATE
from tagloom.plans import age, page_log, profiles
from tagloom.plans.age_model import DESIGN_WEIGHTS, PRODUCTION_WEIGHTS, Weights
from tagloom.shop import Shop
from tagloom.sources.inputs import Source
from tagloom.sources.outputs import Outputs, Target


def device_age_scores(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    weight: float = PRODUCTION_WEIGHTS["device"],
) -> DataFrame:
    """Score each user for the six age bands by device OS over the last 30 days."""
    shop = Shop(spark, source, run_date)
    events_df = page_log.dedupe_events(shop.recent_sends())
    return age.compute_device_scores(
        age.filter_known_users(events_df, "ts", shop.lookback), weight
    )


def search_age_scores(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    weight: float = PRODUCTION_WEIGHTS["search"],
) -> DataFrame:
    """Score each user for the six age bands by search intent over the last 30 days."""
    shop = Shop(spark, source, run_date)
    searches_df = age.filter_known_users(
        shop.recent_sends(only_searches=True), "ts", shop.lookback
    )
    return age.compute_search_scores(searches_df, as_lookup(shop.intents), weight)


def time_slot_age_scores(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    weight: float = PRODUCTION_WEIGHTS["time"],
) -> DataFrame:
    """Score each user for the six age bands by order time of day over the last 30 days."""
    return age.compute_time_slot_scores(
        Shop(spark, source, run_date).recent_lines("pay_time_slot"), weight
    )


def price_age_scores(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    weight: float = PRODUCTION_WEIGHTS["price"],
) -> DataFrame:
    """Score each user for the six age bands by order totals over the last 30 days."""
    return age.compute_price_scores(
        Shop(spark, source, run_date).recent_lines("total_amount"), weight
    )


def brand_age_scores(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    weight: float = PRODUCTION_WEIGHTS["brand"],
) -> DataFrame:
    """Score each user for the six age bands by brands ordered over the last 30 days."""
    shop = Shop(spark, source, run_date)
    return age.compute_brand_scores(
        shop.with_product(shop.recent_lines("sku_id")), weight
    )


def category_age_scores(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    weight: float = PRODUCTION_WEIGHTS["category"],
) -> DataFrame:
    """Score each user for the six age bands by categories ordered over the last 30 days."""
    shop = Shop(spark, source, run_date)
    return age.compute_category_scores(
        shop.with_product_and_category(shop.recent_lines("sku_id")), weight
    )


def social_age_scores(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    weight: float = DESIGN_WEIGHTS["social"],
) -> DataFrame:
    """Score each user for the six age bands by reviews and shares over the last 30 days."""
    return age.compute_social_scores(
        Shop(spark, source, run_date).recent_actions, weight
    )


def age_band_inference(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    weights: Weights = PRODUCTION_WEIGHTS,
) -> DataFrame:
    """Combine the weighted behaviour scores into one inferred age band per user."""
    return Shop(spark, source, run_date).inferred_bands(weights)


def age_band_with_social(
    spark: SparkSession, source: Source, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Infer each user's age band from all seven dimensions, using ``DESIGN_WEIGHTS``."""
    return age_band_inference(spark, source, run_date=run_date, weights=DESIGN_WEIGHTS)


def age_tag_daily(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    weights: Weights = PRODUCTION_WEIGHTS,
) -> DataFrame:
    """Assign each current user an age band from a valid birth year, falling back to behaviour."""
    shop = Shop(spark, source, run_date)
    tags_df = age.with_age_tag(shop.current_users, shop.inferred_bands(weights))
    rules = {"age_band": profiles.profile_validation_rules()["age_band"]}
    validated_df, _ = validate(tags_df.select("uid", "age_band", "basis"), "uid", rules)
    return Outputs.of(spark, target).write_for_date("age_tags", validated_df, run_date)


def age_weight_comparison(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    running: Weights = PRODUCTION_WEIGHTS,
    design: Weights = DESIGN_WEIGHTS,
) -> DataFrame:
    """Count inferred age band transitions between two sets of weights for the six dimensions."""
    return age.count_band_transitions(
        Shop(spark, source, run_date).age_coefficients, running, design
    )


def age_model_confusion(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    weights: Weights = PRODUCTION_WEIGHTS,
) -> DataFrame:
    """Build the behavioural age model's confusion matrix from users with a known birth year."""
    shop = Shop(spark, source, run_date)
    return age.build_band_confusion_matrix(
        shop.current_users, shop.inferred_bands(weights)
    )


def age_coefficient_refit(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Refit the time slot, brand and category coefficients on buyers of known age."""
    shop = Shop(spark, source, run_date)
    order_lines_df = shop.with_product_and_category(
        shop.order_lines("uid", "pay_time_slot", "sku_id")
    )
    coefficients_df = age.refit_coefficients(order_lines_df, shop.current_users)
    return Outputs.of(spark, target).write_for_date(
        "age_coefficients", coefficients_df, run_date
    )
