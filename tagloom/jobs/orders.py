"""Order jobs: typed records, order lines, age scores and the join loss audit."""

from pyspark.sql import DataFrame, SparkSession

from tagloom.functions.times import UTC
from tagloom.plans import age, orders, users
from tagloom.plans.age_model import PRODUCTION_WEIGHTS, Weights
from tagloom.session import materialize_all, run_concurrently
from tagloom.shop import Shop
from tagloom.sources.inputs import Source
from tagloom.sources.outputs import Outputs, Target


def order_records(
    spark: SparkSession, source: Source, *, time_zone: str = UTC
) -> DataFrame:
    """Parse raw order changes into typed records with the time-of-day slot of their creation."""
    return orders.order_records(Shop(spark, source).feed, time_zone)


def order_detail_records(spark: SparkSession, source: Source) -> DataFrame:
    """Parse raw order detail changes into typed records of products, quantities and amounts."""
    return Shop(spark, source).detail_records


def order_detail_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Join each order record to the detail records captured within two minutes of it."""
    shop = Shop(spark, source)
    return orders.join_order_details(
        *materialize_all(shop.order_records, shop.detail_records)
    )


def order_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate joined pairs into order lines, re-emitting only on correction or after an hour."""
    return Shop(spark, source).order_lines()


def order_scores_backfill(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    weights: Weights = PRODUCTION_WEIGHTS,
    time_zone: str = UTC,
) -> DataFrame:
    """Backfill all order lines from the change feed, with brand, category and 24 age scores."""
    shop = Shop(spark, source)
    outputs = Outputs.of(spark, target)
    feed = shop.feed
    records = run_concurrently(
        spark,
        lambda: outputs.set_faults_aside(
            "order_records", orders.parse_orders(feed, time_zone)
        ),
        lambda: outputs.set_faults_aside(
            "order_detail_records", orders.parse_order_details(feed)
        ),
    )
    lines = shop.with_product_and_category(orders.order_lines(*records))
    return outputs.write("order_scores", age.score_order_lines(lines, weights))


def order_lines_user_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Add the buyer's birthday and gender to each order line with a point-in-time join."""
    shop = Shop(spark, source)
    lines, versions = run_concurrently(
        spark,
        lambda: shop.order_lines("uid"),
        lambda: users.user_versions(shop.user_changes),
    )
    return orders.with_buyer_attributes(lines, versions)


def order_join_loss_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List orders with lines dropped due to the two-minute join window or missing records."""
    shop = Shop(spark, source)
    return orders.find_orders_with_missing_lines(
        shop.order_records, shop.detail_records
    )
