"""Batch job that reprices orders from the price feed."""

from pyspark.sql import DataFrame, SparkSession

from tagloom.plans import discounts
from tagloom.sources.inputs import Source, read_table


def discount_reprice_latest(spark: SparkSession, source: Source) -> DataFrame:
    """Reprice all orders using each product's latest rule and compare with the amounts charged."""
    price_lines_df = discounts.parse_price_lines(
        read_table(spark, source, "price_feed")
    )
    return discounts.reprice_products(price_lines_df)
