"""Jobs that build the lookup tables and report lookup misses."""

from pyspark.sql import DataFrame, SparkSession

from tagloom.operators.broadcasts import as_lookup
from tagloom.plans import dimensions
from tagloom.shop import Shop
from tagloom.sources.inputs import Source


def category_dimension(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten the three category levels, from files or a database, into one lookup table."""
    return Shop(spark, source).categories


def sku_dimension(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten the catalogue, from files or a database, into a SKU-to-brand lookup table."""
    return Shop(spark, source).skus


def search_intent_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Map each searchable category name to its top-level category and search intent."""
    return Shop(spark, source).intents


def lookup_miss_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report the SKUs, categories and search terms that are unscored due to a lookup miss."""
    shop = Shop(spark, source)
    lookups = map(as_lookup, (shop.skus, shop.categories, shop.intents))
    return dimensions.find_lookup_misses(
        shop.order_lines("uid", "sku_id"), shop.searches, *lookups
    )
