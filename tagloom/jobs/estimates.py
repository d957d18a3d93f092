"""Jobs that estimate reach, overlap, percentiles and frequent terms from sketches."""

from pyspark.sql import DataFrame, SparkSession

from tagloom.plans import estimates, measurements
from tagloom.shop import Shop
from tagloom.sources.inputs import Source, read_table


def approx_rolling_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct users per category and day over a rolling 30-day window."""
    return estimates.estimate_rolling_reach(read_table(spark, source, "user_actions"))


def approx_audience_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate buyer overlap for each pair of categories, to avoid paying to reach users twice."""
    return estimates.estimate_audience_overlap(
        read_table(spark, source, "user_actions")
    )


def approx_body_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate height and weight percentiles per source as a data quality check."""
    measurements_df = read_table(spark, source, "body_measurements")
    return estimates.estimate_body_percentiles(
        measurements.dedupe_measurements(measurements_df)
    )


def approx_frequent_search_terms(
    spark: SparkSession, source: Source, *, min_share: float = estimates.MIN_TERM_SHARE
) -> DataFrame:
    """Find frequent search terms (heavy hitters) as candidates for the dictionary."""
    return estimates.find_frequent_terms(Shop(spark, source).searches, min_share)
