"""Deduplicate to one row per key, using aggregates for map-side reduction before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct

from tagloom.functions.columns import ColumnOrName


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    agg_func: Callable[[ColumnOrName, ColumnOrName], Column],
) -> DataFrame:
    # Aggregate each column separately rather than as one struct so Spark can prune unused columns.
    agg_exprs = [
        agg_func(name, "_rank").alias(name) for name in df.columns if name not in keys
    ]
    ranked_df = df.withColumn("_rank", struct(*order_by))
    return ranked_df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key. Tied rows must be exact duplicates."""
    return _select_row_per_key(df, keys, order_by, max_by)


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the row with the smallest ``order_by`` per key. Tied rows must be exact duplicates."""
    return _select_row_per_key(df, keys, order_by, min_by)
