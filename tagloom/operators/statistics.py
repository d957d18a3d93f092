"""Exact ranks, medians and crosstabs that avoid shuffling a whole group into one partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, lit, percentile_approx

from tagloom.operators.timeline import Timeline, RunningSum

_PERCENTILE_ACCURACY = 10_000


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key, sorted by ``order_by``. With no keys, number globally."""
    timeline = Timeline.of(df.withColumn("_one", lit(1)), keys or ["_one"], order_by)
    return timeline.running(**{output_col: RunningSum("_one")}).rows.drop("_one")


def take_smallest(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the smallest values of a numeric column, in ascending order.

    A plain ``orderBy().limit()`` sends ``limit`` full rows from every partition to a single task.
    To avoid that, approximate percentiles of the column are first used to filter the input down to
    not many more rows than requested.
    """
    count, previous_count = df.count(), None
    while count > 4 * limit and count != previous_count:
        quantile = min(1.0, limit / count + 2 / _PERCENTILE_ACCURACY)
        upper_bound = df.select(
            percentile_approx(column, quantile, _PERCENTILE_ACCURACY)
        ).first()[0]
        # The percentile is computed in double precision, so compare as doubles too.
        df = df.filter(col(column).cast("double") <= float(upper_bound))
        count, previous_count = df.count(), count
    return df.orderBy(column).limit(limit)


def compute_exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the median of each key's non-null values, averaging the middle two if even."""
    histogram_df = df.filter(isnotnull(value_col)).groupBy(*keys, value_col).count()
    cumulative_counts = Timeline.of(histogram_df, keys, [value_col]).running(
        at_or_below=RunningSum("count"), at_or_above=RunningSum("count", backward=True)
    )
    middle_values_df = cumulative_counts.rows.filter(
        "abs(at_or_below - at_or_above) <= count"
    )
    return middle_values_df.groupBy(*keys).agg(
        avg(value_col).cast("double").alias(output_col)
    )


def build_crosstab(df: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Count rows as ``users`` for each combination of two low-cardinality columns.

    Each ``share_of_<column>`` is the count as a fraction of that column value's marginal total.
    """
    counts_df = df.groupBy(first_col, second_col).agg(F.count("*").alias("users"))
    return counts_df.withColumns(
        {
            f"share_of_{column}": col("users")
            / F.sum("users").over(Window.partitionBy(column))
            for column in (first_col, second_col)
        }
    )
