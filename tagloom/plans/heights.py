"""Height tags from measurements where available, otherwise estimated from sizes or a child's age."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, expr, get, lit, row_number, when

from tagloom.functions.columns import with_pushdown_barrier, typed_literal, map_lookup
from tagloom.functions.text import to_number
from tagloom.operators.latest import get_latest_per_key
from tagloom.periods import DAY_MS, LOOKBACK_DAYS, Lookback, midnight_ms
from tagloom.plans.measurements import (
    RECORD_ORDER,
    source_priority,
    filter_usable_records,
)

# Height sources in descending priority. Unlisted sources share the lowest priority.
HEIGHT_SOURCES = ("device", "profile", "order")

# A user's records conflict if their standard deviation exceeds this threshold.
CONFLICT_THRESHOLD_CM = 5

BABY_CATEGORY = "母婴"

# Median child height in centimetres, indexed by age from 0 to 12.
CHILD_HEIGHTS_BY_AGE = (67, 81, 91, 99, 106, 113, 120, 126, 132, 137, 143, 149, 155)


@dataclass(frozen=True)
class SizeChart:
    """Height lookup by upper-case ``clothing`` label or by shoe size.

    Each ``shoes`` entry is (inclusive lower bound, exclusive upper bound, height).
    """

    clothing: Mapping[str, int]
    shoes: Sequence[tuple[float, float, int]]


SIZE_CHART = SizeChart(
    clothing={"XS": 155, "S": 160, "M": 165, "L": 170, "XL": 175, "XXL": 180},
    shoes=((34, 37, 155), (37, 39, 162), (39, 41, 169), (41, 43, 177), (43, 47, 184)),
)

_SIZE_LABEL_SQL = f"translate(trim(value), '{ascii_lowercase}', '{ascii_uppercase}')"
_SUM_COLUMNS = ("records", "total", "squares")


def build_height_summaries(
    measurements: DataFrame, run_date: date | Column
) -> DataFrame:
    """Convert each distinct valid height to a single-record summary, in batch or streaming mode.

    A summary is a fixed-size partial aggregate with everything the tag needs: the count
    (``records``), sum (``total``), sum of squares (``squares``), highest-priority record (``best``)
    and latest three records (``recent``).
    """
    is_recent = col("ts_ms") >= midnight_ms(run_date) - LOOKBACK_DAYS * DAY_MS
    is_fresh = expr("source IS DISTINCT FROM 'order'") | is_recent
    return (
        filter_usable_records(measurements, "height", run_date)
        .filter(is_fresh)
        .withColumn("priority", source_priority(HEIGHT_SOURCES))
        .selectExpr("uid", *RECORD_ORDER, "int(amount) AS cm")
        .distinct()
        .selectExpr(
            "uid",
            "1L AS records",
            "bigint(cm) AS total",
            "bigint(cm * cm) AS squares",
            f"struct({', '.join(RECORD_ORDER)}, cm) AS best",
            "array(struct(ts_ms, seq, cm)) AS recent",
        )
    )


def merge_height_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial summaries into one per user. The inputs must cover disjoint records."""
    totals = summaries.groupBy("uid").agg(
        *(expr(f"sum({name}) AS {name}") for name in _SUM_COLUMNS),
        expr("max(best) AS best"),
    )
    # Spark applies the limit within each task before the shuffle, so heavy users do not cause skew.
    recency_window = Window.partitionBy("uid").orderBy(desc("ts_ms"), desc("seq"))
    recent = (
        summaries.selectExpr("uid", "inline(recent)")
        .withColumn("place", row_number().over(recency_window))
        .filter("place <= 3")
        .groupBy("uid")
        .agg(expr("sort_array(collect_list(struct(ts_ms, seq, cm)), false) AS recent"))
    )
    return totals.join(recent, "uid")


def with_measured_height(summaries: DataFrame) -> DataFrame:
    """Add ``height_cm`` and its ``method`` to each user's summary.

    If the records conflict, use the mode of the latest three, breaking ties by recency. Otherwise
    use the latest record from the highest-priority source. The standard deviation check uses
    integer arithmetic, so it is exact.
    """
    count, total, sum_squares = (
        f"CAST({name} AS DECIMAL(19, 0))" for name in _SUM_COLUMNS
    )
    conflict_sql = f"{count} * {sum_squares} - {total} * {total} > {CONFLICT_THRESHOLD_CM**2} * {count} * {count}"
    mode_sql = (
        "IF(get(recent, 1).cm = get(recent, 2).cm, get(recent, 1).cm, recent[0].cm)"
    )
    return summaries.selectExpr(
        "*",
        f"IF({conflict_sql}, {mode_sql}, best.cm) AS height_cm",
        f"IF({conflict_sql}, 'conflict', 'priority') AS method",
    )


def compute_measured_heights(measurements: DataFrame, run_date: date) -> DataFrame:
    """Compute the height tag for every user with a valid height record."""
    summaries = merge_height_summaries(build_height_summaries(measurements, run_date))
    return with_measured_height(summaries).select(
        "uid", "height_cm", "method", "records"
    )


def infer_heights_from_sizes(
    measurements: DataFrame, lookback: Lookback, chart: SizeChart = SIZE_CHART
) -> DataFrame:
    """Infer each user's height from their latest clothing or shoe size that matches the chart."""
    shoe_size = col("shoe")
    height_from_shoe = coalesce(
        *(
            when((shoe_size >= low) & (shoe_size < high), cm)
            for low, high, cm in chart.shoes
        ),
        lit(None),
    )
    height_from_clothing = map_lookup("label", chart.clothing, "int")
    height = when(expr("kind = 'shoe_size'"), height_from_shoe).otherwise(
        height_from_clothing
    )
    sizes = (
        measurements.filter(
            "uid IS NOT NULL AND kind IN ('clothing_size', 'shoe_size')"
        )
        .filter(lookback.holds_timestamp("ts"))
        .select(
            "*",
            with_pushdown_barrier(shoe=to_number("value"), label=expr(_SIZE_LABEL_SQL)),
        )
        .withColumn("height_cm", height)
        .filter("height_cm IS NOT NULL")
    )
    return get_latest_per_key(sizes, ["uid"], ["ts", "seq"]).select(
        "uid", "height_cm", "kind", "seq"
    )


def height_tags(
    measurements: DataFrame, run_date: date, chart: SizeChart = SIZE_CHART
) -> DataFrame:
    """Return each user's measured height, falling back to an estimate from a recent size."""
    estimated = infer_heights_from_sizes(measurements, Lookback(run_date), chart)
    return (
        compute_measured_heights(measurements, run_date)
        .join(estimated.selectExpr("uid", "height_cm AS estimate"), "uid", "full")
        .selectExpr(
            "uid",
            "coalesce(height_cm, estimate) AS height_cm",
            "coalesce(method, 'size') AS method",
            "coalesce(records, 0) AS records",
        )
    )


def estimate_child_heights(
    measurements: DataFrame,
    actions: DataFrame,
    heights_by_age: Sequence[int] = CHILD_HEIGHTS_BY_AGE,
) -> DataFrame:
    """Return the median height for the latest child age reported by each mother-and-baby shopper."""
    ages = (
        measurements.filter("kind = 'child_age' AND ts IS NOT NULL")
        .withColumn("age", to_number("value"))
        .filter(f"age >= 0 AND age < {len(heights_by_age)}")
        .selectExpr("uid", "int(floor(age)) AS child_age", "ts", "seq")
    )
    baby_purchases = actions.filter(
        f"action = 'purchase' AND category = '{BABY_CATEGORY}'"
    )
    height = get(typed_literal(list(heights_by_age), "array<int>"), "child_age")
    return (
        get_latest_per_key(ages, ["uid"], ["ts", "seq"])
        .join(baby_purchases.select("uid").distinct(), "uid")
        .select("uid", "child_age", height.alias("height_cm"), "seq")
    )


def refit_size_chart(measurements: DataFrame, heights: DataFrame) -> DataFrame:
    """Summarize the non-conflicting measured heights of the users who selected each size."""
    user_sizes = (
        measurements.filter("kind IN ('clothing_size', 'shoe_size')")
        .selectExpr("uid", "kind", f"{_SIZE_LABEL_SQL} AS size_label")
        .filter("size_label != ''")
        .distinct()
    )
    return (
        user_sizes.join(heights.filter("method = 'priority'"), "uid")
        .groupBy("kind", "size_label")
        .agg(
            expr("count(*) AS users"),
            # An exact median is cheap here: it buffers one count per distinct height, at most 151.
            expr("median(height_cm) AS median_cm"),
            expr("min(height_cm) AS min_cm"),
            expr("max(height_cm) AS max_cm"),
        )
    )
