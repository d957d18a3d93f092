"""Approximate planning metrics that use fixed-size sketches to avoid shuffling user-level data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    posexplode,
    unix_date,
    unix_millis,
)

from tagloom.functions.columns import typed_literal
from tagloom.functions.demographics import UNKNOWN
from tagloom.functions.text import all_non_empty
from tagloom.functions.times import local_date
from tagloom.operators.statistics import with_row_number
from tagloom.session import materialize, get_shuffle_partitions

REACH_WINDOW_DAYS = 30
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
MIN_TERM_SHARE = 0.005
SKETCHES_PER_BLOCK = 64

# A HyperLogLog sketch of 2^15 registers has a standard error below 0.6%.
_USER_SKETCH_SQL = "hll_sketch_agg(uid, 15) AS sketch"

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def estimate_rolling_reach(actions: DataFrame) -> DataFrame:
    """Estimate daily and trailing 30-day distinct users per category and active day."""
    daily_sketches = (
        actions.filter("uid IS NOT NULL AND category IS NOT NULL AND ts IS NOT NULL")
        .groupBy("category", local_date(unix_millis("ts")).alias("day"))
        .agg(expr(_USER_SKETCH_SQL))
    )
    trailing_window = (
        Window.partitionBy("category")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - REACH_WINDOW_DAYS, 0)
    )
    return daily_sketches.select(
        "category",
        "day",
        hll_sketch_estimate("sketch").alias("day_users"),
        hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window)).alias(
            "reach_30d"
        ),
    )


def estimate_audience_overlap(actions: DataFrame) -> DataFrame:
    """Estimate the union and intersection of buyers for every pair of categories.

    Users are first aggregated into one sketch per category, so only sketches are self-joined. The
    sketches are shuffled in blocks, and each pair of blocks (a tile) is processed by a single task.
    """
    sketches = (
        actions.filter(
            "action = 'purchase' AND uid IS NOT NULL AND category IS NOT NULL"
        )
        .groupBy("category")
        .agg(expr(_USER_SKETCH_SQL))
    )
    blocks = materialize(
        with_row_number(sketches, [], ["category"], "position")
        .groupBy(expr(f"position div {SKETCHES_PER_BLOCK} AS block"))
        .agg(expr("collect_list(struct(category, sketch)) AS members"))
    )
    max_block = blocks.selectExpr("coalesce(max(block), 0)").first()[0]
    join_keys = ["row", "column"]
    num_partitions = get_shuffle_partitions(actions.sparkSession)
    row_blocks = blocks.selectExpr(
        "members", "block", f"explode(sequence(block, {max_block}))"
    )
    column_blocks = blocks.selectExpr("members", "explode(sequence(0, block))", "block")
    left = row_blocks.toDF("firsts", *join_keys).repartition(num_partitions, *join_keys)
    right = column_blocks.toDF("seconds", *join_keys).repartition(
        num_partitions, *join_keys
    )
    intersection_sql = "hll_sketch_estimate(a) + hll_sketch_estimate(b) - either_users"
    return (
        left.join(right.hint("merge"), join_keys)
        .selectExpr("inline(firsts) AS (category_a, a)", "seconds")
        .selectExpr("category_a", "a", "inline(seconds) AS (category_b, b)")
        .filter("category_a < category_b")
        .withColumn("either_users", expr("hll_sketch_estimate(hll_union(a, b))"))
        .selectExpr(
            "category_a",
            "category_b",
            "either_users",
            f"least(greatest({intersection_sql}, 0), either_users) AS both_users",
        )
    )


def estimate_body_percentiles(
    classified: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of valid heights and weights per source."""
    quantiles = [pct / 100 for pct in percentiles]
    return (
        classified.filter("status = 'ok'")
        .fillna(UNKNOWN, ["source"])
        .groupBy("kind", "source")
        .agg(
            count("*").alias("records"),
            percentile_approx("amount", quantiles, _PERCENTILE_ACCURACY).alias(
                "amounts"
            ),
        )
        .select(
            "*",
            posexplode(typed_literal(list(percentiles), "array<int>")).alias(
                "i", "pct"
            ),
        )
        .selectExpr("kind", "source", "pct", "records", "amounts[i] AS amount")
    )


def find_frequent_terms(
    events: DataFrame, min_share: float = MIN_TERM_SHARE
) -> DataFrame:
    """Find the search terms that account for at least ``min_share`` of all searches.

    The frequent-items sketch is sized to keep its error below 10% of ``min_share``. The reporting
    threshold is lowered to 90% of ``min_share`` to avoid false negatives.
    """
    tolerance = min_share / 10
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(4 / tolerance)
    return (
        events.filter(all_non_empty("search_item"))
        .selectExpr(
            f"approx_top_k(search_item, {top_k}, {max_items_tracked}) AS top",
            "count(*) AS total_searches",
        )
        .selectExpr("inline(top) AS (term, searches)", "total_searches")
        .filter(f"searches >= {min_share - tolerance} * total_searches")
    )
