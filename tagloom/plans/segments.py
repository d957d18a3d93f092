"""User segment analytics: sizes, category affinity, top search terms and spending."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number

from tagloom.functions.demographics import UNKNOWN
from tagloom.functions.text import all_non_empty, parse_user_id, to_long
from tagloom.operators.latest import get_latest_per_key
from tagloom.operators.statistics import compute_exact_median
from tagloom.plans.users import with_zodiac_tag
from tagloom.session import materialize

SEGMENT_TAGS = ("age_band", "gender", "constellation")
TOP_TERMS_LIMIT = 10


def compute_segment_sizes(profiles: DataFrame) -> DataFrame:
    """Compute user count, mean height and mean weight per segment; ``all`` marks subtotals."""
    measures = ("height_cm", "weight_kg")
    # The cube expands each row eightfold, so pre-aggregate users to the finest segment grain.
    base_segments = (
        profiles.fillna(UNKNOWN, list(SEGMENT_TAGS))
        .groupBy(*SEGMENT_TAGS)
        .agg(
            expr("count(*) AS users"),
            *(expr(f"sum({name}) AS total_{name}") for name in measures),
            *(expr(f"count({name}) AS with_{name}") for name in measures),
        )
    )
    means = (
        expr(f"try_divide(sum(total_{name}), sum(with_{name})) AS mean_{name}")
        for name in measures
    )
    subtotals = base_segments.cube(*SEGMENT_TAGS).agg(
        expr("sum(users) AS users"), *means
    )
    return subtotals.filter("users > 0").fillna("all", list(SEGMENT_TAGS))


def _select_age_groups(users: DataFrame) -> DataFrame:
    return users.filter("age_group IS NOT NULL").select("uid", "age_group")


def compute_category_affinity(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Compare each category's share of an age group's buyers with its share of all buyers."""
    # A null category means "any category", so each group's total is counted in the same pass.
    buyer_categories = (
        actions.filter("action = 'purchase' AND category IS NOT NULL")
        .selectExpr("uid", "explode(array(category, NULL)) AS category")
        .distinct()
    )
    buyer_counts = materialize(
        buyer_categories.join(_select_age_groups(users), "uid")
        .groupBy("age_group", "category")
        .agg(expr("count(*) AS buyers"))
        .withColumn("overall", F.sum("buyers").over(Window.partitionBy("category")))
    )
    totals = buyer_counts.filter("category IS NULL").selectExpr(
        "age_group", "buyers AS segment_total", "overall AS overall_total"
    )
    return (
        buyer_counts.filter("category IS NOT NULL")
        .join(totals, "age_group")
        .selectExpr(
            "age_group",
            "category",
            "buyers",
            "buyers / segment_total AS segment_share",
            "overall / overall_total AS overall_share",
        )
        .withColumn("affinity_index", expr("100 * segment_share / overall_share"))
    )


def find_top_search_terms(
    events: DataFrame, users: DataFrame, top_n: int = TOP_TERMS_LIMIT
) -> DataFrame:
    """Return each age group's top search terms, ranked by distinct users."""
    per_user = (
        events.filter(all_non_empty("search_item"))
        .groupBy(parse_user_id("uid").alias("uid"), col("search_item").alias("term"))
        .count()
    )
    # Spark applies the rank limit within each task before shuffling by age group.
    rank_window = Window.partitionBy("age_group").orderBy(
        desc("users"), desc("searches"), "term"
    )
    # Spark splits a skewed uid across tasks only if the other side isn't an unmaterialized aggregate.
    return (
        per_user.join(materialize(_select_age_groups(users)), "uid")
        .groupBy("age_group", "term")
        .agg(expr("count(*) AS users"), expr("sum(count) AS searches"))
        .withColumn("place", row_number().over(rank_window))
        .filter(f"place <= {top_n}")
        .select("age_group", "place", "term", "users", "searches")
    )


def _unpivot_tags(df: DataFrame) -> DataFrame:
    id_columns = ["uid", "total_amount", "is_order"]
    return df.unpivot(id_columns, ["age_group", "constellation"], "tag", "tag_value")


def summarize_spending(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Summarize users, buyers, orders, and total and median amount per age group and zodiac sign."""
    latest_orders = get_latest_per_key(orders, ["order_id"], ["ts_ms", "seq"]).select(
        to_long("uid").alias("uid"), "total_amount", lit(True).alias("is_order")
    )
    # Spark splits a skewed uid across tasks only if the other side isn't an unmaterialized aggregate.
    tags = materialize(
        with_zodiac_tag(users)
        .select("uid", "age_group", "constellation")
        .fillna(UNKNOWN)
    )
    tagged_orders = materialize(latest_orders.join(tags, "uid"))
    group_keys = ["tag", "tag_value"]
    segments = (
        _unpivot_tags(tagged_orders.unionByName(tags, allowMissingColumns=True))
        .groupBy(*group_keys, "uid")
        .agg(expr("count(is_order) AS orders"), expr("sum(total_amount) AS amount"))
        .groupBy(*group_keys)
        .agg(
            expr("count(*) AS users"),
            expr("count_if(orders > 0) AS buyers"),
            expr("sum(orders) AS orders"),
            expr("CAST(coalesce(sum(amount), 0) AS DECIMAL(26, 2)) AS amount"),
        )
    )
    medians = compute_exact_median(
        _unpivot_tags(tagged_orders), group_keys, "total_amount", "median_amount"
    )
    return segments.join(medians, group_keys, "left")
