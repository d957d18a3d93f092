"""Order pricing with discount rules that change over time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, expr

from tagloom.functions.prices import discounted_price, two_decimals
from tagloom.functions.text import to_number_sql
from tagloom.operators.joins import as_of_join
from tagloom.operators.timeline import RunningMax, LastNonNull, Timeline

_NO_DISCOUNT_SQL = "CAST(1 AS DECIMAL(20, 6))"


def parse_price_lines(feed: DataFrame) -> DataFrame:
    """Parse order lines (``id,name,price``) and rule lines (``id:rate``) into columns.

    ``number`` holds the price or the rate, and is null for invalid lines.
    """
    fields_sql = "IF(topic = 'order', split(value, ',', 4), split(value, ':', 3))"
    number_sql = to_number_sql("get(fields, IF(topic = 'order', 2, 1))")
    return (
        feed.filter("topic IN ('order', 'rule')")
        .selectExpr("*", f"{fields_sql} AS fields")
        .selectExpr(
            "seq",
            "topic",
            "value",
            "get(fields, 0) AS product_id",
            "get(fields, 1) AS product_name",
            f"{number_sql} AS number",
        )
    )


def filter_valid_orders(lines: DataFrame) -> DataFrame:
    """Return the valid orders from the parsed lines."""
    return lines.filter("topic = 'order' AND number IS NOT NULL").selectExpr(
        "seq", "product_id", "product_name", "number AS price"
    )


def filter_valid_rules(lines: DataFrame) -> DataFrame:
    """Return the valid discount rules from the parsed lines."""
    return lines.filter("topic = 'rule' AND number IS NOT NULL").selectExpr(
        "seq", "product_id", "number AS rate"
    )


def filter_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the parsed lines whose price or rate is missing or not numeric."""
    return lines.filter("number IS NULL").select("seq", "topic", "value")


def priced_orders(orders: DataFrame, rules: DataFrame) -> DataFrame:
    """Price each order using its product's latest preceding rule, defaulting to full price."""
    joined = as_of_join(
        orders, rules, key="product_id", time="seq", ties=[], name="rule"
    )
    priced = joined.withColumn(
        "rate", expr(f"coalesce(rule.rate, {_NO_DISCOUNT_SQL})")
    ).withColumn("adjusted_price", discounted_price("price", "rate"))
    numeric_cols = ("price", "rate", "adjusted_price")
    csv_line = concat_ws(
        ",", "product_id", "product_name", *map(two_decimals, numeric_cols)
    )
    return priced.withColumn("line", csv_line).selectExpr(
        "seq",
        "product_id",
        "product_name",
        *(f"double({name}) AS {name}" for name in numeric_cols),
        "line",
    )


def reprice_products(lines: DataFrame) -> DataFrame:
    """Compare each product's charged total with its total repriced under the latest rule."""
    valid_lines = lines.filter("number IS NOT NULL").selectExpr(
        "product_id",
        "seq",
        "IF(topic = 'order', number, NULL) AS price",
        "IF(topic = 'rule', struct(seq, number AS rate), NULL) AS rule",
    )
    timeline = Timeline.of(valid_lines, ["product_id"], ["seq"]).running(
        in_force=LastNonNull("rule"), last_to_come=RunningMax("rule", backward=True)
    )
    with_rates = timeline.rows.selectExpr(
        "*",
        f"coalesce(in_force.rate, {_NO_DISCOUNT_SQL}) AS charged_rate",
        f"coalesce(last_to_come.rate, in_force.rate, {_NO_DISCOUNT_SQL}) AS latest_rate",
    )
    return (
        with_rates.withColumns(
            {
                "charged": discounted_price("price", "charged_rate"),
                "repriced": discounted_price("price", "latest_rate"),
            }
        )
        .groupBy("product_id")
        .agg(
            expr("double(max(latest_rate)) AS rate"),
            expr("count(rule) AS rules"),
            expr("count(price) AS orders"),
            expr("double(sum(charged)) AS charged_total"),
            expr("double(sum(repriced)) AS repriced_total"),
            expr("count_if(charged != repriced) AS changed_orders"),
        )
        .filter("orders > 0")
    )
