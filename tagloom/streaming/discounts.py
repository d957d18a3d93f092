"""Streaming job that prices orders under changing discount rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tagloom.plans import discounts
from tagloom.session import run_concurrently
from tagloom.sources.console import print_rows
from tagloom.sources.inputs import Source, read_stream
from tagloom.sources.outputs import Outputs, Target
from tagloom.streaming.runner import StreamingQueryGroup, foreach_batch_writer

_PRICED_ORDER_SCHEMA = (
    "seq bigint, product_id string, product_name string,"
    " price double, rate double, adjusted_price double, line string"
)


def discount_stream(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    echo: int = 0,
    follow: bool = False,
) -> DataFrame:
    """Price each order with the discount rule in effect on arrival, and quarantine invalid lines.

    The latest rule per product is kept in a table, as the catalogue may be too large to broadcast.
    """
    outputs = Outputs.of(spark, target)
    stream = discounts.parse_price_lines(read_stream(spark, source, "price_feed"))
    priced_table = outputs.batch_table(
        "priced_orders", StructType.fromDDL(_PRICED_ORDER_SCHEMA)
    )
    quarantine = outputs.batch_table(
        "invalid_price_lines", discounts.filter_invalid_lines(stream).schema
    )
    rule_table = outputs.keyed_table(
        "discount_rules",
        discounts.filter_valid_rules(stream).schema,
        ["product_id"],
        ["seq"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        orders = discounts.filter_valid_orders(batch_df)
        new_rules = discounts.filter_valid_rules(batch_df)
        rules = new_rules.unionByName(rule_table.look_up(orders, before=batch_id))
        run_concurrently(
            spark,
            lambda: priced_table.write(
                batch_id, discounts.priced_orders(orders, rules)
            ),
            lambda: rule_table.merge(new_rules, batch_id),
            lambda: quarantine.write(
                batch_id, discounts.filter_invalid_lines(batch_df)
            ),
        )
        if echo:
            print_rows(priced_table.read([batch_id]).drop("batch"), "discounts", echo)

    with StreamingQueryGroup(outputs, follow) as queries:
        queries.start("discounts", foreach_batch_writer(stream, process_batch))
    return priced_table.read().drop("batch")
