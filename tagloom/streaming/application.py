"""The tagging application, which runs the demographic, behaviour and order pipelines together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.times import UTC
from tagloom.operators.joins import FAN_OUT
from tagloom.periods import DEFAULT_YEAR
from tagloom.plans.age_model import PRODUCTION_WEIGHTS, Weights
from tagloom.plans.behavior import SNAPSHOT_INTERVAL_MS
from tagloom.session import run_concurrently
from tagloom.shop import Shop
from tagloom.sources.inputs import Source
from tagloom.sources.outputs import Outputs, Target
from tagloom.streaming.orders import OrderPipeline
from tagloom.streaming.runner import StreamingQueryGroup
from tagloom.streaming.users import UserTagPipeline, resolve_reference_year
from tagloom.streaming.visitors import BehaviorPipeline


def run_tagging_application(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    weights: Weights = PRODUCTION_WEIGHTS,
    year: int = DEFAULT_YEAR,
    time_zone: str = UTC,
    fan_out: int = FAN_OUT,
    resend_limit_ms: int | None = None,
    echo: int = 0,
    follow: bool = False,
) -> DataFrame:
    """Run the three tagging pipelines concurrently and return a per-user summary of their output.

    All lookup tables are loaded before any query starts, so an invalid one fails the application
    before it writes anything. ``echo`` is the number of rows to print per micro-batch, labelled
    with the pipeline name.
    """
    shop = Shop(spark, source)
    outputs = Outputs.of(spark, target)
    reference_year = resolve_reference_year(year, time_zone, follow)
    pipelines = run_concurrently(
        spark,
        lambda: UserTagPipeline(
            shop, outputs, reference_year, time_zone, fan_out, echo
        ),
        lambda: BehaviorPipeline(
            shop, outputs, weights, echo, SNAPSHOT_INTERVAL_MS, resend_limit_ms
        ),
        lambda: OrderPipeline(shop, outputs, weights, time_zone, fan_out, echo),
    )
    with StreamingQueryGroup(outputs, follow) as queries:
        for pipeline in pipelines:
            pipeline.start(queries)
    return _summarize_stream_outputs(*(pipeline.published() for pipeline in pipelines))


def _summarize_stream_outputs(
    tags: DataFrame, profiles: DataFrame, order_lines: DataFrame
) -> DataFrame:
    return (
        tags.selectExpr(
            "string(user_id) AS uid", "1L AS tag_rows", "0L AS pv", "0L AS order_rows"
        )
        .union(profiles.selectExpr("uid", "0L", "pv", "0L"))
        .union(order_lines.selectExpr("uid", "0L", "0L", "1L"))
        .filter("uid IS NOT NULL")
        .groupBy("uid")
        .agg(*(F.sum(name).alias(name) for name in ("tag_rows", "pv", "order_rows")))
    )
