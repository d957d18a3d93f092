"""Streaming job that scores order lines.

A stream-stream join pairs orders with their details. Which pair survives deduplication depends on
event order, and an earlier pair can still appear until the feed has advanced past it by the
two-minute join window plus the allowed lateness. Lines up to that horizon are *finalized* and never
change, while newer ones are *provisional*: each micro-batch recomputes and overwrites them. They
are stored in one partition next to the finalized batches, so reading the directory directly
returns each line once.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.times import MIN_TIMESTAMP_MS, UTC
from tagloom.operators.broadcasts import broadcast_if_small, make_dimension_lookup
from tagloom.operators.joins import FAN_OUT
from tagloom.operators.monotonic import dedupe_monotonic
from tagloom.plans import age, dimensions, orders
from tagloom.plans.age_model import PRODUCTION_WEIGHTS, Weights
from tagloom.session import materialize, run_concurrently
from tagloom.shop import Shop
from tagloom.sources import files
from tagloom.sources.console import print_rows
from tagloom.sources.inputs import Source
from tagloom.sources.outputs import Outputs, Target
from tagloom.streaming.runner import (
    StreamingQueryGroup,
    foreach_batch_writer,
    drop_invalid_records,
)

FINALIZATION_DELAY_MS = orders.JOIN_WINDOW_MS + orders.MAX_OUT_OF_ORDER_MS
STATE_TTL_MS = orders.LINE_DEDUP_RULE.ttl_ms
FINAL_BATCH_ID = -1


@dataclass(frozen=True)
class _Memory:
    """State carried from one micro-batch to the next.

    ``waiting`` holds the ID of the batch that stored the pending pairs, if any. ``horizons`` lists
    (batch ID, horizon) for the batches whose finalized lines are still needed for deduplication.
    """

    waiting: Sequence[int] = ()
    horizons: Sequence[tuple[int, int]] = ()

    def after(self, batch_id: int, horizon: int) -> "_Memory":
        """Return the state after a batch, evicting batches an hour or more behind its horizon."""
        unexpired = [
            (prev_id, end_ms)
            for prev_id, end_ms in self.horizons
            if end_ms > horizon - STATE_TTL_MS
        ]
        has_advanced = all(end_ms < horizon for _, end_ms in unexpired)
        return _Memory(
            [batch_id], [*unexpired, (batch_id, horizon)] if has_advanced else unexpired
        )


class OrderPipeline:
    """Joins, deduplicates, enriches and scores order lines, and writes them per micro-batch."""

    name = "order_scores"

    def __init__(
        self,
        shop: Shop,
        outputs: Outputs,
        weights: Weights,
        time_zone: str,
        fan_out: int,
        echo: int,
    ):
        feed = shop.stream("cdc_feed")
        details = drop_invalid_records(orders.parse_order_details(feed), "details")
        self._pairs = orders.join_order_details(
            drop_invalid_records(orders.parse_orders(feed, time_zone), "orders"),
            details.filter("detail_id IS NOT NULL"),
            fan_out,
        )
        self._skus_for = make_dimension_lookup(shop.skus, "skuid")
        self._categories = broadcast_if_small(shop.categories)
        self._outputs = outputs
        self._weights = weights
        self._echo = echo
        self._waiting = outputs.batch_table(
            "live_order_scores/waiting", self._pairs.schema
        )
        schema = self._scored(self._waiting.read([]).drop("batch"), shop.skus).schema
        self._lines = outputs.batch_table("live_order_scores/lines", schema)

    def start(self, queries: StreamingQueryGroup) -> None:
        """Start or resume the pipeline's streaming query."""
        queries.start(self.name, foreach_batch_writer(self._pairs, self._publish))

    def published(self) -> DataFrame:
        """Read all published order lines, both finalized and provisional."""
        return self._lines.read().drop("batch")

    def _publish(self, new_pairs: DataFrame, batch_id: int) -> None:
        spark, state = self._outputs.spark, _Memory()
        if batch_id > 0:
            state = _Memory(
                **json.loads(files.read_text(spark, self._memory_path(batch_id - 1)))
            )
        max_ts_ms = new_pairs.agg(F.max("ts_ms")).first()[0]
        if max_ts_ms is not None:
            horizon = max(
                MIN_TIMESTAMP_MS,
                max_ts_ms - FINALIZATION_DELAY_MS,
                *(end_ms for _, end_ms in state.horizons),
            )
            pairs = new_pairs.unionByName(
                self._waiting.read(state.waiting).drop("batch")
            )
            run_concurrently(
                spark,
                lambda: self._write_lines(pairs, batch_id, horizon, state),
                lambda: self._waiting.write(
                    batch_id, pairs.filter(f"ts_ms > {horizon}")
                ),
            )
            state = state.after(batch_id, horizon)
        files.write_text(spark, self._memory_path(batch_id), json.dumps(asdict(state)))

    def _write_lines(
        self, pairs: DataFrame, batch_id: int, horizon: int, state: _Memory
    ) -> None:
        finalized_lines = (
            self._lines.read([prev_id for prev_id, _ in state.horizons])
            .join(pairs.select("detail_id").distinct(), "detail_id", "left_semi")
            .selectExpr(*orders.LINE_DEDUP_RULE.columns, "batch")
        )
        candidates = pairs.unionByName(finalized_lines, allowMissingColumns=True)
        deduped_df = (
            dedupe_monotonic(candidates, orders.LINE_DEDUP_RULE)
            .filter("batch IS NULL")
            .drop("batch")
        )
        lines = materialize(
            self._scored(deduped_df, self._skus_for(pairs.select("sku_id")))
        )
        # Overwrite the provisional lines first, so that the output never contains duplicates.
        self._lines.replace(FINAL_BATCH_ID, lines.filter(f"ts_ms > {horizon}"))
        self._lines.write(batch_id, lines.filter(f"ts_ms <= {horizon}"))
        print_rows(lines, self.name, self._echo)

    def _scored(self, lines: DataFrame, skus: DataFrame) -> DataFrame:
        enriched = dimensions.with_category(
            dimensions.with_product(lines, skus), self._categories
        )
        return age.score_order_lines(enriched, self._weights)

    def _memory_path(self, batch_id: int) -> str:
        return self._outputs.path("live_order_scores", "memory", f"{batch_id}.json")


def order_scores_stream(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    weights: Weights = PRODUCTION_WEIGHTS,
    time_zone: str = UTC,
    fan_out: int = FAN_OUT,
    echo: int = 0,
    follow: bool = False,
) -> DataFrame:
    """Score order lines as they arrive, by time of day, amount, brand and category.

    The output matches the backfill's, except for details with a message 3 seconds or more out of
    order. The catalogue and categories are loaded once at startup. ``fan_out`` spreads a hot order
    key across tasks, and ``echo`` is the number of rows to print per micro-batch.
    """
    outputs = Outputs.of(spark, target)
    pipeline = OrderPipeline(
        Shop(spark, source), outputs, weights, time_zone, fan_out, echo
    )
    with StreamingQueryGroup(outputs, follow) as queries:
        pipeline.start(queries)
    return pipeline.published()
