"""Deduplicate by key, keeping a repeat only if it has a newer version or the TTL has expired.

Whether a row is kept depends on the last kept row, so the rule is sequential. Keys with few rows
are scanned in order. Hot keys are split into time blocks one TTL long, which are processed in
parallel once the state carried over from each block to the next is known.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, struct

from tagloom.functions.times import period_index
from tagloom.operators.broadcasts import broadcast_if_small
from tagloom.operators.graphs import find_reachable_nodes
from tagloom.operators.timeline import RunningMax, LastNonNull, Timeline
from tagloom.session import materialize

MAX_WALKED_ROWS = 200


@dataclass(frozen=True)
class DedupRule:
    """Deduplication rule applied to each key's rows, ordered by ``time`` and then ``ties``.

    A row is kept if it is the first, if its ``version`` is greater than that of the last kept
    row, or if its ``time`` is at least ``ttl_ms`` after that row's. These columns must not be null.
    """

    key: str
    time: str
    ties: Sequence[str]
    version: str
    ttl_ms: int

    @property
    def order(self) -> list[str]:
        """The sort columns within a key."""
        return [self.time, *self.ties]

    @property
    def columns(self) -> list[str]:
        """All columns that the rule references."""
        return [self.key, *self.order, self.version]

    @property
    def state_sql(self) -> str:
        """SQL for a row's deduplication state: a struct of its time and version."""
        return f"struct({self.time} AS time, {self.version} AS version)"

    def passes_sql(self, row: str, last: str) -> str:
        """Return a SQL predicate for keeping state ``row``, given the last kept state ``last``."""
        return (
            f"({last} IS NULL OR {row}.version > {last}.version"
            f" OR {row}.time >= try_add({last}.time, {self.ttl_ms}))"
        )


def dedupe_monotonic(
    rows: DataFrame, rule: DedupRule, max_sequential_rows: int | None = None
) -> DataFrame:
    """Deduplicate ``rows`` according to ``rule``, returning the kept rows unchanged.

    Keys with more than ``max_sequential_rows`` rows are processed in parallel blocks. The input is
    scanned more than once, so it should be stored or materialized.
    """
    threshold = max_sequential_rows or MAX_WALKED_ROWS
    hot_keys_df = (
        rows.groupBy(rule.key).count().filter(f"count > {threshold}").select(rule.key)
    )
    if hot_keys_df.isEmpty():
        return _dedupe_sequentially(rows, rule)
    hot_keys_df = broadcast_if_small(hot_keys_df)
    cold_deduped_df = _dedupe_sequentially(
        rows.join(hot_keys_df, rule.key, "left_anti"), rule
    )
    hot_deduped_df = _dedupe_by_blocks(
        rows.join(hot_keys_df, rule.key, "left_semi"), rule
    )
    return cold_deduped_df.unionByName(hot_deduped_df).select(*rows.columns)


def _dedupe_sequentially(rows: DataFrame, rule: DedupRule) -> DataFrame:
    preceding_window = (
        Window.partitionBy(rule.key)
        .orderBy(*rule.order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    keep_condition = (
        "aggregate(_earlier, get(_earlier, 0),"
        f" (kept, next) -> IF({rule.passes_sql('next', 'kept')}, next, kept),"
        f" kept -> {rule.passes_sql(rule.state_sql, 'kept')})"
    )
    with_history_df = rows.withColumn(
        "_earlier", collect_list(expr(rule.state_sql)).over(preceding_window)
    )
    return with_history_df.filter(keep_condition).drop("_earlier")


def _dedupe_by_blocks(rows: DataFrame, rule: DedupRule) -> DataFrame:
    """Deduplicate hot keys in parallel time blocks instead of scanning them sequentially.

    A kept row's TTL never expires within its own block. So among the rows that pass the rule
    against the state carried over from earlier blocks, exactly those that increase the block's
    running maximum version are kept.
    """
    blocks = Timeline.of(
        rows.withColumn("_block", period_index(rule.time, rule.ttl_ms)),
        keys=[rule.key, "_block"],
        order=rule.order,
    )
    linked_peaks_df = materialize(_link_peaks(blocks, rule))
    anchors_df = broadcast_if_small(_find_anchor_peaks(linked_peaks_df, rule))
    # Drop edges into anchor peaks, which start their own paths, to keep the paths short.
    edges_df = linked_peaks_df.select("node", "next").join(
        anchors_df.toDF("next"), "next", "left_anti"
    )
    carryover_df = broadcast_if_small(
        linked_peaks_df.join(
            find_reachable_nodes(anchors_df, edges_df), "node", "left_semi"
        ).selectExpr(
            rule.key, "_block + 1 AS _block", f"{rule.state_sql} AS _handed_over"
        )
    )

    def filter_by_carryover(rows: DataFrame) -> DataFrame:
        joined_df = rows.join(carryover_df, [rule.key, "_block"], "left")
        return joined_df.filter(rule.passes_sql(rule.state_sql, "_handed_over")).drop(
            "_handed_over"
        )

    return (
        blocks.transform(filter_by_carryover)
        .running(_highest=RunningMax(rule.version, inclusive=False))
        .rows.filter(f"_highest IS NULL OR {rule.version} > _highest")
        .drop("_block", "_highest")
    )


def _link_peaks(blocks: Timeline, rule: DedupRule) -> DataFrame:
    """Link each row that could be the last kept row of its block to the ``next`` such row.

    Only a *peak* (a suffix maximum: no later row in its block has a greater version) can be a
    block's last kept row. Its successor is the next block's first peak if that has a greater
    version, and otherwise the first peak at or after TTL expiry.
    """
    key = rule.key
    time = rule.time
    version = rule.version
    peaks_df = (
        blocks.running(_highest=RunningMax(version, backward=True))
        .rows.filter(f"{version} = _highest")
        .select(key, "_block", time, version, struct(key, *rule.order).alias("node"))
    )
    # Expand each peak into itself and two probe rows for a forward as-of lookup of the next peak.
    # The probe roles sort before 'peak', so a probe also matches a peak with the same timestamp.
    roles_sql = f"""stack(3,
        'peak', {time},
        'after_ttl', try_add({time}, {rule.ttl_ms}),
        'next_block', try_multiply(_block + 1, {rule.ttl_ms})) AS (_role, _at)"""
    peak_struct = expr(f"IF(_role = 'peak', struct(node, {version} AS version), NULL)")
    probe_timeline = Timeline.of(
        peaks_df.selectExpr("*", roles_sql).filter("_at IS NOT NULL"),
        [key],
        ["_at", "_role", "node"],
    ).running(_found=LastNonNull(peak_struct, backward=True))
    next_peak = expr(f"""coalesce(
            max(_found.node) FILTER (WHERE _role = 'next_block' AND _found.version > {version}),
            max(_found.node) FILTER (WHERE _role = 'after_ttl'))""")
    return probe_timeline.rows.groupBy(*peaks_df.columns).agg(next_peak.alias("next"))


def _find_anchor_peaks(peaks_df: DataFrame, rule: DedupRule) -> DataFrame:
    """Return the peaks that are their block's last kept row regardless of earlier state.

    These are the first peaks of blocks whose previous block is empty or has only lower versions.
    """
    # There is one row per key and block here, so the time range bounds the window partition size.
    previous_block_window = (
        Window.partitionBy(rule.key).orderBy("_block").rangeBetween(-1, -1)
    )
    return (
        peaks_df.groupBy(rule.key, "_block")
        .agg(F.min("node").alias("node"), F.max(rule.version).alias("_highest"))
        .withColumn("_before", F.max("_highest").over(previous_block_window))
        .filter("_before IS NULL OR _highest > _before")
        .select("node")
    )
