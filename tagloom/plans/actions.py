"""Deduplicate shopping actions and flag invalid records and bot traffic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, unix_millis, window, window_time

from tagloom.functions.columns import first_matching_label
from tagloom.functions.times import period_index
from tagloom.operators.broadcasts import broadcast_if_small
from tagloom.periods import MINUTE_MS

ACTIONS = ("view", "cart", "favorite", "purchase", "review", "share")

# A user who exceeds this many actions in one clock minute is treated as a bot for that minute.
MAX_ACTIONS_PER_MINUTE = 20

SURGE_WINDOW_MS = 2 * MINUTE_MS

# Number of windows packed into one row of counts. A higher value gives fewer rows, but wider ones
# for users who are rarely active. Checkpointed streaming state depends on this value.
WINDOWS_PER_SPAN = 4


def classify_actions(
    actions: DataFrame, max_per_minute: int = MAX_ACTIONS_PER_MINUTE
) -> DataFrame:
    """Deduplicate actions, adding each one's number of ``copies`` and its ``status``.

    Bursts are found by aggregation and joined back, so one busy minute never lands in one task.
    """
    invalid_reason = first_matching_label(
        {
            "incomplete": "uid IS NULL OR ts_ms IS NULL",
            "unknown_action": f"action IS NULL OR action NOT IN {ACTIONS}",
        }
    )
    projected = actions.selectExpr(
        "action_id", "uid", "action", "category", "unix_millis(ts) AS ts_ms"
    )
    derived_cols = {"fault": invalid_reason, "minute": period_index("ts_ms", MINUTE_MS)}
    bursts = (
        projected.withColumns(derived_cols)
        .filter("fault IS NULL")
        .groupBy("uid", "minute")
        .agg(expr(f"count(DISTINCT action_id) > {max_per_minute} AS is_burst"))
        .filter("is_burst")
    )
    deduplicated = (
        projected.groupBy(*projected.columns)
        .agg(expr("count(*) AS copies"))
        .withColumns(derived_cols)
    )
    return deduplicated.join(
        broadcast_if_small(bursts), ["uid", "minute"], "left"
    ).selectExpr(
        "action_id",
        "uid",
        "action",
        "category",
        "ts_ms",
        "copies",
        "coalesce(fault, IF(is_burst, 'burst', 'ok')) AS status",
    )


def clean_actions(actions: DataFrame) -> DataFrame:
    """Return the distinct actions that are complete, of a known type and not part of a burst."""
    return classify_actions(actions).filter("status = 'ok'").drop("copies", "status")


def build_activity_windows(
    actions: DataFrame,
    window_ms: int = SURGE_WINDOW_MS,
    max_lateness_ms: int | None = None,
) -> DataFrame:
    """Count distinct ``actions`` per user and window, with the prior window's ``previous_actions``.

    Actions are counted in spans of a few windows plus the preceding one, so a stream needs no
    self-join, and only the actions where two spans overlap are shuffled and stored twice.
    ``max_lateness_ms`` sets a watermark, so a stream evicts old window state and drops late data.
    """
    valid_actions = actions.filter("uid IS NOT NULL AND ts IS NOT NULL").select(
        "action_id", "uid", "ts"
    )
    if max_lateness_ms is not None:
        valid_actions = valid_actions.withWatermark(
            "ts", f"{max_lateness_ms} milliseconds"
        )
    span_ms = WINDOWS_PER_SPAN * window_ms
    spans = window(
        "ts", f"{window_ms + span_ms} milliseconds", f"{span_ms} milliseconds"
    )
    # window_time is a smaller grouping key than the window struct and also carries the watermark.
    span_event_time = window_time("window").alias("last_instant")
    window_index = expr(
        f"(unix_millis(ts) - unix_millis(window.start)) div {window_ms} AS place"
    )
    window_indices = range(WINDOWS_PER_SPAN + 1)
    counts = (
        valid_actions.distinct()
        .select("uid", "ts", spans)
        .select("uid", span_event_time, window_index)
        .groupBy("uid", "last_instant")
        .agg(*(expr(f"count_if(place = {n}) AS count_{n}") for n in window_indices))
        .withColumn("first_end", unix_millis("last_instant") + 1 - span_ms)
    )
    stack_args = ", ".join(
        f"first_end + {n * window_ms}, count_{n}, count_{n - 1}"
        for n in window_indices[1:]
    )
    return counts.selectExpr(
        "uid",
        f"stack({WINDOWS_PER_SPAN}, {stack_args}) AS (window_end, actions, previous_actions)",
    ).filter("actions > 0 OR previous_actions > 0")
