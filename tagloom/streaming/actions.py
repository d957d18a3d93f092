"""Streaming job that raises alerts on sudden surges in user activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tagloom.plans import actions
from tagloom.sources.inputs import Source, read_stream
from tagloom.sources.outputs import Outputs, Target
from tagloom.streaming.runner import StreamingQueryGroup, foreach_batch_writer

MIN_SURGE_ACTIONS = 20
SURGE_FACTOR = 5


def activity_burst_stream(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    min_actions: int = MIN_SURGE_ACTIONS,
    factor: int = SURGE_FACTOR,
    max_lateness_ms: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain a table of the two-minute windows in which a user's activity surged.

    A late action is counted in its event-time window and may raise or retract an alert. This
    requires keeping state for every action, unless ``max_lateness_ms`` limits the allowed lateness.
    """
    outputs = Outputs.of(spark, target)
    stream = read_stream(spark, source, "user_actions")
    windows = actions.build_activity_windows(stream, max_lateness_ms=max_lateness_ms)
    # Counts only increase, so a window that has been stored once always passes this filter.
    candidate_windows = windows.filter(f"actions >= {min_actions}").withColumn(
        "alert", expr(f"actions > {factor} * previous_actions")
    )
    alerts = outputs.keyed_table(
        "activity_alerts",
        candidate_windows.schema,
        ["uid", "window_end"],
        ["actions", "previous_actions"],
    )
    with StreamingQueryGroup(outputs, follow) as queries:
        queries.start(
            "activity_alerts",
            foreach_batch_writer(candidate_windows, alerts.merge, mode="update"),
        )
    return alerts.read().filter("alert").drop("alert")
