"""Jobs that clean user actions and monitor their volume."""

from pyspark.sql import DataFrame, SparkSession

from tagloom.plans import actions, monitoring
from tagloom.sources.inputs import Source, read_table
from tagloom.sources.outputs import Outputs, Target


def action_cleaning(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    max_per_minute: int = actions.MAX_ACTIONS_PER_MINUTE,
) -> DataFrame:
    """Deduplicate actions and write valid ones separately from incomplete and bot actions."""
    classified_df = actions.classify_actions(
        read_table(spark, source, "user_actions"), max_per_minute
    )
    return (
        Outputs.of(spark, target)
        .write_apart("actions", classified_df, "status = 'ok'")
        .drop("outcome")
    )


def behavior_drift_alerts(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    max_deviations: float = monitoring.MAX_DEVIATIONS,
) -> DataFrame:
    """Flag days on which an action's volume spikes or drops relative to the previous week."""
    drift_df = monitoring.action_drift(
        read_table(spark, source, "user_actions"), max_deviations
    )
    return Outputs.of(spark, target).write("action_drift", drift_df)
