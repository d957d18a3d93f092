"""Jobs that clean body measurements and compute weight and height tags."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tagloom.periods import DEFAULT_RUN_DATE, Lookback
from tagloom.plans import heights, measurements, monitoring, service_notes
from tagloom.plans.heights import CHILD_HEIGHTS_BY_AGE, SIZE_CHART, SizeChart
from tagloom.sources.inputs import Inputs, Source, read_table
from tagloom.sources.outputs import Outputs, Target

_TABLE = "body_measurements"


def measurement_cleaning(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    placeholder_heights: Sequence[int] = measurements.PLACEHOLDER_HEIGHTS,
) -> DataFrame:
    """Normalize heights and weights to cm and kg, and write valid and invalid rows separately."""
    measurements_df = read_table(spark, source, _TABLE)
    classified_df = measurements.dedupe_measurements(
        measurements_df, placeholder_heights
    )
    written_df = Outputs.of(spark, target).write_apart(
        "measurements", classified_df, "status = 'ok'"
    )
    return written_df.drop("outcome")


def measurement_drift_alerts(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    max_shift: float = monitoring.MAX_SHIFT,
    min_records: int = monitoring.MIN_SHIFT_RECORDS,
    max_rejected_rise: float = monitoring.MAX_REJECTED_RISE,
) -> DataFrame:
    """Flag days on which a source's values shift or rejections rise, e.g. after a unit change."""
    classified_df = measurements.dedupe_measurements(read_table(spark, source, _TABLE))
    drift_df = monitoring.measurement_drift(
        classified_df, max_shift, min_records, max_rejected_rise
    )
    return Outputs.of(spark, target).write("measurement_drift", drift_df)


def weight_tag_daily(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    from_seq: int | None = None,
) -> DataFrame:
    """Upsert weight tags, keeping each user's latest weight from their highest-priority source.

    Set ``from_seq`` to skip earlier records in a nightly incremental load. The merge is
    idempotent, so loads may overlap or be rerun.
    """
    batch_df = read_table(
        spark, Inputs.of(source).in_arrival_order(from_seq is not None), _TABLE
    )
    if from_seq is not None:
        batch_df = batch_df.filter(f"seq >= {from_seq}")
    candidates_df = measurements.build_weight_candidates(batch_df, run_date)
    table = Outputs.of(spark, target).keyed_table(
        "weight_tags", candidates_df.schema, ["uid"], measurements.RECORD_ORDER
    )
    table.merge(candidates_df)
    return table.read().drop("priority")


def height_tag_daily(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    chart: SizeChart = SIZE_CHART,
    with_service_notes: bool = False,
    with_chats: bool = False,
) -> DataFrame:
    """Resolve one height per user from multiple sources, falling back to a size-based estimate.

    ``with_service_notes`` includes self-reported heights from customer service notes, and
    ``with_chats`` includes those from both notes and chats.
    """
    measurements_df = read_table(spark, source, _TABLE)
    if with_service_notes or with_chats:
        reported_df = height_from_service_text(spark, source, with_chats=with_chats)
        measurements_df = measurements_df.unionByName(
            service_notes.to_measurements(reported_df)
        )
    tags_df = heights.height_tags(measurements_df, run_date, chart)
    return Outputs.of(spark, target).write_for_date("height_tags", tags_df, run_date)


def height_from_sizes(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    chart: SizeChart = SIZE_CHART,
) -> DataFrame:
    """Estimate each user's height from their most recently selected clothing or shoe size."""
    return heights.infer_heights_from_sizes(
        read_table(spark, source, _TABLE), Lookback(run_date), chart
    )


def height_from_service_text(
    spark: SparkSession, source: Source, *, with_chats: bool = False
) -> DataFrame:
    """Extract self-reported heights from customer service notes, one per note.

    ``with_chats`` also reads customer messages from ``service_chats``.
    """
    chats_df = read_table(spark, source, "service_chats") if with_chats else None
    notes_df = service_notes.select_user_notes(
        read_table(spark, source, _TABLE), chats_df
    )
    return service_notes.extract_stated_heights(notes_df)


def child_height_estimate(
    spark: SparkSession,
    source: Source,
    *,
    heights_by_age: Sequence[int] = CHILD_HEIGHTS_BY_AGE,
) -> DataFrame:
    """Estimate the child's height for mother-and-baby shoppers from median heights by age."""
    actions_df = read_table(spark, source, "user_actions")
    return heights.estimate_child_heights(
        read_table(spark, source, _TABLE), actions_df, heights_by_age
    )


def size_chart_refit(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Refit the size chart on users with both a measured height and selected sizes."""
    measurements_df = read_table(spark, source, _TABLE)
    chart = heights.refit_size_chart(
        measurements_df, heights.compute_measured_heights(measurements_df, run_date)
    )
    return Outputs.of(spark, target).write_for_date("size_chart", chart, run_date)
