"""Unit normalization and validation of heights and weights, and weight tag candidates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, timestamp_millis, when

from tagloom.functions.columns import (
    with_pushdown_barrier,
    first_matching_label,
    map_lookup,
)
from tagloom.functions.text import to_number
from tagloom.functions.units import (
    CM_PER_UNIT,
    HEIGHT_RANGE_CM,
    KG_PER_MEASURED_UNIT,
    WEIGHT_RANGE_KG,
    unit_conversion_factor,
)
from tagloom.periods import midnight_ms

# Dummy values that users enter to get past a required form field.
PLACEHOLDER_HEIGHTS = (111, 123, 222)

# Weight sources in descending priority. Unlisted sources share the lowest priority.
WEIGHT_SOURCES = ("device", "order")

# Sort key for a user's records; the highest-ranking record determines the tag.
RECORD_ORDER = ("priority", "ts_ms", "seq")


def classify_measurements(
    measurements: DataFrame, placeholder_heights: Sequence[int] = PLACEHOLDER_HEIGHTS
) -> DataFrame:
    """Convert heights and weights to an exact ``amount`` in cm or kg and add a validation ``status``.

    Stateless, so it supports both batch and streaming input. Duplicates are not removed.
    """
    is_height = expr("kind = 'height'")
    factor = when(is_height, unit_conversion_factor("unit", CM_PER_UNIT)).otherwise(
        unit_conversion_factor("unit", KG_PER_MEASURED_UNIT)
    )
    amount = col("amount")
    status = first_matching_label(
        {
            "incomplete": "uid IS NULL OR ts IS NULL",
            "not_numeric": "number IS NULL",
            "unknown_unit": "amount IS NULL",
            "out_of_range": ~when(
                is_height, amount.between(*HEIGHT_RANGE_CM)
            ).otherwise(amount.between(*WEIGHT_RANGE_KG)),
            "not_integer": "kind = 'height' AND amount % 1 != 0",
            "special_number": is_height & amount.isin(*placeholder_heights),
        },
        otherwise="ok",
    )
    return (
        measurements.filter("kind IN ('height', 'weight')")
        .select("*", with_pushdown_barrier(number=to_number("value")))
        .select("*", with_pushdown_barrier(amount=col("number") * factor))
        .withColumn("status", status)
        .selectExpr(
            "seq",
            "uid",
            "kind",
            "source",
            "unix_millis(ts) AS ts_ms",
            "amount",
            "status",
        )
    )


def dedupe_measurements(
    measurements: DataFrame, placeholder_heights: Sequence[int] = PLACEHOLDER_HEIGHTS
) -> DataFrame:
    """Classify and deduplicate heights and weights, casting ``amount`` to double."""
    classified = classify_measurements(measurements, placeholder_heights)
    return classified.withColumn("amount", col("amount").cast("double")).distinct()


def filter_usable_records(
    measurements: DataFrame, kind: str, run_date: date | Column
) -> DataFrame:
    """Return the valid records of the given kind that were measured before the run date."""
    is_before_run_date = col("ts") < timestamp_millis(midnight_ms(run_date))
    candidates = measurements.filter(col("kind") == kind).filter(is_before_run_date)
    return classify_measurements(candidates).filter("status = 'ok'")


def source_priority(sources: Sequence[str]) -> Column:
    """Return the priority of a record's source: highest for the first listed, 0 if unlisted."""
    priorities = {source: len(sources) - index for index, source in enumerate(sources)}
    return coalesce(map_lookup("source", priorities, "int"), lit(0))


def build_weight_candidates(measurements: DataFrame, run_date: date) -> DataFrame:
    """Return each valid weight as a candidate tag, with the ``RECORD_ORDER`` columns for ranking."""
    return (
        filter_usable_records(measurements, "weight", run_date)
        .withColumn("priority", source_priority(WEIGHT_SOURCES))
        .selectExpr(
            "uid",
            "int(round(amount)) AS weight_kg",
            "source",
            "ts_ms",
            "seq",
            "priority",
        )
    )
