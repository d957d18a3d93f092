"""Derive dates, hours and windows from epoch milliseconds.

These functions are independent of the session time zone and tolerate out-of-range values:
timestamps come from message payloads, and one bad message must not fail a job.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    current_timestamp,
    date_from_unix_date,
    from_utc_timestamp,
    get,
    lit,
    pmod,
    timestamp_millis,
    try_multiply,
    unix_millis,
    when,
)

from tagloom.functions.columns import ColumnOrName, as_column, typed_literal
from tagloom.periods import DAY_MS, HOUR_MS

UTC = "UTC"

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
MIN_TIMESTAMP_MS = -62_135_596_800_000
MAX_TIMESTAMP_MS = 253_402_300_799_999

# Hour ranges of the time-of-day slots: pre-dawn, early morning, morning, noon, afternoon,
# evening and night.
TIME_SLOTS = {
    "凌晨": range(0, 6),
    "早晨": range(6, 9),
    "上午": range(9, 12),
    "中午": range(12, 14),
    "下午": range(14, 18),
    "晚上": range(18, 22),
    "夜间": range(22, 24),
}


def period_index(millis: ColumnOrName, length_ms: int) -> Column:
    """Return the index of the epoch-aligned period containing a timestamp; negative before 1970."""
    millis = as_column(millis)
    length = lit(length_ms)
    return call_function("div", millis, length) - (millis % length < 0).cast("long")


def window_end(millis: ColumnOrName, length_ms: int) -> Column:
    """Return the exclusive end of the epoch-aligned tumbling window containing a timestamp."""
    return try_multiply(period_index(millis, length_ms) + 1, lit(length_ms))


def to_timestamp(millis: ColumnOrName, earliest_ms: int = MIN_TIMESTAMP_MS) -> Column:
    """Convert epoch milliseconds to a timestamp, clamped to ``[earliest_ms, MAX_TIMESTAMP_MS]``."""
    millis = as_column(millis)
    clamped = when(millis < earliest_ms, earliest_ms).when(
        millis > MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS
    )
    return timestamp_millis(clamped.otherwise(millis))


def _to_local_millis(millis: ColumnOrName, time_zone: str) -> Column:
    if time_zone == UTC:
        return as_column(millis)
    return unix_millis(from_utc_timestamp(to_timestamp(millis), time_zone))


def local_date(millis: ColumnOrName, time_zone: str = UTC) -> Column:
    """Return the calendar date of a timestamp in the given time zone."""
    epoch_days = period_index(_to_local_millis(millis, time_zone), DAY_MS)
    return date_from_unix_date(epoch_days.try_cast("int"))


def local_hour(millis: ColumnOrName, time_zone: str = UTC) -> Column:
    """Return the hour (0 to 23) of a timestamp in the given time zone."""
    return (pmod(_to_local_millis(millis, time_zone), lit(DAY_MS)) / HOUR_MS).cast(
        "int"
    )


def time_slot(millis: ColumnOrName, time_zone: str = UTC) -> Column:
    """Return the time-of-day slot of a timestamp in the given time zone."""
    slot_by_hour = [slot for slot, hours in TIME_SLOTS.items() for _ in hours]
    return get(
        typed_literal(slot_by_hour, "array<string>"), local_hour(millis, time_zone)
    )


def today(time_zone: str = UTC) -> Column:
    """Return the current date. A retried micro-batch gets the date of its first attempt."""
    return local_date(unix_millis(current_timestamp()), time_zone)
