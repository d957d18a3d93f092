"""Duration constants, the default run date and the lookback window for the daily tags."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, unix_date

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Fixed so that reruns produce the same tags. Only continuously running streams use the wall clock.
DEFAULT_RUN_DATE = date(2025, 5, 15)
DEFAULT_YEAR = DEFAULT_RUN_DATE.year
LOOKBACK_DAYS = 30


def epoch_day(day: date) -> int:
    """Return the number of days from 1970-01-01 to ``day``."""
    return (day - date(1970, 1, 1)).days


def midnight_ms(day: date | Column) -> Column:
    """Return the start of a UTC day in epoch milliseconds."""
    return unix_date(lit(day)).cast("long") * DAY_MS


@dataclass(frozen=True)
class Lookback:
    """A window of whole UTC days before a run date, excluding the run date itself."""

    run_date: date = DEFAULT_RUN_DATE
    days: int = LOOKBACK_DAYS

    @classmethod
    def only(cls, day: date) -> "Lookback":
        """Return a lookback window that covers only ``day``."""
        return cls(day + timedelta(days=1), days=1)

    @classmethod
    def spanning(cls, first_run_date: date, last_run_date: date) -> "Lookback":
        """Return the union of the lookback windows of all runs in the inclusive date range."""
        if first_run_date > last_run_date:
            raise ValueError(f"{first_run_date} is after {last_run_date}")
        return cls(last_run_date, LOOKBACK_DAYS + (last_run_date - first_run_date).days)

    @property
    def start_ms(self) -> int:
        """The inclusive start of the window, in epoch milliseconds."""
        return epoch_day(self.run_date - timedelta(days=self.days)) * DAY_MS

    @property
    def end_ms(self) -> int:
        """The exclusive end of the window, in epoch milliseconds."""
        return epoch_day(self.run_date) * DAY_MS

    def holds(self, millis_col: str) -> Column:
        """Return a predicate for whether an epoch-millisecond column falls in the window."""
        return expr(f"{millis_col} >= {self.start_ms} AND {millis_col} < {self.end_ms}")

    def holds_timestamp(self, timestamp_col: str) -> Column:
        """Like :meth:`holds` for a timestamp column, in a form that allows Parquet pushdown."""
        return expr(
            f"{timestamp_col} >= timestamp_millis({self.start_ms})"
            f" AND {timestamp_col} < timestamp_millis({self.end_ms})"
        )
