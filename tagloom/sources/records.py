"""Storage for parsed messages, partitioned by event day and arrival day.

Messages are parsed only once. The arrival day lets a nightly run overwrite only its own partitions.
The event day lets a lookback prune the rest of history without missing late-arriving messages.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from tagloom.functions.times import local_date
from tagloom.periods import Lookback
from tagloom.sources import files
from tagloom.sources.inputs import Inputs, filter_by_arrival_day
from tagloom.sources.outputs import Outputs

PARTITION_COLUMNS = ("event_day", "arrival_day")

# Records whose event day is further than this from their arrival day go to the null partition,
# which is never pruned. Otherwise a few bad clocks could create centuries of daily partitions.
MAX_DAYS_APART = 40


def write_records(
    outputs: Outputs, name: str, records: DataFrame, event_ms_col: str
) -> None:
    """Write records, overwriting their event/arrival day partitions. Requires ``ingest_ms``."""
    arrival_day = local_date("ingest_ms")
    event_day = local_date(event_ms_col)
    is_in_range = event_day.between(
        arrival_day - MAX_DAYS_APART, arrival_day + MAX_DAYS_APART
    )
    dated_df = records.withColumns(
        {"event_day": when(is_in_range, event_day), "arrival_day": arrival_day}
    )
    outputs.write_partitions(
        f"records/{name}",
        dated_df.hint("rebalance", *PARTITION_COLUMNS),
        PARTITION_COLUMNS,
    )


def read_records(
    inputs: Inputs,
    topic: str,
    name: str,
    template_df: DataFrame,
    lookback: Lookback | None = None,
) -> DataFrame:
    """Read stored records with the schema of ``template_df``, pruning partitions by lookback."""
    schema = f"{template_df.schema.toDDL()}, event_day date, arrival_day date"
    stored_df = template_df.sparkSession.read.schema(schema).parquet(
        files.join(inputs.records, name)
    )
    records = filter_by_arrival_day(stored_df, inputs, topic)
    if lookback:
        in_lookback = f"datediff(DATE '{lookback.run_date}', event_day) BETWEEN 1 AND {lookback.days}"
        records = records.filter(f"event_day IS NULL OR {in_lookback}")
    return records.drop(*PARTITION_COLUMNS)
