"""Streaming job that keeps height tags up to date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_add

from tagloom.functions.times import today
from tagloom.periods import DEFAULT_RUN_DATE
from tagloom.plans import heights
from tagloom.sources.inputs import Inputs, Source, read_stream
from tagloom.sources.outputs import Outputs, Target
from tagloom.streaming.runner import (
    StreamingQueryGroup,
    foreach_batch_writer,
    make_upsert_handler,
)

_TAG_COLUMNS = ("uid", "height_cm", "method", "records")


def height_tag_stream(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    database_table: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Update the stored height tags as measurements from before the run date arrive, in any order.

    Each stored tag includes a fixed-size summary of the user's records, so new records are merged
    incrementally without rereading earlier ones. With ``follow``, the run date is always tomorrow,
    so that today's measurements are included. With ``database_table``, each micro-batch also
    upserts its users' rows into that table.
    """
    outputs = Outputs.of(spark, target)
    cutoff_date = date_add(today(), 1) if follow else run_date
    stream = heights.build_height_summaries(
        read_stream(spark, source, "body_measurements"), cutoff_date
    )
    schema = heights.with_measured_height(stream).schema
    table = outputs.keyed_table("live_height_tags", schema, ["uid"], ["records"])
    upsert = make_upsert_handler(table, Inputs.of(source), database_table, _TAG_COLUMNS)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_df = table.look_up(batch_df, before=batch_id).select(*batch_df.columns)
        summaries = heights.merge_height_summaries(batch_df.unionByName(stored_df))
        upsert(heights.with_measured_height(summaries), batch_id)

    with StreamingQueryGroup(outputs, follow) as queries:
        queries.start("height_tags", foreach_batch_writer(stream, merge_batch))
    return table.read().select(*_TAG_COLUMNS)
