"""Jobs that archive, purge, export, quarantine and audit the raw topics."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tagloom.operators.broadcasts import broadcast_if_small
from tagloom.operators.statistics import take_smallest
from tagloom.periods import Lookback
from tagloom.plans import changes, feeds, purge
from tagloom.session import default_settings, materialize, run_concurrently, store
from tagloom.shop import RECORD_TOPICS, Shop
from tagloom.sources.csv import export_csv
from tagloom.sources.inputs import Inputs, Source, read_raw_table, read_table
from tagloom.sources.outputs import Outputs, Target
from tagloom.sources.records import write_records
from tagloom.sources.schemas import JSON_TOPICS

MAX_EXPORT_ROWS = 99_999

# Allow more concurrent writers than purge outcomes, so Spark skips sorting by partition column.
_UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


def raw_topic_archive(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    day: date | None = None,
    with_records: bool = False,
) -> DataFrame:
    """Archive both raw topics, partitioned by arrival day, and return a summary of the archive.

    Only partitions written by this run are overwritten; ``day`` limits the run to a single day.
    ``with_records`` also writes the parsed records, so downstream jobs need not parse them again.
    """
    shop = Shop(spark, source)
    outputs = Outputs.of(spark, target)
    day_filter = "true" if day is None else Lookback.only(day).holds("ingest_ms")
    topic_dfs = {name: shop.table(name).filter(day_filter) for name in JSON_TOPICS}
    if with_records:
        for record_type, topic in RECORD_TOPICS.items():
            records_df = shop.parsed(record_type, topic_dfs[topic])
            if "ingest_ms" not in records_df.columns:
                records_df = records_df.join(
                    topic_dfs[topic].select("seq", "ingest_ms"), "seq"
                )
            write_records(outputs, record_type, records_df, JSON_TOPICS[topic])
    partition_cols = ["topic", "arrival_day"]
    archive_df = feeds.build_archive_rows(topic_dfs).hint("rebalance", *partition_cols)
    return feeds.summarize_archive(
        outputs.write_partitions("archive", archive_df, partition_cols)
    )


def deleted_user_purge(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Copy the raw tables without deleted users' rows, and report purged and retained row counts.

    Copies are written under ``purged`` with their original table names; the inputs are not
    modified. Rows of reactivated users and rows with no user id are retained.
    """
    shop = Shop(spark, source)
    outputs = Outputs.of(spark, target)
    deleted_users_df = broadcast_if_small(purge.find_deleted_users(shop.user_changes))

    def purge_table(name: str) -> DataFrame:
        raw_df = read_raw_table(spark, source, name)
        marked_df = store(
            purge.mark_rows_for_purge(raw_df, name, deleted_users_df),
            partition_by=["outcome"],
        )
        retained_df = outputs.write(
            f"purged/{name}.parquet", purge.select_retained_rows(marked_df)
        )
        return purge.build_purge_report_entries(name, marked_df, retained_df)

    tasks = (partial(purge_table, name) for name in purge.PERSONAL_DATA_TABLES)
    with default_settings(spark, _UNSORTED_WRITES):
        entries_df = reduce(
            lambda acc, df: acc.union(df), run_concurrently(spark, *tasks)
        )
    # Materialize the counts now, as the tables may be overwritten before the report is read.
    return materialize(purge.report(entries_df))


def raw_csv_export(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    max_rows: int = MAX_EXPORT_ROWS,
) -> DataFrame:
    """Export the earliest page log rows to a single CSV file and return the file's contents."""
    outputs = Outputs.of(spark, target)
    page_log_df = read_table(spark, Inputs.of(source).in_arrival_order(), "page_log")
    exported_df = export_csv(
        outputs, "page_log", take_smallest(page_log_df, "seq", max_rows)
    )
    outputs.log("raw_csv_export", rows=exported_df.count())
    return exported_df


def message_quarantine(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Quarantine unprocessable messages for repair, partitioned by topic and rejection reason."""
    shop = Shop(spark, source)
    # Rejected rows are few and spread across all tasks, so rebalance to avoid many small files.
    rejected_df = feeds.find_rejected_messages(shop.feed, shop.log).hint(
        "rebalance", "topic", "reason"
    )
    return Outputs.of(spark, target).write(
        "quarantine", rejected_df, ["topic", "reason"]
    )


def late_message_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how many messages per topic exceed the streaming jobs' allowed lateness."""
    shop = Shop(spark, Inputs.of(source).in_arrival_order())
    return feeds.compute_daily_lateness({"cdc_feed": shop.feed, "page_log": shop.log})


def schema_change_log(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Extract schema change events from the CDC feed and write them as a per-table history."""
    history_df = changes.schema_changes(read_table(spark, source, "cdc_feed"))
    return Outputs.of(spark, target).write("schema_changes", history_df)


def payload_field_drift(spark: SparkSession, source: Source) -> DataFrame:
    """List the payload fields observed for each CDC table and when each was first seen."""
    return changes.summarize_field_usage(Shop(spark, source).feed)
