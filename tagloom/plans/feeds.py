"""Data quality monitoring for raw topics: rejected messages, late messages and daily volumes."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, try_subtract

from tagloom.functions.columns import first_matching_label
from tagloom.functions.times import local_date
from tagloom.operators.messages import is_object_field, long, parse_messages, text
from tagloom.operators.timeline import RunningMax, Timeline
from tagloom.periods import SECOND_MS
from tagloom.plans import orders, user_tags
from tagloom.plans.changes import ENVELOPE_ERROR_RULES, parse_changes
from tagloom.plans.page_log import EVENT_ERROR_RULES, parse_log
from tagloom.sources.schemas import JSON_TOPICS

_BLANK_ERROR_RULES = {"null_payload": "value IS NULL", "empty": "trim(value) = ''"}


def union_topics(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Union the topics' DataFrames, adding a leading ``topic`` column with each topic's name."""
    topic_dfs = (
        df.selectExpr(f"'{name}' AS topic", "*") for name, df in topics.items()
    )
    return reduce(lambda acc, df: acc.unionByName(df), topic_dfs)


def find_rejected_messages(feed: DataFrame, page_log: DataFrame) -> DataFrame:
    """Return the invalid CDC and page log messages with their rejection ``reason``."""
    changes = parse_changes(feed, has_source=is_object_field("source"))
    page_events = parse_log(page_log, os=text("common.os"))
    checks_by_topic = {
        "cdc_feed": (changes, ENVELOPE_ERROR_RULES),
        "page_log": (page_events, EVENT_ERROR_RULES),
    }
    return union_topics(
        {
            name: parsed.select(
                "seq",
                first_matching_label(_BLANK_ERROR_RULES | error_rules).alias("reason"),
                "value",
            )
            for name, (parsed, error_rules) in checks_by_topic.items()
        }
    ).filter("reason IS NOT NULL")


def compute_daily_lateness(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize lateness per topic and arrival day, relative to the max event time seen so far."""
    event_times = union_topics(
        {
            name: parse_messages(messages, stated_ms=long(JSON_TOPICS[name]))
            .filter("readable")
            .selectExpr("seq", "ingest_ms", "stated_ms")
            for name, messages in topics.items()
        }
    )
    event_ms = coalesce("stated_ms", "ingest_ms")
    late_counts = (
        expr(
            f"count_if(lateness >= {threshold_ms}) AS late_{threshold_ms // SECOND_MS}s"
        )
        for threshold_ms in (orders.MAX_OUT_OF_ORDER_MS, user_tags.DISORDER_MS)
    )
    return (
        Timeline.of(event_times, ["topic"], ["seq"])
        .running(newest_ms=RunningMax(event_ms))
        .rows.withColumn("lateness", try_subtract("newest_ms", event_ms))
        .groupBy("topic", local_date("ingest_ms").alias("arrival_day"))
        .agg(
            expr("count(*) AS messages"),
            *late_counts,
            expr("max(lateness) AS max_lateness_ms"),
            expr("count_if(stated_ms IS NULL) AS without_time"),
        )
    )


def build_archive_rows(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Return all raw messages with the ``topic`` and ``arrival_day`` partition columns."""
    messages = union_topics(
        {name: df.select("seq", "ingest_ms", "value") for name, df in topics.items()}
    )
    return messages.withColumn("arrival_day", local_date("ingest_ms"))


def summarize_archive(archive: DataFrame) -> DataFrame:
    """Summarize message counts, payload size and ``seq`` range per topic and arrival day."""
    return archive.groupBy("topic", "arrival_day").agg(
        expr("count(*) AS messages"),
        expr("count_if(value IS NULL) AS null_payloads"),
        expr("coalesce(sum(octet_length(value)), 0) AS payload_bytes"),
        expr("min(seq) AS min_seq"),
        expr("max(seq) AS max_seq"),
    )
