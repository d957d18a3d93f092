"""Streaming jobs that relay, route and mirror the CDC feed."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tagloom.periods import SECOND_MS
from tagloom.plans import changes
from tagloom.sources import files
from tagloom.sources.inputs import Inputs, Source, read_stream, read_table
from tagloom.sources.outputs import Outputs, Target
from tagloom.streaming.runner import StreamingQueryGroup

RELAY_INTERVAL_MS = 3 * SECOND_MS


def cdc_relay(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    database: str = changes.SHOP_DATABASE,
    table_pattern: str | None = None,
    from_seq: int | None = None,
    from_latest: bool = False,
    interval_ms: int = RELAY_INTERVAL_MS,
    strict: bool = False,
    echo: int = 0,
    follow: bool = False,
) -> DataFrame:
    """Relay one database's CDC feed, including schema changes, to a durable topic.

    The relay starts at ``from_seq``, or at the earliest message by default. With ``from_latest``,
    it skips the messages that existed when it was first started. With ``strict``, a malformed
    message fails the job.
    """
    inputs = Inputs.of(source).in_arrival_order(from_latest or from_seq is not None)
    outputs = Outputs.of(spark, target)
    feed = read_stream(spark, inputs, "cdc_feed")
    if from_latest:
        from_seq = _get_or_init_start_seq(inputs, outputs)
    if from_seq is not None:
        feed = feed.filter(f"seq >= {from_seq}")
    messages = changes.filter_relay_messages(feed, database, table_pattern, strict)
    topic = outputs.topic("changes", messages.schema)
    with StreamingQueryGroup(outputs, follow) as queries:
        queries.start("cdc_relay", topic.stream_writer(messages), interval_ms)
        queries.echo("cdc_relay", messages, echo)
    return topic.read(spark).drop("ingest_ms")


def _get_or_init_start_seq(inputs: Inputs, outputs: Outputs) -> int | None:
    """Return the starting ``seq``, persisted once so that a restart does not skip new messages."""
    spark = outputs.spark
    start_seq_path = outputs.path("progress", "cdc_relay_start.json")
    if not files.exists(spark, start_seq_path):
        start_seq = (
            read_table(spark, inputs, "cdc_feed").agg(F.max("seq") + 1).first()[0]
        )
        files.write_text(spark, start_seq_path, json.dumps(start_seq))
    return json.loads(files.read_text(spark, start_seq_path))


def cdc_router(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    strict: bool = False,
    echo: int = 0,
    follow: bool = False,
) -> DataFrame:
    """Route the CDC feed to the main user topic, a side topic and a dead-letter topic.

    A single write covers all three, so each message goes to exactly one of them. With ``strict``,
    a malformed message fails the job instead of being rejected.
    """
    outputs = Outputs.of(spark, target)
    messages = changes.routed(read_stream(spark, source, "cdc_feed"), strict)
    topics = outputs.topic("routed", messages.schema, changes.ROUTES)
    with StreamingQueryGroup(outputs, follow) as queries:
        queries.start("cdc_router", topics.stream_writer(messages), RELAY_INTERVAL_MS)
        queries.echo("cdc_router", messages, echo)
    return topics.read(spark).drop("ingest_ms")


def cdc_table_mirror(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    database: str = changes.SHOP_DATABASE,
    follow: bool = False,
) -> DataFrame:
    """Maintain an up-to-date replica of every captured table, each in its own partition.

    Deletes are kept as tombstones (null ``image``), so that a late, older upsert cannot undo them.
    """
    outputs = Outputs.of(spark, target)
    # Table names come from the data, so sanitize them. Altered names get a hash to stay unique.
    safe_name = "left(regexp_replace(table_name, '[^a-z0-9_]', '_'), 100)"
    partition_value = expr(
        f"IF({safe_name} = table_name, table_name, {safe_name} || '-' || md5(table_name))"
    )
    feed = read_stream(spark, source, "cdc_feed")
    row_changes = changes.extract_row_changes(feed, database).withColumn(
        "copy_of", partition_value
    )
    mirror = outputs.keyed_table(
        "mirror",
        row_changes.schema,
        ["table_name", "row_key"],
        ["ts_ms", "seq"],
        ["copy_of"],
    )
    with StreamingQueryGroup(outputs, follow) as queries:
        queries.start(
            "cdc_table_mirror", row_changes.writeStream.foreachBatch(mirror.merge)
        )
    return mirror.read().filter("image IS NOT NULL").drop("copy_of")
