"""File-backed and Kafka-backed message topics with a common interface.

A message is a row with its payload in ``value``. Other columns, such as ``seq``, are metadata.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructField, StructType

from tagloom.functions.columns import typed_literal, create_literal_df
from tagloom.sources import files
from tagloom.sources.batches import BatchTable
from tagloom.sources.schemas import SCHEMAS

VALUE_ONLY_SCHEMA = StructType([StructField("value", StringType())])
MAX_MESSAGE_BYTES = 10 << 20

# Wait for acks from all replicas, and enable idempotence so that retries create no duplicates.
RELIABLE_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.max.request.size": str(MAX_MESSAGE_BYTES + (64 << 10)),
}

# Fallback expression for each column when a Kafka record has no header with that name. The derived
# ``seq`` is unique within a topic and monotonically increasing within a partition.
_RECORD_FIELDS = {
    "value": "value",
    "msg_key": "key",
    "topic": "topic",
    "seq": "shiftleft(offset, 16) + partition",
    "ingest_ms": "unix_millis(timestamp)",
}
_ORDERED_SEQ_SQL = f"""IF(partition = 0, {_RECORD_FIELDS["seq"]},
    raise_error('this job needs a seq header on a topic with several partitions'))"""


@dataclass(frozen=True)
class FolderTopic:
    """A file-backed topic with exactly-once writes.

    Value-only messages are stored as text lines and all others as Parquet. Messages with a
    ``route`` column are partitioned by route.
    """

    path: str
    schema: StructType = VALUE_ONLY_SCHEMA

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream of messages."""
        writer = messages.writeStream.format(self._file_format).option(
            "path", self.path
        )
        return writer.partitionBy(*self._subfolders)

    def publish(self, messages: DataFrame, batch: int) -> None:
        """Append a batch of messages idempotently: republishing the same batch is a no-op."""
        self._batches(messages.sparkSession).write(batch, messages)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all committed messages."""
        if files.exists(spark, files.join(self.path, "_spark_metadata")):
            messages = (
                spark.read.format(self._file_format).schema(self.schema).load(self.path)
            )
        else:
            messages = self._batches(spark).read()
        return messages.selectExpr(*self.schema.names)

    @property
    def _file_format(self) -> str:
        return "text" if self.schema.names == VALUE_ONLY_SCHEMA.names else "parquet"

    @property
    def _subfolders(self) -> list[str]:
        return ["route"] if "route" in self.schema.names else []

    def _batches(self, spark: SparkSession) -> BatchTable:
        return BatchTable(
            spark, self.path, self.schema, self._subfolders, self._file_format
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once writes. Requires Spark's Kafka connector on the classpath.

    Messages with a ``route`` column go to the topic of that name; ``name`` is then a
    comma-separated list of those topics. ``options`` are passed through to the connector.

    Kafka does not guarantee ordering across partitions. If ``arrival_order`` is set, records
    outside partition 0 must therefore have a ``seq`` header, or the job fails.
    """

    servers: str
    name: str
    schema: StructType = VALUE_ONLY_SCHEMA
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    arrival_order: bool = False

    @property
    def read_options(self) -> dict[str, str]:
        """Connector options for reading, by default from the earliest offset."""
        defaults = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    @property
    def write_options(self) -> dict[str, str]:
        """Connector options for writing."""
        return {
            "kafka.bootstrap.servers": self.servers,
            **RELIABLE_PRODUCER_OPTIONS,
            **self.options,
        }

    def to_records(self, messages: DataFrame) -> DataFrame:
        """Convert messages to Kafka records, with columns other than ``value`` as headers."""
        topic = col("route") if "route" in messages.columns else lit(self.name)
        headers_sql = ", ".join(
            f"struct('{name}' AS key, CAST(CAST(`{name}` AS STRING) AS BINARY) AS value)"
            for name in messages.columns
            if name != "value"
        )
        headers = expr(
            f"CAST(array({headers_sql}) AS ARRAY<STRUCT<key: STRING, value: BINARY>>)"
        )
        return messages.select(topic.alias("topic"), "value", headers.alias("headers"))

    def from_records(self, records: DataFrame) -> DataFrame:
        """Convert Kafka records to messages. A null payload becomes a null ``value``."""
        columns = []
        fallbacks = _RECORD_FIELDS | (
            {"seq": _ORDERED_SEQ_SQL} if self.arrival_order else {}
        )
        for column in self.schema:
            header = (
                f"get(filter(headers, header -> header.key = '{column.name}'), 0).value"
            )
            fallback = fallbacks.get(column.name, "NULL")
            as_string = (
                f"coalesce(CAST({header} AS STRING), CAST({fallback} AS STRING))"
            )
            columns.append(
                f"try_cast({as_string} AS {column.dataType.simpleString()}) {column.name}"
            )
        return records.selectExpr(*columns)

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream of messages."""
        return (
            self.to_records(messages)
            .writeStream.format("kafka")
            .options(**self.write_options)
        )

    def publish(self, messages: DataFrame, batch: int) -> None:
        """Append a batch of messages. Kafka does not deduplicate a republished batch."""
        self.to_records(messages).write.format("kafka").options(
            **self.write_options
        ).save()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages that the topic retains."""
        return self.from_records(
            spark.read.format("kafka").options(**self.read_options).load()
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream."""
        records = spark.readStream.format("kafka").options(**self.read_options).load()
        return self.from_records(records)


Topic = FolderTopic | KafkaTopic


def create_inline_messages(
    spark: SparkSession, values: Sequence[str | None]
) -> DataFrame:
    """Create a small DataFrame of literal messages, with ``seq`` from 1, for testing a plan."""
    rows = [
        {"seq": seq, "ingest_ms": 0, "value": value}
        for seq, value in enumerate(values, 1)
    ]
    return create_literal_df(
        spark, typed_literal(rows, f"array<struct<{SCHEMAS['cdc_feed']}>>")
    )
