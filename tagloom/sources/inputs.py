"""Batch and streaming readers for the input tables, using their declared schemas."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tagloom.functions.demographics import EPOCH_MILLIS, BirthdayFormat
from tagloom.periods import DAY_MS, epoch_day
from tagloom.sources import files
from tagloom.sources.database import Database
from tagloom.sources.schemas import DIMENSION_TABLES, JSON_TOPICS, SCHEMAS
from tagloom.sources.topics import KafkaTopic

# Spark's minimum file split size is far larger than the amount of compressed JSON needed to keep
# a core busy parsing.
_MIN_SCAN_BYTES = 4 << 20
_PARSE_TASK_BYTES = 256 << 10


@dataclass(frozen=True)
class Inputs:
    """Source configuration for a job's input tables.

    ``folder`` holds each table as ``<name>.parquet``, either a file or a directory. Alternatively,
    ``database`` can provide the product and category dimensions, ``topics`` can map tables to Kafka
    topics, and the ``archive`` written by ``raw_topic_archive`` can provide the two JSON topics to
    batch jobs. ``records`` is the directory of that job's pre-parsed records, which avoids
    parsing the messages again.

    ``since`` maps each topic to the first arrival day that batch jobs read. ``arrived_before`` is
    the exclusive upper bound on the arrival day for batch reads of both JSON topics. ``birthdays``
    is the birthday format used by the CDC feed.

    By default, a stream reads all pending files in one micro-batch, so their order does not matter.
    Set ``files_per_batch`` to process a backlog incrementally; files must then land in ``seq`` order.
    """

    folder: str
    database: Database | None = None
    topics: Mapping[str, KafkaTopic] = field(default_factory=dict)
    archive: str | None = None
    records: str | None = None
    since: Mapping[str, date] = field(default_factory=dict)
    arrived_before: date | None = None
    birthdays: BirthdayFormat = EPOCH_MILLIS
    files_per_batch: int | None = None

    @classmethod
    def of(cls, source: "Source") -> "Inputs":
        """Return ``source`` if it is already an ``Inputs``, or build one from a directory path."""
        return source if isinstance(source, Inputs) else cls(str(source))

    def in_arrival_order(self, enabled: bool = True) -> "Inputs":
        """Return a copy configured for jobs that treat ``seq`` as the topic-wide arrival order."""
        topics = {
            name: replace(topic, arrival_order=enabled)
            for name, topic in self.topics.items()
        }
        return replace(self, topics=topics)

    def required_database(self) -> Database:
        """Return the database, raising ``ValueError`` if none is configured."""
        if self.database is None:
            raise ValueError(
                "writing to a database table needs a database in the connections"
            )
        return self.database

    def path(self, name: str) -> str:
        """Return a table's path in the input directory."""
        return files.join(self.folder, f"{name}.parquet")

    def batch_path(self, name: str) -> str:
        """Return a table's path for batch reads, preferring the archive for JSON topics."""
        if self.archive and name in JSON_TOPICS:
            return files.join(self.archive, f"topic={name}")
        return self.path(name)

    def topic(self, name: str) -> KafkaTopic:
        """Return a table's Kafka topic, configured with the table's declared schema."""
        return replace(self.topics[name], schema=StructType.fromDDL(SCHEMAS[name]))


Source = str | PathLike | Inputs


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    inputs = Inputs.of(source)
    if (
        inputs.database
        and inputs.database.serves_dimensions
        and name in DIMENSION_TABLES
    ):
        return inputs.database.table(spark, name, SCHEMAS[name])
    if name in inputs.topics:
        df = inputs.topic(name).read(spark)
    else:
        df = spark.read.schema(SCHEMAS[name]).parquet(inputs.batch_path(name))
    return _select_declared_columns(filter_by_arrival_day(df, inputs, name), name)


def read_raw_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table from the input directory with its stored schema, for copying it unchanged."""
    return spark.read.option("mergeSchema", True).parquet(Inputs.of(source).path(name))


def filter_by_arrival_day(df: DataFrame, inputs: Inputs, topic: str) -> DataFrame:
    """Filter a topic's rows to the arrival date range configured in ``inputs``."""
    end_date = inputs.arrived_before if topic in JSON_TOPICS else None
    for comparison, day in ((">=", inputs.since.get(topic)), ("<", end_date)):
        if day and "arrival_day" in df.columns:
            df = df.filter(f"arrival_day {comparison} DATE '{day}'")
        elif day:
            df = df.filter(f"ingest_ms {comparison} {epoch_day(day) * DAY_MS}")
    return df


def read_messages(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a JSON topic as a batch DataFrame with enough partitions to parse it in parallel."""
    inputs = Inputs.of(source)
    messages = read_table(spark, source, name)
    return (
        messages
        if name in inputs.topics
        else _repartition_if_small(messages, inputs.batch_path(name))
    )


def read_stream(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read an input table as a streaming DataFrame."""
    inputs = Inputs.of(source)
    if name in inputs.topics:
        return inputs.topic(name).read_stream(spark)
    path = inputs.path(name)
    if files.is_file(spark, path):
        # The streaming file source accepts a directory or a glob, but not a single file path.
        path = files.join(files.escape_glob(inputs.folder), f"{{{name}.parquet}}")
    reader = spark.readStream.schema(SCHEMAS[name])
    if inputs.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", inputs.files_per_batch)
    df = _select_declared_columns(reader.parquet(path), name)
    return _repartition_if_small(df, inputs.path(name)) if name in JSON_TOPICS else df


def _select_declared_columns(df: DataFrame, name: str) -> DataFrame:
    """Drop the columns added by partition discovery, such as an archive's arrival day."""
    return df.selectExpr(*StructType.fromDDL(SCHEMAS[name]).names)


def _repartition_if_small(messages: DataFrame, path: str) -> DataFrame:
    """Repartition a JSON topic only if it is too small to give every core a scan task."""
    spark = messages.sparkSession
    cores = spark.sparkContext.defaultParallelism
    size_threshold = cores * _MIN_SCAN_BYTES // 2
    size = files.size_in_bytes(spark, path, stop_above=size_threshold)
    num_partitions = min(cores, size // _PARSE_TASK_BYTES)
    return (
        messages.repartition(num_partitions, "seq")
        if num_partitions > 1 and size <= size_threshold
        else messages
    )
