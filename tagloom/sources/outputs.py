"""The output directory that holds a job's tables, topics, streaming checkpoints and run log."""

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from os import PathLike
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tagloom.session import get_shared_dir
from tagloom.sources import files
from tagloom.sources.batches import BatchTable, KeyedTable
from tagloom.sources.topics import VALUE_ONLY_SCHEMA, FolderTopic, KafkaTopic, Topic

logger = logging.getLogger("tagloom")


@dataclass(frozen=True)
class Outputs:
    """A job's output directory. Each table has its own subdirectory, so jobs can share a root.

    If ``kafka_servers`` is set, topics are written to Kafka and everything else to the directory.
    """

    spark: SparkSession
    folder: str
    kafka_servers: str | None = None
    kafka_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, spark: SparkSession, target: "Target") -> "Outputs":
        """Resolve a target to ``Outputs``, defaulting to a new path under the shared directory."""
        if isinstance(target, Outputs):
            return target
        if target is None:
            target = files.join(get_shared_dir(spark), f"tagloom-{uuid.uuid4().hex}")
        return cls(spark, str(target))

    def path(self, *parts: str) -> str:
        """Return a path under the output directory."""
        return files.join(self.folder, *parts)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a whole table and read it back."""
        return self._overwrite(self.path(name), df, partition_by, "static")

    def write_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        """Overwrite only the partitions present in ``df`` and read back the whole table."""
        return self._overwrite(self.path(name), df, partition_by, "dynamic")

    def write_for_date(self, name: str, df: DataFrame, run_date: date) -> DataFrame:
        """Overwrite one ``run_date`` partition, even if ``df`` is empty, and read it back."""
        return self._overwrite(
            self.path(name, f"run_date={run_date}"), df, (), "static"
        )

    def write_apart(self, name: str, df: DataFrame, accept_condition: str) -> DataFrame:
        """Write accepted and rejected rows to separate partitions in one pass.

        ``accept_condition`` is a SQL predicate. Returns the stored table with its ``outcome``
        column.
        """
        outcome = expr(f"IF({accept_condition}, 'accepted', 'rejected')")
        return self.write(name, df.withColumn("outcome", outcome), ["outcome"])

    def set_faults_aside(self, name: str, validated_df: DataFrame) -> DataFrame:
        """Write all records, quarantining those with a ``fault``, and return the valid ones.

        Rejected records keep their raw message so that they can be repaired.
        """
        df = validated_df.withColumn("value", expr("IF(fault IS NULL, NULL, value)"))
        stored_df = self.write_apart(name, df, "fault IS NULL")
        return stored_df.filter("outcome = 'accepted'").drop(
            "fault", "value", "outcome"
        )

    def batch_table(self, name: str, schema: StructType) -> BatchTable:
        """Return a table that is appended to in numbered batches."""
        return BatchTable(self.spark, self.path(name), schema)

    def keyed_table(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        order_by: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> KeyedTable:
        """Return a table that holds one row per key and is updated by upserts."""
        batch_table = BatchTable(self.spark, self.path(name), schema, partition_by)
        return KeyedTable(batch_table, keys, order_by)

    def topic(
        self,
        name: str,
        schema: StructType = VALUE_ONLY_SCHEMA,
        routes: Sequence[str] = (),
    ) -> Topic:
        """Return an output topic, or a group of topics if messages are split across ``routes``."""
        if self.kafka_servers is None:
            return FolderTopic(self.path("topics", name), schema)
        return KafkaTopic(
            self.kafka_servers, ",".join(routes) or name, schema, self.kafka_options
        )

    def log(self, job: str, **details: Any) -> None:
        """Add an entry to the run log, which holds one small JSON file per entry."""
        now = datetime.now(UTC)
        entry = json.dumps(
            {"job": job, "at": now, **details}, ensure_ascii=False, default=str
        )
        logger.info("%s", entry)
        file_name = f"{now:%Y%m%dT%H%M%S}-{job}-{uuid.uuid4().hex[:8]}.json"
        files.write_text(self.spark, self.path("run_log", file_name), entry + "\n")

    def _overwrite(
        self, path: str, df: DataFrame, partition_by: Sequence[str], overwrite_mode: str
    ) -> DataFrame:
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).selectExpr(*df.columns)


Target = str | PathLike | Outputs | None
