"""Tables stored as numbered batches, making writes idempotent and safe to interrupt."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructField, StructType

from tagloom.operators.broadcasts import broadcast_if_small
from tagloom.operators.latest import get_latest_per_key
from tagloom.sources import files

MERGE_FAN_IN = 10

# Keep row groups small, since lookups skip data at row group granularity.
ROW_GROUP_BYTES = 4 << 20

# Limits on key count and length for predicate pushdown. Larger filters would skip little data.
MAX_PUSHED_KEYS = 1000
_MAX_KEY_LENGTH = 200


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from any plan."""
    null_struct = lit(None).cast(schema.toNullable()).alias("row")
    return spark.range(0).select(null_struct).select("row.*").limit(0)


@dataclass(frozen=True)
class BatchTable:
    """A table with one directory per batch. A ``_SUCCESS`` marker commits a batch."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"

    def folder(self, batch: int) -> str:
        """Return the directory of a batch."""
        return files.join(self.path, f"batch={batch}")

    def has(self, batch: int) -> bool:
        """Return whether a batch is committed."""
        return files.exists(self.spark, files.join(self.folder(batch), "_SUCCESS"))

    def batches(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        names = files.list_committed_folders(self.spark, self.path)
        return sorted(int(name.removeprefix("batch=")) for name in names)

    def write(self, batch: int, rows: DataFrame) -> None:
        """Write a batch unless an earlier attempt already committed it."""
        if not self.has(batch):
            self.replace(batch, rows)

    def replace(self, batch: int, rows: DataFrame) -> None:
        """Write a batch, overwriting any existing contents."""
        options = {
            "partitionOverwriteMode": "static",
            "parquet.block.size": ROW_GROUP_BYTES,
        }
        writer = rows.write.mode("overwrite").options(**options)
        writer.format(self.file_format).partitionBy(*self.partition_by).save(
            self.folder(batch)
        )

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all committed batches by default), adding a ``batch`` column."""
        batches = self.batches() if batches is None else batches
        schema = StructType([*self.schema, StructField("batch", LongType())])
        if not batches:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.format(self.file_format).schema(schema)
        df = reader.option("basePath", self.path).load(
            [self.folder(batch) for batch in batches]
        )
        return df.selectExpr(*schema.names)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps the row with the greatest ``order`` for each key.

    Conflicts are resolved by ``order`` rather than arrival time, so loads can be split arbitrarily,
    reordered and replayed. A merge writes only its own changes, but with the default ``fan_in``
    every 10th merge also compacts the previous 9 batches, every 100th the previous 99, and so on.
    Each row is therefore rewritten only a few times, and a read needs only a few dozen batches.
    Files are sorted by key, and compacted batches are also range-partitioned by key, so lookups
    can skip most of the data.

    Only one writer may run at a time, and ``fan_in`` must not change once the table exists.
    """

    store: BatchTable
    keys: Sequence[str]
    order: Sequence[str]
    fan_in: int = MERGE_FAN_IN

    def merge(self, changes: DataFrame, batch: int | None = None) -> None:
        """Upsert changes as the next batch, or idempotently under a stream's ``batch`` id."""
        batch = self._next_batch() if batch is None else batch
        batches_to_compact = set(self.needed_batches(batch)) - set(
            self.needed_batches(batch + 1)
        )
        merged = self._latest(
            self._stored(sorted(batches_to_compact)).unionByName(changes)
        )
        sort_columns = [*self.store.partition_by, *self.keys]
        partitioned = (
            merged.repartitionByRange(*sort_columns) if batches_to_compact else merged
        )
        self.store.write(batch, partitioned.sortWithinPartitions(*sort_columns))

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        batches = self.needed_batches(self._next_batch())
        return (
            self._stored(batches)
            if len(batches) == 1
            else self._latest(self._stored(batches))
        )

    def look_up(self, wanted: DataFrame, before: int) -> DataFrame:
        """Return the latest rows whose first key column matches ``wanted``.

        Only batches earlier than ``before`` are read, so a retried batch sees the same snapshot.
        """
        key = self.keys[0]
        batches = self.needed_batches(before)
        versions = self._stored(batches)
        lookup_keys = wanted.select(key).distinct()
        if not batches:
            return versions
        pushdown_keys = lookup_keys.selectExpr(
            f"IF(length(string({key})) <= {_MAX_KEY_LENGTH}, {key}, NULL)"
        )
        key_values = [row[0] for row in pushdown_keys.take(MAX_PUSHED_KEYS + 1)]
        if len(key_values) > MAX_PUSHED_KEYS or None in key_values:
            return self._latest(
                versions.join(broadcast_if_small(lookup_keys), key, "left_semi")
            )
        return self._latest(versions.filter(col(key).isin(key_values)))

    def needed_batches(self, before: int) -> list[int]:
        """Return the batch ids covering all changes prior to ``before``. Others may be expired."""
        batches, span = [], 1
        while before > 0:
            while before % (span * self.fan_in) == 0:
                span *= self.fan_in
            batches.append(before - 1)
            before -= span
        return batches

    def _next_batch(self) -> int:
        return max(self.store.batches(), default=-1) + 1

    def _stored(self, batches: Sequence[int]) -> DataFrame:
        return self.store.read(batches).drop("batch")

    def _latest(self, versions: DataFrame) -> DataFrame:
        return get_latest_per_key(versions, self.keys, self.order)
