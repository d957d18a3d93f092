"""Helpers to start streaming queries, await their termination and log skipped records."""

from collections.abc import Callable, Mapping, Sequence
from types import TracebackType
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tagloom.operators.messages import filter_valid_records
from tagloom.periods import SECOND_MS
from tagloom.session import default_settings, materialize, runs_locally
from tagloom.sources.batches import KeyedTable, empty_dataframe
from tagloom.sources.console import print_rows
from tagloom.sources.inputs import Inputs
from tagloom.sources.outputs import Outputs

DEFAULT_INTERVAL_MS = 30 * SECOND_MS
_POLL_SECONDS = 10

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Both sides of a join read the same feed, so the later watermark is valid for both.
# Otherwise an idle side would prevent the other side's rows from being evicted from state.
_WATERMARK_CONF = {"spark.sql.streaming.multipleWatermarkPolicy": "max"}

# Use RocksDB on a cluster, where state grows far beyond the executors' heap size.
_CLUSTER_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local disk, the default checkpoint file manager spawns several processes per file rename.
_LOCAL_STATE_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class StreamingQueryGroup:
    """A context manager that runs streaming queries concurrently and awaits them all on exit.

    If one fails, the others are stopped and its error is raised. Each micro-batch is recorded in
    the run log, with counts of the messages that it skipped or dropped as late.
    """

    def __init__(self, outputs: Outputs, follow: bool = False):
        self.outputs = outputs
        self.follow = follow
        self._queries: dict[str, StreamingQuery] = {}
        self._logged: dict[str, int] = {}

    def start(
        self,
        name: str,
        writer: DataStreamWriter,
        interval_ms: int = DEFAULT_INTERVAL_MS,
    ) -> None:
        """Start or resume a query. With ``follow``, trigger and checkpoint each ``interval_ms``."""
        if self.follow:
            writer = writer.trigger(processingTime=f"{interval_ms} milliseconds")
        else:
            writer = writer.trigger(availableNow=True)
        writer = writer.option(
            "checkpointLocation", self.outputs.path("progress", name)
        )
        spark = self.outputs.spark
        # A query copies the session configuration when it starts.
        with default_settings(
            spark, {**_WATERMARK_CONF, **_get_state_store_conf(spark)}
        ):
            self._queries[name] = writer.start()

    def echo(self, name: str, rows: DataFrame, limit: int) -> None:
        """Print up to ``limit`` rows of each micro-batch of a stream, using a separate query."""
        if limit:
            writer = foreach_batch_writer(
                rows, lambda batch_df, _: print_rows(batch_df, name, limit)
            )
            self.start(f"{name}_echo", writer)

    def __enter__(self) -> Self:
        return self

    def __exit__(
        self,
        kind: type[BaseException] | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        try:
            running = list(self._queries) if error is None else []
            while running:
                running = [name for name in running if not self._wait_for(name)]
        finally:
            for query in self._queries.values():
                query.stop()

    def _wait_for(self, name: str) -> bool:
        query = self._queries[name]
        finished = query.awaitTermination(_POLL_SECONDS)
        for progress in query.recentProgress:
            has_run = "addBatch" in progress.durationMs
            if has_run and progress.batchId > self._logged.get(name, -1):
                self._logged[name] = progress.batchId
                self.outputs.log(
                    name,
                    batch=progress.batchId,
                    rows=progress.numInputRows,
                    skipped={
                        kind: row.asDict()
                        for kind, row in progress.observedMetrics.items()
                    },
                    late=sum(
                        state.numRowsDroppedByWatermark
                        for state in progress.stateOperators
                    ),
                    state_rows=sum(
                        state.numRowsTotal for state in progress.stateOperators
                    ),
                    state_bytes=sum(
                        state.memoryUsedBytes for state in progress.stateOperators
                    ),
                    seconds=progress.batchDuration / SECOND_MS,
                )
        return finished


def _get_state_store_conf(spark: SparkSession) -> Mapping[str, str]:
    if runs_locally(spark):
        # Each partition opens its own state stores, so the default 200 is too many for one machine.
        cores = spark.sparkContext.defaultParallelism
        return {**_LOCAL_STATE_CONF, "spark.sql.shuffle.partitions": str(cores)}
    return _CLUSTER_STATE_CONF


def drop_invalid_records(validated_df: DataFrame, kind: str) -> DataFrame:
    """Drop invalid records from a validated stream, counting them for the run log."""
    observed_df = validated_df.observe(
        kind,
        expr("count_if(fault = 'unreadable') AS unreadable"),
        expr("count_if(fault != 'unreadable') AS invalid"),
    )
    return filter_valid_records(observed_df)


def foreach_batch_writer(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], mode: str = "append"
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` with each micro-batch and its batch ID.

    The batch is materialized first, so state is updated exactly once even if ``handler`` reads the
    rows several times, or skips them because an earlier attempt already wrote them.
    """
    # A union uses its left side's session. The query's own session has adaptive execution disabled.
    outer_session_df = empty_dataframe(stream.sparkSession, stream.schema)

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        handler(outer_session_df.unionByName(materialize(rows)), batch_id)

    return stream.writeStream.outputMode(mode).foreachBatch(process_batch)


def make_upsert_handler(
    table: KeyedTable,
    inputs: Inputs,
    database_table: str | None,
    columns: Sequence[str],
) -> Callable[[DataFrame, int], None]:
    """Return a handler that upserts a micro-batch into ``table`` and, if set, ``database_table``.

    The database write is idempotent, so a replayed micro-batch still leaves one row per key.
    """
    if database_table is None:
        return table.merge
    database = inputs.required_database()

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_df, batch_id)
        current_df = table.look_up(batch_df, before=batch_id + 1)
        database.upsert(current_df.select(*columns), database_table, table.keys[0])

    return upsert_batch
