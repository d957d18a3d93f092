"""Spark session defaults and helpers for materializing intermediate results to shared storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Long-running streams checkpoint intermediate rows in every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single hot account or product can heavily skew a join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Every micro-batch runs the same generated code, so cache it and share it across streams.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # The JVM does not JIT-compile methods above this bytecode size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a Python call site for every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tagloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create a session with the library's defaults. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def runs_locally(spark: SparkSession) -> bool:
    """Return whether the application runs on a single machine."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, preferring the AQE initial count if set."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not runs_locally(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tagloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames concurrently."""
    steps = (partial(materialize, df) for df in dfs)
    return run_concurrently(dfs[0].sparkSession, *steps)


def store(rows: DataFrame, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. Use instead of :func:`materialize` in loops.

    A checkpoint keeps its plan's size estimate, which repeated joins multiply until planning
    itself takes minutes. Parquet files report their actual size, and ``partition_by`` enables
    partition pruning.
    """
    path = _new_table_path(rows.sparkSession)
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Like :func:`store`, but bucket by ``key`` so that joins on it need not shuffle this side."""
    spark = rows.sparkSession
    table_name = f"tagloom_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(get_shuffle_partitions(spark), key)
    writer.saveAsTable(table_name, "parquet", path=_new_table_path(spark))
    bucketed_df = spark.table(table_name)
    # Only the catalog entry is dropped. The files remain, and the DataFrame keeps its bucket spec.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def _new_table_path(spark: SparkSession) -> str:
    get_shared_dir(spark)
    return f"{spark.sparkContext.getCheckpointDir()}/table-{uuid.uuid4().hex}"


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle.

    Returns the results in order, or raises the first error once all steps have finished.
    """
    get_shared_dir(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
