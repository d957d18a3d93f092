"""Helpers for passing rows to Python workers as size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame

BATCH_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]
Item = TypeVar("Item")


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at ``BATCH_BYTES`` and return ``df`` unchanged.

    Spark's default allows thousands of long texts per batch. An existing session setting is kept.
    """
    conf = df.sparkSession.conf
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if conf.get(key, None) is None:
        conf.set(key, BATCH_BYTES)
    return df


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        # Python workers are reused and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()

    return limit_arrow_batch_size(df).mapInArrow(process_partition, schema)


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield each row of the batches as a dict."""
    for batch in batches:
        yield from batch.to_pylist()


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert a string array to a list of UTF-8 bytes, mapping nulls to empty bytes."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def chunk_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Yield chunks of consecutive items, ending each once its size reaches or exceeds ``limit``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk
