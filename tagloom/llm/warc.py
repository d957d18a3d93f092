"""Read and write WARC web archives with Zstandard dictionary compression.

A dictionary is trained on serialized records and embedded in a skippable frame at the start of
every file. Each record is a separate frame, which allows random access by offset, while the markup
and headers that records share are stored once, in the dictionary.

Tasks open the files through Arrow, which must support the folder's file system.
"""

import io
import posixpath
import re
import struct
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, substring
from pyspark.sql.pandas.types import from_arrow_schema

from tagloom.llm.arrays import lengths_to_offsets
from tagloom.llm.batches import (
    BATCH_BYTES,
    Batches,
    chunk_by_size,
    iter_rows,
    map_batches,
)
from tagloom.llm.tables import sample_by_hash
from tagloom.llm.warc_records import RECORD_SCHEMA, parse_records, render_record
from tagloom.operators.broadcasts import broadcast_if_small
from tagloom.session import store
from tagloom.sources import files

# Header of the skippable frame that holds a file's dictionary: this magic number, then the size.
DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER_FORMAT = "<II"
_MIN_SAMPLES = 32
_ROW_OVERHEAD = 512


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for writing WARC archives.

    Payloads smaller than ``min_revisit_bytes`` are never deduplicated. The dictionary is trained on
    ``sample_records`` records with payloads truncated to ``sample_bytes``; this affects only file
    size. ``captured_at`` is the timestamp of every record, so reruns write identical records.
    """

    min_revisit_bytes: int = 0
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC)
    level: int = 3
    dictionary_bytes: int = 110 << 10
    sample_records: int = 1000
    sample_bytes: int = 16 << 10

    @property
    def date(self) -> str:
        """The capture time as an ISO 8601 UTC timestamp, as written in record headers."""
        return f"{self.captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"


DEFAULT_SETTINGS = ArchiveSettings()


def write_archives(
    pages: DataFrame, folder: str, settings: ArchiveSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder.

    Identical payloads are deduplicated: the row with the smallest id becomes a response record and
    the others become revisit records. Returns the record index: ``page_id``, ``file``, ``offset``
    and ``length``. Each task commits its file by renaming it when complete, so a retried task
    overwrites its earlier attempt.

    Null html becomes an empty payload, and a null or empty URL becomes ``about:blank``. Rows that
    tie for the smallest id are all responses. A null id sorts last and is omitted from the record.
    Other columns are ignored, and empty input produces a folder with no archives.
    """
    spark = pages.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"archives need a new folder, but {folder} exists")
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    dictionary = _train_dictionary(payloads, settings)
    write_partition = partial(
        _write_file, files.qualify_path(spark, folder), dictionary, settings
    )
    schema = "page_id bigint, file string, offset bigint, length bigint"
    index = store(
        map_batches(
            _with_revisit_targets(payloads, settings.min_revisit_bytes),
            write_partition,
            schema,
        )
    )
    files.write_text(spark, files.join(folder, "_SUCCESS"), "")
    return index


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read response and revisit records from a folder's ``.warc.zst`` files, streaming each file.

    A revisit has a null ``payload``, but carries the size and digest of the original payload, and
    the response's page id in ``refers_to``. A corrupt record fails the job.
    """
    archive_files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(folder)
    )
    return map_batches(
        archive_files.select("path"),
        _read_files,
        from_arrow_schema(RECORD_SCHEMA).toDDL(),
    )


def read_dictionary(stream: BinaryIO) -> zstandard.ZstdCompressionDict | None:
    """Read an archive's embedded dictionary, if any, leaving the stream at the first record."""
    magic, size = struct.unpack(
        _FRAME_HEADER_FORMAT, stream.read(struct.calcsize(_FRAME_HEADER_FORMAT))
    )
    if magic != DICTIONARY_MAGIC:
        stream.seek(0)
        return None
    content = stream.read(size)
    if content.startswith(zstandard.FRAME_HEADER):
        content = zstandard.decompress(content)
    return zstandard.ZstdCompressionDict(content)


def _with_revisit_targets(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Add the ``original`` page of each duplicate. The aggregation shuffles only digests."""
    hashed = payloads.selectExpr("*", "unhex(sha2(payload, 256)) AS content")
    originals = (
        hashed.where(f"length(payload) >= {min_bytes}")
        .groupBy("content")
        .agg(
            expr(
                "min(struct(page_id, url)) FILTER (WHERE page_id IS NOT NULL) AS first"
            ),
            count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    return hashed.join(broadcast_if_small(originals), "content", "left").selectExpr(
        *payloads.columns, "IF(page_id <=> first.page_id, NULL, first) AS original"
    )


def _train_dictionary(payloads: DataFrame, settings: ArchiveSettings) -> bytes:
    truncated = payloads.withColumn(
        "payload", substring("payload", 1, settings.sample_bytes)
    )
    sample = sample_by_hash(
        truncated, settings.sample_records, "page_id", "url"
    ).collect()
    records = [
        render_record(settings.date, *row) for row in sample or [(None, None, b"")]
    ]
    # The trainer fails with too few samples, so repeat them to reach the minimum; this is harmless.
    records *= -(-_MIN_SAMPLES // len(records))
    return zstandard.train_dictionary(
        settings.dictionary_bytes, records, k=256, d=8
    ).as_bytes()


def _resolve_filesystem(url: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", url), safe=":/@"))


def _write_file(
    folder: str, dictionary: bytes, settings: ArchiveSettings, batches: Batches
) -> Batches:
    if (first_batch := next(batches, None)) is None:
        return
    file_system, path = _resolve_filesystem(folder)
    file_name = f"part-{TaskContext.get().partitionId():06}.warc.zst"
    temp_path = posixpath.join(path, f".{file_name}.{uuid.uuid4().hex}")
    compressor = zstandard.ZstdCompressor(
        settings.level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    file_system.create_dir(path)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary
        )
        stream.write(
            struct.pack(_FRAME_HEADER_FORMAT, DICTIONARY_MAGIC, len(compressed_dict))
            + compressed_dict
        )
        for batch in chain([first_batch], batches):
            records = (render_record(settings.date, **row) for row in batch.to_pylist())
            frames = list(map(compressor.compress, records))
            lengths = list(map(len, frames))
            index = {
                "page_id": batch["page_id"],
                "file": [file_name] * len(frames),
                "offset": stream.tell() + lengths_to_offsets(lengths)[:-1],
                "length": lengths,
            }
            stream.write(b"".join(frames))
            yield pa.record_batch(index)
    file_system.move(temp_path, posixpath.join(path, file_name))


def _read_files(batches: Batches) -> Batches:
    def estimate_size(record):
        return len(record["payload"] or b"") + _ROW_OVERHEAD

    for row in iter_rows(batches):
        file_system, path = _resolve_filesystem(row["path"])
        with file_system.open_input_file(path) as stream:
            decompressor = zstandard.ZstdDecompressor(read_dictionary(stream))
            reader = io.BufferedReader(
                decompressor.stream_reader(stream, read_across_frames=True)
            )
            for records in chunk_by_size(
                parse_records(reader), estimate_size, BATCH_BYTES
            ):
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
