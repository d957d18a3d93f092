"""Document fingerprints built from the phrase hashes of a locally consistent parse.

A fingerprint is a fixed-length hex string: a checksum of all phrase hashes, followed by one sampled
hash per slot (one-permutation MinHash). The fraction of matching slots estimates the Jaccard
similarity of two texts' phrase sets, regardless of where the phrases occur.
"""

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tagloom.functions.columns import ColumnOrName
from tagloom.llm.batches import (
    Batches,
    limit_arrow_batch_size,
    map_batches,
    to_utf8_bytes,
)
from tagloom.llm.consistent_parsing import parse

NUM_SLOTS = 128
# Level 1 phrases are only about three bytes long, so any two texts in one language share them.
MIN_LEVEL = 2

_CHECKSUM_BYTES = 8


def with_fingerprints(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add fingerprint columns, where ``columns`` maps each output name to its source text column.

    A fingerprint covers the full text and depends on nothing else, so equal texts and duplicate
    rows get equal fingerprints. Null text is treated as empty. Existing columns with the output
    names are replaced, all others are kept, and empty input gives an empty result. No shuffle is
    needed.
    """

    @arrow_udf("array<string>")
    def fingerprint_udf(*text_arrays: pa.Array) -> pa.Array:
        values = [to_utf8_bytes(column) for column in text_arrays]
        distinct = list(set().union(*values))
        lookup = dict(zip(distinct, fingerprint_texts(distinct), strict=True))
        return pa.array(
            [[lookup[text] for text in row] for row in zip(*values, strict=True)]
        )

    fingerprints = fingerprint_udf(*columns.values())
    return limit_arrow_batch_size(df).withColumns(
        {name: fingerprints[i] for i, name in enumerate(columns)}
    )


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets from their fingerprints.

    Equal texts score 1, even when empty. A null fingerprint is treated as that of an empty text.
    """

    @arrow_udf("double")
    def similarity_udf(left_array: pa.Array, right_array: pa.Array) -> pa.Array:
        a = _decode_slots(left_array)
        b = _decode_slots(right_array)
        n_mismatched = (a != b).sum(axis=1)
        n_filled = (a | b != 0).sum(axis=1)
        return pa.array(1 - n_mismatched / np.maximum(n_filled, 1))

    return similarity_udf(left, right)


def phrases(docs: DataFrame, min_level: int = 4) -> DataFrame:
    """Explode ``text`` into phrase rows: ``doc_id``, ``level``, ``start``, ``end`` and ``name``.

    Spans are UTF-8 byte offsets. ``name`` is the phrase hash; group by it to find passages shared
    between documents. Null and empty texts produce no phrases, and rows with null or duplicate ids
    are parsed independently.
    """
    schema = "doc_id bigint, level int, start bigint, end bigint, name bigint"
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    return map_batches(texts, partial(_extract_phrases, min_level), schema)


def fingerprint_texts(texts: Sequence[bytes]) -> list[str]:
    """Compute the fingerprint of each UTF-8 text. Empty slots are encoded as zero."""
    sentinel = np.iinfo(np.uint64).max
    min_hashes = np.full(len(texts) * NUM_SLOTS, sentinel, np.uint64)
    checksums = np.zeros(len(texts), np.uint64)
    for parsed in parse(texts, MIN_LEVEL):
        np.minimum.at(
            min_hashes,
            parsed.text * NUM_SLOTS + (parsed.name % NUM_SLOTS).astype(int),
            parsed.name,
        )
        np.add.at(checksums, parsed.text, parsed.name)
    slots = np.where(
        min_hashes == sentinel, 0, min_hashes // NUM_SLOTS % 0xFFFF + 1
    ).astype(">u2")
    return [
        checksum.to_bytes(_CHECKSUM_BYTES).hex() + row.tobytes().hex()
        for checksum, row in zip(
            checksums.tolist(), slots.reshape(-1, NUM_SLOTS), strict=True
        )
    ]


def _decode_slots(fingerprints: pa.Array) -> np.ndarray:
    empty_fingerprint = "00" * (_CHECKSUM_BYTES + 2 * NUM_SLOTS)
    raw_bytes = bytes.fromhex(
        "".join(fingerprints.fill_null(empty_fingerprint).to_pylist())
    )
    return np.frombuffer(raw_bytes, np.uint16).reshape(len(fingerprints), -1)[
        :, -NUM_SLOTS:
    ]


def _extract_phrases(min_level: int, batches: Batches) -> Batches:
    for batch in batches:
        for parsed in parse(to_utf8_bytes(batch["text"]), min_level):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(parsed.text),
                    "level": np.full(len(parsed.name), parsed.level, np.int32),
                    "start": parsed.start,
                    "end": parsed.end,
                    "name": parsed.name.view(np.int64),
                }
            )
