"""Byte-level BPE encoding via a global shuffle of distinct words, and decoding via a lookup table.

1. Texts are exploded into pre-tokens ("words") with their positions. Each block of documents is
   dictionary-encoded into its distinct words and the dictionary index ("slot") at each position.
   This avoids skew: a word that makes up a third of the corpus is shuffled only once per block.
2. Words are hash-partitioned into shards, and each distinct word in the corpus is encoded once.
3. The token ids are joined back to the blocks, and each document is reassembled by position.
   Blocks are bucketed, so the positions, which are most of the data, are never shuffled.

All words sent from one block to one shard are packed into a single compressed row, because a Spark
row per word would be several times the size of the word itself. To keep these rows well filled, the
shard count scales with the number of distinct words, which grows far more slowly than the corpus.
"""

from array import array
from collections import defaultdict
from collections.abc import Callable
from dataclasses import replace
from functools import cache, partial
from itertools import count, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    collect_list,
    explode,
    monotonically_increasing_id,
    struct,
)
from xxhash import xxh3_64_intdigest

from tagloom.llm.arrays import (
    lengths_to_offsets,
    compress_ints,
    compress_texts,
    group_indices_by_value,
    decompress_ints,
    decompress_texts,
)
from tagloom.llm.batches import (
    Batches,
    chunk_by_size,
    iter_rows,
    limit_arrow_batch_size,
    map_batches,
    to_utf8_bytes,
)
from tagloom.llm.vocabulary import Vocabulary, make_pre_tokenizer
from tagloom.session import get_shuffle_partitions, store_bucketed

BLOCK_BYTES = 8 << 20
SHARD_WORDS = 750_000
_OUTPUT_BATCH_WORDS = 250_000
_REPLY_BYTES = 64 << 10
# Sample one in this many words, by hash, to estimate how many shards are needed.
_SIZE_SAMPLE_INTERVAL = 64
# Fixed per-row overhead in bytes, so that blocks of empty texts are also bounded in size.
_ROW_OVERHEAD = 256

_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, lengths binary, positions binary, words binary, n_words bigint,"
    " gauges array<bigint>"
)
_REQUEST_SCHEMA = "shard bigint, block bigint, slots binary, words binary"
_RESPONSE_SCHEMA = "block bigint, slots binary, sizes binary, ids binary"


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each ``text`` in full, returning one ``doc_id``, ``token_ids`` row per input row.

    No special tokens are recognised or added. Null and empty texts produce no tokens. Rows with
    null or duplicate ids are encoded independently, other columns are ignored, and empty input
    gives an empty result. The vocabulary's pattern must not match a span that contains a space
    after a visible character; all common patterns satisfy this.
    """
    return map_encoded(
        docs, vocabulary, lambda batch: batch, "doc_id bigint, token_ids array<int>"
    )


def map_encoded(
    docs: DataFrame,
    vocabulary: Vocabulary,
    transform: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Encode the documents as in :func:`encode` and apply ``transform`` to each output batch.

    The transform runs in the Python worker that reassembles the ids, whereas a separate UDF would
    need a second worker per task.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    split = make_pre_tokenizer(vocabulary.pattern)
    exploded = map_batches(texts, partial(_explode_blocks, split), _BLOCK_SCHEMA)
    # Materialize the blocks so that both sides of the join see the same ones after a task retry.
    with_block_ids = exploded.withColumn("block", monotonically_increasing_id())
    blocks = store_bucketed(with_block_ids, "block")

    shards = _shard_count(blocks)
    requests = map_batches(
        blocks.select("block", "words"), partial(_shard_words, shards), _REQUEST_SCHEMA
    )
    by_shard = requests.repartitionById(shards, col("shard").cast("int"))
    responses = map_batches(
        by_shard, partial(_encode_words, vocabulary), _RESPONSE_SCHEMA
    )
    by_block = responses.groupBy("block").agg(
        collect_list(struct("slots", "sizes", "ids")).alias("replies")
    )
    joined = blocks.drop("words", "gauges").join(
        by_block.hint("merge"), "block", "left"
    )
    return map_batches(
        joined, lambda batches: map(transform, _reassemble_documents(batches)), schema
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace the ``decoded`` column, which holds the bytes of each row's ``token_ids``.

    Each task looks up the ids in its own copy of the token-byte table, so no shuffle is needed.
    A null list, or one containing a null or unknown id, decodes to null.
    """
    decoded = arrow_udf(make_decoder(vocabulary), "binary")("token_ids")
    return limit_arrow_batch_size(encoded).withColumn("decoded", decoded)


def make_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    """Build the function that :func:`decode` runs in each task to convert id lists to bytes."""
    token_bytes = pa.array(vocabulary.tokens, pa.binary())

    def join_token_bytes(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes)))
        tokens = token_bytes.take(pc.if_else(in_vocab, ids, None))
        per_row = pa.ListArray.from_arrays(
            _list_offsets(id_lists), tokens, mask=id_lists.is_null()
        )
        return pc.binary_join(per_row, b"")

    return join_token_bytes


def pack_token_ids(id_lists: pa.Array) -> pa.Array:
    """Serialize id lists as little-endian uint32 for trainers. Null lists become empty bytes."""
    ids = id_lists.flatten().to_numpy().astype("<u4")
    return pa.array(
        [ids[a:b].tobytes() for a, b in pairwise(_list_offsets(id_lists))], pa.binary()
    )


def _list_offsets(lists: pa.Array) -> np.ndarray:
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def _shard_count(blocks: DataFrame) -> int:
    """Choose a shard count, exceeding the shuffle partition count only to bound task memory."""
    max_shards = (blocks.agg(F.sum("n_words")).first()[0] or 0) // SHARD_WORDS + 1
    n_partitions = get_shuffle_partitions(blocks.sparkSession)
    if max_shards <= n_partitions:
        return max_shards
    sample = blocks.select(explode("gauges").alias("gauge"))
    n_distinct = (
        sample.agg(approx_count_distinct("gauge")).first()[0] * _SIZE_SAMPLE_INTERVAL
    )
    # Target half-full shards to leave headroom for estimation error.
    return min(max_shards, max(n_partitions, 2 * n_distinct // SHARD_WORDS + 1))


def _explode_blocks(split: Callable[[str], list[str]], batches: Batches) -> Batches:
    """Yield each block's distinct words, most frequent first, and the slot at each position."""
    for chunk in chunk_by_size(
        batches, lambda batch: batch.nbytes + _ROW_OVERHEAD * len(batch), BLOCK_BYTES
    ):
        block = pa.Table.from_batches(chunk)
        words, docs = _dictionary_encode_words(
            split, _split_at_spaces(to_utf8_bytes(block["text"]))
        )
        positions = docs.values.to_numpy()
        # Give frequent words the lowest slots so that the positions compress well.
        order = np.argsort(-np.bincount(positions), kind="stable")
        sorted_words = [words[index].encode() for index in order.tolist()]
        hashes = np.fromiter(map(xxh3_64_intdigest, sorted_words), np.uint64).view(
            np.int64
        )
        yield pa.record_batch(
            {
                "doc_ids": pa.array(
                    [block["doc_id"].to_pylist()], pa.list_(pa.int64())
                ),
                "lengths": [compress_ints(docs.value_lengths())],
                "positions": [
                    compress_ints(np.argsort(order).astype(np.uint32)[positions])
                ],
                "words": [compress_texts(sorted_words)],
                "n_words": [len(words)],
                "gauges": pa.array(
                    [hashes[hashes % _SIZE_SAMPLE_INTERVAL == 0]], pa.list_(pa.int64())
                ),
            }
        )


def _dictionary_encode_words(
    split: Callable[[str], list[str]], segments: pa.ListArray
) -> tuple[list[str], pa.ListArray]:
    """Return the distinct words of the texts, and each text as a list of word indices."""
    distinct = segments.values.dictionary_encode()
    word_to_index = defaultdict(count().__next__)
    indices = array("i")
    offsets = array("i", [0])
    for segment in distinct.dictionary.to_numpy(zero_copy_only=False):
        indices.extend(map(word_to_index.__getitem__, split(segment)))
        offsets.append(len(indices))
    by_segment = pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(indices))
    return list(word_to_index), _gather_and_concat(
        by_segment, distinct.indices, segments.offsets
    )


def _split_at_spaces(texts: list[bytes]) -> pa.ListArray:
    """Split each text before every space that follows a visible ASCII character.

    No word crosses such a boundary, so the slow regex only needs to run once per distinct segment.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets(list(map(len, texts)))
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (
        (data[1:] == ord(" ")) & (data[:-1] > ord(" ")) & (data[:-1] <= ord("~"))
    )
    is_split[offsets] = True
    splits = np.flatnonzero(is_split)
    segments = pa.LargeStringArray.from_buffers(
        len(splits) - 1, *map(pa.py_buffer, (splits, data))
    )
    return pa.ListArray.from_arrays(np.searchsorted(splits, offsets), segments)


def _gather_and_concat(lists: pa.ListArray, indices, offsets) -> pa.ListArray:
    """Gather the lists at ``indices`` and concatenate those between consecutive ``offsets``."""
    gathered = lists.take(indices)
    return pa.ListArray.from_arrays(gathered.offsets.take(offsets), gathered.values)


def _shard_words(shards: int, batches: Batches) -> Batches:
    """Hash-partition each block's words and their slots into one request per shard."""
    for block in iter_rows(batches):
        words = decompress_texts(block["words"])
        shard_ids = np.fromiter(map(crc32, words), np.int64) % shards
        requests = [
            {
                "shard": shard,
                "block": block["block"],
                "slots": compress_ints(np.diff(slots, prepend=0)),
                "words": compress_texts([words[slot] for slot in slots.tolist()]),
            }
            for shard, slots in group_indices_by_value(shard_ids)
        ]
        if requests:
            yield pa.RecordBatch.from_pylist(requests)


def _encode_words(vocabulary: Vocabulary, batches: Batches) -> Batches:
    """Process all requests for one shard, running the BPE merges once per distinct word."""
    word_encoder = replace(vocabulary, pattern=r"(?s).+").encoder()
    encode_word = cache(
        lambda word: array("I", word_encoder.encode_ordinary(word.decode()))
    )

    def build_response(request: dict) -> dict:
        ids = list(map(encode_word, decompress_texts(request["words"])))
        return {
            "block": request["block"],
            "slots": request["slots"],
            "sizes": compress_ints(list(map(len, ids))),
            "ids": compress_ints(np.frombuffer(b"".join(ids), np.uintc)),
        }

    responses = map(build_response, iter_rows(batches))
    for chunk in chunk_by_size(
        responses, lambda row: len(row["ids"]) + _ROW_OVERHEAD, _REPLY_BYTES
    ):
        yield pa.RecordBatch.from_pylist(chunk)


def _reassemble_documents(batches: Batches) -> Batches:
    """Rebuild each document's token ids from its word positions, in size-limited batches."""
    for block in iter_rows(batches):
        ids_by_slot = _ids_by_slot(block["replies"] or [])
        positions = decompress_ints(block["positions"])
        lengths = decompress_ints(block["lengths"]).tolist()
        starts = lengths_to_offsets(lengths)
        for doc_indices in chunk_by_size(
            range(len(lengths)), lengths.__getitem__, _OUTPUT_BATCH_WORDS
        ):
            offsets = starts[doc_indices[0] : doc_indices[-1] + 2]
            ids = _gather_and_concat(
                ids_by_slot, positions[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            doc_ids = pa.array(
                block["doc_ids"][doc_indices[0] : doc_indices[-1] + 1], pa.int64()
            )
            yield pa.record_batch({"doc_id": doc_ids, "token_ids": ids})


def _ids_by_slot(responses: list[dict]) -> pa.ListArray:
    """Return the token ids of every word in a block, ordered by slot."""

    def concat(parts):
        return np.concatenate([np.zeros(0, np.uint32), *parts])

    slots = concat(
        decompress_ints(response["slots"]).cumsum() for response in responses
    )
    sizes = concat(decompress_ints(response["sizes"]) for response in responses)
    ids = concat(decompress_ints(response["ids"]) for response in responses).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(lengths_to_offsets(sizes), ids).take(
        np.argsort(slots)
    )
