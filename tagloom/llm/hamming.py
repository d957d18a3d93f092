"""A multi-index Hamming join (Norouzi, Punjani and Fleet, "Fast search in Hamming space").

By the pigeonhole principle, two signatures that differ in fewer than ``chunks * (errors + 1)``
symbols have a chunk with at most ``errors`` mismatches. Each signature gets one key per chunk and
per combination of ``errors`` omitted symbols, so such a pair always shares a key.

This holds for any assignment of symbols to chunks. A hot key, such as one caused by a passage
repeated in many texts, can therefore be split using a second chunk layout without losing pairs.
"""

from dataclasses import dataclass, replace
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tagloom.llm.arrays import (
    splitmix64,
    compress_ints,
    group_indices_by_value,
    find_runs,
    decompress_ints,
)
from tagloom.llm.batches import Batches, iter_rows, map_batches
from tagloom.llm.linking import link_within_groups
from tagloom.session import store

SHARD_KEYS = 2_000_000
MAX_CHUNKS = 128
_HASH_BITS = 56


@dataclass(frozen=True)
class HammingIndex:
    """Index layout for signatures of ``chunks * chunk_size`` symbols, each stored in 16 bits.

    Chunks are contiguous by default. With ``interleaved``, symbols are assigned round-robin.
    """

    chunks: int = 32
    chunk_size: int = 5
    errors: int = 1
    interleaved: bool = False

    def __post_init__(self):
        if not (0 < self.chunks <= MAX_CHUNKS and 0 <= self.errors < self.chunk_size):
            raise ValueError(
                f"need 1 to {MAX_CHUNKS} chunks, each longer than its errors"
            )

    @property
    def symbols(self) -> int:
        """The number of symbols in a signature."""
        return self.chunks * self.chunk_size

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance of a match. All pairs within this distance are found."""
        return self.chunks * (self.errors + 1) - 1

    def matrix(self, signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Decode binary signatures into a matrix with one row each and symbols ordered by chunk."""
        symbols = np.frombuffer(b"".join(signatures.to_pylist()), "<u2")
        if self.interleaved:
            symbols = symbols.reshape(-1, self.chunk_size, self.chunks).swapaxes(1, 2)
        return symbols.reshape(-1, self.symbols)

    def keys(self, matrix: np.ndarray) -> np.ndarray:
        """Hash each chunk of each signature once per combination of ``errors`` omitted symbols.

        The most significant byte holds the chunk index, so keys sort by chunk.
        """
        position_bits = np.arange(1, self.symbols + 1, dtype=np.uint64) << 16
        symbol_hashes = splitmix64(position_bits | matrix).reshape(
            len(matrix), self.chunks, self.chunk_size
        )
        subsets = combinations(range(self.chunk_size), self.chunk_size - self.errors)
        hashes = (
            sum(symbol_hashes[:, :, position] for position in subset)
            for subset in subsets
        )
        chunk_prefix = np.arange(self.chunks, dtype=np.uint64) << _HASH_BITS
        return np.hstack(
            [chunk_prefix | subset_hash >> (64 - _HASH_BITS) for subset_hash in hashes]
        )

    def comparer(self, table: pa.Table):
        """Return a vectorized predicate for row pairs with signatures within ``max_distance``."""
        matrix = self.matrix(table["signature"])
        return (
            lambda a, b: (matrix[a] != matrix[b]).sum(axis=1, dtype="u2")
            <= self.max_distance
        )

    def owner(self, table: pa.Table):
        """Return a vectorized predicate for row pairs whose first matching chunk is their group's."""
        matrix = self.matrix(table["signature"])
        group_chunk = table["group"].to_numpy() >> _HASH_BITS

        def is_first_matching_chunk(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            mismatches = (
                (matrix[a] != matrix[b])
                .reshape(-1, self.chunks, self.chunk_size)
                .sum(axis=2)
            )
            return (mismatches <= self.errors).argmax(axis=1) == group_chunk[a]

        return is_first_matching_chunk


def build_hamming_buckets(signatures: DataFrame, index: HammingIndex) -> DataFrame:
    """Return ``group`` and ``node`` rows in which any two matching signatures share a group."""
    return store(
        _deduplicate_buckets(
            _find_shared_keys(signatures.select("node", "signature"), index)
        )
    )


def find_hamming_components(
    signatures: DataFrame, index: HammingIndex, buckets: DataFrame | None = None
) -> DataFrame:
    """Return the connected ``component`` of each ``node``, linking matching ``signature`` values.

    Nodes must be unique. Nodes without a match are omitted. Pass ``buckets`` to reuse an existing
    result of :func:`build_hamming_buckets`.
    """
    members = build_hamming_buckets(signatures, index) if buckets is None else buckets
    weighted_members = members.withColumn("weight", lit(2 * index.symbols))
    nodes = signatures.select("node", "signature")

    def rebucket(skewed_nodes: DataFrame) -> DataFrame:
        skewed_signatures = store(nodes.join(skewed_nodes, "node", "left_semi"))
        alternate_index = replace(index, interleaved=not index.interleaved)
        return build_hamming_buckets(
            skewed_signatures, alternate_index
        ).withColumnRenamed("group", "part")

    return link_within_groups(
        weighted_members, nodes, index.comparer, index.owner, rebucket
    )


def _find_shared_keys(nodes: DataFrame, index: HammingIndex) -> DataFrame:
    """Return one row per ``node`` and key it shares with another node, with the key as ``group``.

    Nearly all keys are unique, so they are shuffled as compressed payloads rather than as rows.
    """
    shards = (
        nodes.count()
        * index.chunks
        * comb(index.chunk_size, index.errors)
        // SHARD_KEYS
        + 1
    )
    payloads = map_batches(
        nodes,
        partial(_shard_keys, index, shards),
        "shard bigint, keys binary, nodes binary",
    )
    partitioned = payloads.repartitionById(shards, col("shard").cast("int"))
    return store(
        map_batches(partitioned, _find_duplicate_keys, "group bigint, node bigint")
    )


def _deduplicate_buckets(members: DataFrame) -> DataFrame:
    """Keep the smallest key per distinct node set, as most keys of a matching pair are redundant."""
    distinct_buckets = (
        members.groupBy("group")
        .agg(expr("struct(count(*), min(node), bit_xor(xxhash64(node))) AS content"))
        .groupBy("content")
        .agg(F.min("group").alias("group"))
    )
    return members.join(distinct_buckets.select("group"), "group")


def _shard_keys(index: HammingIndex, shards: int, batches: Batches) -> Batches:
    """Hash-partition keys into shards, salting hot keys to limit skew.

    If a key occurs four or more times in a batch, two occurrences go to its primary shard and the
    rest to a salted shard. Both subsets still show that the key is duplicated, and at most three
    nodes per key and batch are routed unsalted.
    """
    for batch in batches:
        node_keys = index.keys(index.matrix(batch["signature"]))
        keys, nodes = node_keys.ravel(), np.repeat(
            batch["node"].to_numpy(), node_keys.shape[1]
        )
        order = np.argsort(keys, kind="stable")
        starts, lengths = find_runs(keys[order])
        salt_start = np.repeat(starts + np.where(lengths < 4, lengths, 2), lengths)
        partition_keys = keys.copy()
        partition_keys[order[np.arange(len(keys)) >= salt_start]] += keys.sum()
        payloads = [
            {
                "shard": shard,
                "keys": keys[indices].astype("<u8").tobytes(),
                "nodes": compress_ints(np.diff(nodes[indices], prepend=0), "<i8"),
            }
            for shard, indices in group_indices_by_value(partition_keys % shards)
        ]
        yield pa.RecordBatch.from_pylist(payloads)


def _find_duplicate_keys(batches: Batches) -> Batches:
    if payloads := list(iter_rows(batches)):
        keys = np.concatenate(
            [np.frombuffer(payload["keys"], "<i8") for payload in payloads]
        )
        nodes = np.concatenate(
            [decompress_ints(payload["nodes"], "<i8").cumsum() for payload in payloads]
        )
        order = np.argsort(keys)
        lengths = find_runs(keys[order])[1]
        duplicate_indices = order[np.repeat(lengths > 1, lengths)]
        yield pa.record_batch(
            {"group": keys[duplicate_indices], "node": nodes[duplicate_indices]}
        )
