"""Near-duplicate detection using b-bit MinHash, a Hamming join and exact Jaccard verification.

Documents with identical shingle sets are deduplicated first. The Hamming join then groups the sets
into candidate clusters that cover every pair of matching signatures, and only those candidates'
texts are read again. Two candidates are linked if their signatures match and their exact Jaccard
similarity meets the threshold. Large, sparse clusters, such as long chains of revisions, are
verified bucket by bucket.

With the default settings, signatures match with probability 0.99998 at a similarity of exactly
0.75, and almost certainly at 0.8. Pairs below the threshold are never linked.
"""

from dataclasses import dataclass, field
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    expr,
    monotonically_increasing_id,
    octet_length,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tagloom.llm.arrays import splitmix64, find_runs
from tagloom.llm.batches import limit_arrow_batch_size, to_utf8_bytes
from tagloom.llm.hamming import (
    HammingIndex,
    build_hamming_buckets,
    find_hamming_components,
)
from tagloom.llm.linking import link_within_groups
from tagloom.operators.broadcasts import broadcast_if_small
from tagloom.session import store

# Fixed overhead added to each text's size in bytes, to limit the pairs per cell for short texts.
_COMPARISON_WEIGHT = 4096
_HASH_BATCH_SIZE = 1024
_SKETCH_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "set_hash": pa.binary(), "signature": pa.binary()}
)


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold, shingling and MinHash settings for near-duplicate detection.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text's shingles are its distinct
    n-grams of ``words`` words; a shorter text forms a single shingle. Each MinHash value is
    truncated to its lowest ``bits`` bits, at most 16.
    """

    threshold: float = 0.75
    words: int = 5
    bits: int = 16
    index: HammingIndex = field(default_factory=HammingIndex)

    def __post_init__(self):
        expected_distance = self.index.symbols * (1 - self.threshold)
        if (
            self.index.max_distance
            < expected_distance + 3 * (expected_distance * self.threshold) ** 0.5
        ):
            raise ValueError(
                "this index would miss pairs at the threshold; allow more errors"
            )

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the shingle set of a UTF-8 text."""
        words = text.lower().split()
        shifted_words = (words[start:] for start in range(min(self.words, len(words))))
        return set(map(b" ".join, zip(*shifted_words, strict=False)))

    def hashed_shingles(self, text: bytes) -> np.ndarray:
        """Return the shingle set of a UTF-8 text as sorted 64-bit hashes."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        hashes = word_hashes
        for start in range(1, min(self.words, len(word_hashes))):
            hashes = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + word_hashes[start:]
        hashes = np.sort(splitmix64(hashes))
        return hashes[find_runs(hashes)[0]]

    def sketches(self, texts: list[bytes]) -> list[dict]:
        """Compute each text's ``n_shingles``, shingle ``set_hash`` and MinHash ``signature``."""
        multipliers = (
            splitmix64(np.arange(1, self.index.symbols + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )

        def build_sketch(hashes):
            values = hashes.astype(np.uint32) | 1
            min_hashes = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
            for start in range(0, len(values), _HASH_BATCH_SIZE):
                permuted = np.multiply.outer(
                    multipliers, values[start : start + _HASH_BATCH_SIZE]
                )
                min_hashes = np.minimum(min_hashes, permuted.min(axis=1))
            # Drop the lowest bit, which is always 1 in a product of odd numbers.
            symbols = (min_hashes >> 1) % (1 << self.bits)
            return {
                "n_shingles": len(hashes),
                "set_hash": xxh3_128_digest(hashes),
                "signature": symbols.astype("<u2").tobytes(),
            }

        return [build_sketch(self.hashed_shingles(text)) for text in texts]

    def comparer(self, table: pa.Table):
        """Return a vectorized predicate for row pairs that are near duplicates."""
        signatures_match = self.index.comparer(table)
        texts = to_utf8_bytes(table["text"])
        get_shingles = cache(lambda row: self.shingles(texts[row]))
        numerator, denominator = Fraction(str(self.threshold)).as_integer_ratio()

        def meets_jaccard_threshold(a: set, b: set) -> bool:
            overlap = len(a & b)
            return denominator * overlap >= numerator * (len(a) + len(b) - overlap)

        def are_near_duplicates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_match = signatures_match(left, right)
            pairs = zip(left[is_match].tolist(), right[is_match].tolist(), strict=True)
            is_match[is_match.nonzero()] = [
                meets_jaccard_threshold(get_shingles(a), get_shingles(b))
                for a, b in pairs
            ]
            return is_match

        return are_near_duplicates


DEFAULT_SIMILARITY = SimilaritySettings()


def find_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept.

    Null texts and texts without words have no shingles and are never linked. Rows with duplicate
    ids are evaluated independently on their own text. Null ids sort last, so ``component_id`` is
    null only if the component has no other id. Other columns are ignored, and empty input produces
    an empty result.
    """
    return _with_representatives(docs, similarity).selectExpr(
        "identity.doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "identity.doc_id <=> leader.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return the row that :func:`find_near_duplicates` keeps per component, with all its columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    duplicates = store(
        _with_representatives(docs, similarity)
        .groupBy("identity", expr("identity = leader AS leads"))
        .count()
        .where("NOT leads OR count > 1")
    )
    keyed_docs = docs.select(_row_key(), struct("*").alias("row"))
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicates.select("identity")), "identity", "left_anti"
    )
    repeated_representatives = duplicates.where("leads").select("identity")
    if not repeated_representatives.isEmpty():
        exact_duplicates = keyed_docs.join(
            broadcast_if_small(repeated_representatives), "identity", "left_semi"
        )
        deduplicated = deduplicated.union(exact_duplicates.dropDuplicates(["identity"]))
    return deduplicated.select("row.*")


def _row_key() -> Column:
    """Build a row key that handles null or duplicate ids. The smallest represents its component."""
    fields = "doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS text_hash"
    return expr(f"struct({fields}) AS identity")


def _with_representatives(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return each row's key (``identity``), ``n_shingles`` and representative's key (``leader``)."""

    @arrow_udf(from_arrow_type(_SKETCH_TYPE))
    def sketch(texts: pa.Array) -> pa.Array:
        return pa.array(similarity.sketches(to_utf8_bytes(texts)), _SKETCH_TYPE)

    texts = limit_arrow_batch_size(docs).select(_row_key(), "text")
    sketches = store(
        texts.withColumn("sketch", sketch("text")).select("identity", "sketch.*")
    )
    shingle_sets = store(
        sketches.where("n_shingles > 0")
        .groupBy("set_hash", "signature")
        .agg(F.min("identity").alias("identity"))
        .withColumn("node", monotonically_increasing_id())
    )
    components = shingle_sets.join(
        _cluster_shingle_sets(shingle_sets, texts, similarity), "node", "left"
    ).selectExpr("set_hash", "identity", "coalesce(component, node) AS component")
    representatives = components.groupBy("component").agg(
        F.min("identity").alias("leader")
    )
    representative_by_set = components.join(representatives, "component").select(
        "set_hash", "leader"
    )
    return sketches.join(representative_by_set, "set_hash", "left").selectExpr(
        "identity", "n_shingles", "coalesce(leader, identity) AS leader"
    )


def _cluster_shingle_sets(
    shingle_sets: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has a verified near duplicate."""
    buckets = build_hamming_buckets(shingle_sets, similarity.index)
    candidate_clusters = find_hamming_components(
        shingle_sets, similarity.index, buckets
    )
    candidate_sets = shingle_sets.join(candidate_clusters.toDF("node", "group"), "node")
    candidate_keys = broadcast_if_small(candidate_sets.select("identity", "node"))
    candidate_texts = (
        texts.join(candidate_keys, "identity")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    weight = octet_length("text").cast("long") + _COMPARISON_WEIGHT
    candidates = store(
        candidate_texts.join(candidate_sets, "node").select(
            "group", "node", weight.alias("weight"), "signature", "text"
        )
    )
    return link_within_groups(
        candidates.select("group", "node", "weight"),
        candidates.select("node", "signature", "text"),
        similarity.comparer,
        parts_of=lambda _: buckets.withColumnRenamed("group", "part"),
    )
