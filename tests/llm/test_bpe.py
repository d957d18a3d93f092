"""Compare token ids against whole-text encoding and a reference BPE implementation."""

import hashlib
import random
import struct
from collections import Counter
from operator import add

import regex
import tiktoken

from tagloom.llm import bpe
from tagloom.llm.queries import token_round_trip
from tagloom.llm.tables import read_corpus_table
from tagloom.session import get_shuffle_partitions
from tests.llm.support import documents, generate_text
from tests.support import create_df, collect_sorted_tuples

TEXT_FRAGMENTS = ["'s", "  ", "12", "<|endoftext|>", *"' \n\x1c\xa0\0é😀语a"]


def reference_bpe_encode(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [bytes([byte]) for byte in word]
    while pairs := [
        (ranks[pair], i)
        for i, pair in enumerate(map(add, parts, parts[1:]))
        if pair in ranks
    ]:
        merge_index = min(pairs)[1]
        parts[merge_index : merge_index + 2] = [
            parts[merge_index] + parts[merge_index + 1]
        ]
    return [ranks[part] for part in parts]


def test_round_trip_matches_per_document_encoding(spark, data_dir, vocabulary):
    input_dir = data_dir / "sf0.01"
    encoder = vocabulary.encoder()
    expected = []
    for doc in (
        read_corpus_table(spark, input_dir, "documents").orderBy("doc_id").collect()
    ):
        ids = encoder.encode_ordinary(doc.text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), doc.text.encode()
        expected.append(
            (doc.doc_id, len(ids), *(hashlib.sha256(x).hexdigest() for x in payloads))
        )
    assert collect_sorted_tuples(token_round_trip(spark, input_dir)) == expected


def test_token_ids_match_reference_implementation(spark, vocabulary):
    text = generate_text(300, 1) + " It's 2025,  isn't it?\n\n"
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    pretokens = regex.findall(vocabulary.pattern, text)
    expected = [
        rank
        for word in pretokens
        for rank in reference_bpe_encode(word.encode(), ranks)
    ]
    assert (
        bpe.encode(documents(spark, [(1, text)]), vocabulary).first().token_ids
        == expected
    )


def test_chunked_whitespace_matching_preserves_token_ids(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    reference_encoder = tiktoken.Encoding(
        "plain", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    rng = random.Random(1)
    encoder = vocabulary.encoder()
    for size in (1, 2, 3, *range(1022, 1029), *range(2047, 2052)):
        for whitespace in (
            "\n" * size,
            " " * size,
            "".join(rng.choices(" \n\xa0", k=size)),
        ):
            text = f"a{whitespace}b{whitespace}"
            assert encoder.encode_ordinary(text) == reference_encoder.encode_ordinary(
                text
            )


def test_edge_cases_round_trip_across_blocks_and_shards(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(bpe, "SHARD_WORDS", 20_000)
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices(TEXT_FRAGMENTS, k=n))) for n in range(100)]
    unicode_sample = "'s".join(
        map(chr, [*range(0, 0xD800, 7), *range(0xE000, 0x40000, 37)])
    )
    rows += [
        (None, "no id"),
        (100, None),
        rows[9],
        (9, "same id"),
        (101, unicode_sample),
    ]
    rows += [(102, generate_text(300_000, 1)), (103, "a" * 20_000), *[(104, "")] * 50]
    encoder = vocabulary.encoder()
    encoded = bpe.encode(documents(spark, rows).repartition(9, "doc_id"), vocabulary)
    actual = bpe.decode(encoded, vocabulary).collect()
    assert Counter(
        (doc_id, tuple(ids), decoded) for doc_id, ids, decoded in actual
    ) == Counter(
        (doc_id, tuple(encoder.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in rows
    )


def test_shard_count_scales_with_distinct_words_not_corpus_size(
    spark, vocabulary, monkeypatch
):
    monkeypatch.setattr(bpe, "SHARD_WORDS", 1000)
    shard_counts = []
    original_shard_count = bpe._shard_count

    def spy_shard_count(blocks):
        shard_counts.append(original_shard_count(blocks))
        return shard_counts[-1]

    monkeypatch.setattr(bpe, "_shard_count", spy_shard_count)
    encode = vocabulary.encoder().encode_ordinary
    # Twelve blocks of 1,000 numbers each: identical in the first pass, disjoint in the second.
    for start_expr in ("0", "1000 * id"):
        text_expr = (
            f"array_join(sequence({start_expr}, {start_expr} + 999), ' ') AS text"
        )
        docs = spark.range(0, 12, 1, 12).selectExpr("id AS doc_id", text_expr)
        expected = {doc_id: encode(text) for doc_id, text in docs.collect()}
        assert dict(bpe.encode(docs, vocabulary).collect()) == expected
    assert shard_counts == [get_shuffle_partitions(spark), 13]


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    rows = enumerate([None, [], [0, None], [-1], [len(vocabulary.tokens)], [0, 1]])
    decoded = bpe.decode(create_df(spark, rows, "n int, token_ids int[]"), vocabulary)
    assert [row[2] for row in collect_sorted_tuples(decoded)] == [
        None,
        b"",
        None,
        None,
        None,
        b'!"',
    ]


def test_encode_handles_empty_input_and_null_text(spark, vocabulary):
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []
    assert bpe.encode(documents(spark, [(1, None)]), vocabulary).collect() == [(1, [])]
