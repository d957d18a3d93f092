"""Test the Hamming join and near-duplicate clustering against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tagloom.llm import hamming, linking, statements
from tagloom.llm.hamming import HammingIndex, find_hamming_components
from tagloom.llm.near_duplicates import (
    DEFAULT_SIMILARITY,
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from tagloom.llm.queries import near_duplicate_classes
from tagloom.operators import broadcasts
from tests.llm.support import documents, generate_text, query_duckdb, words
from tests.support import (
    assert_same_rows,
    create_df,
    collect_dicts,
    collect_sorted_tuples,
)


def reference_connected_components(nodes, are_linked):
    components = {node: {node} for node in nodes}
    for a, b in combinations(nodes, 2):
        if components[a] is not components[b] and are_linked(a, b):
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def jaccard(a, b):
    return len(a & b) / len(a | b)


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the number of rows sent to tiles by each second pass over oversized groups."""
    counts = []
    original_open_tiles = linking._open_tiles

    def spy_open_tiles(known_components):
        counts.append((tiles := original_open_tiles(known_components)).count())
        return tiles

    monkeypatch.setattr(linking, "_open_tiles", spy_open_tiles)
    return counts


def test_job_matches_reference_sql(spark, data_dir):
    source_dir = data_dir / "sf0.01"
    expected = query_duckdb(source_dir, statements.NEAR_DUPLICATE_CLASSES_SQL)
    assert_same_rows(collect_dicts(near_duplicate_classes(spark, source_dir)), expected)


@pytest.mark.parametrize(
    "index", [HammingIndex(), HammingIndex(3, 6, 2), HammingIndex(8, 3, 0)]
)
def test_signatures_within_max_distance_share_key_in_worst_case(index):
    a = np.random.default_rng(1).integers(0, 1 << 16, (1, index.symbols), np.uint16)
    flip_mask = np.arange(index.symbols) % index.chunk_size <= index.errors
    assert flip_mask.sum() == index.max_distance + 1
    assert not np.isin(index.keys(a), index.keys(a ^ flip_mask)).any()
    for restored_position in np.flatnonzero(flip_mask):
        b = a ^ (flip_mask & (np.arange(index.symbols) != restored_position))
        assert np.isin(index.keys(a), index.keys(b)).any()


def test_hamming_join_preserves_connectivity_in_skewed_buckets(spark, monkeypatch):
    monkeypatch.setattr(linking, "CELL_BYTES", 400)
    monkeypatch.setattr(linking, "TASK_LINKS", 50)
    monkeypatch.setattr(hamming, "SHARD_KEYS", 500)
    index = HammingIndex(chunks=2, chunk_size=6, errors=1)
    matrix = np.random.default_rng(1).integers(0, 12, (400, 12)).astype("<u2")
    matrix[::3, :6] = matrix[1::3, 6:] = 0
    matrix[2:36:3] = 20 + np.eye(12)
    rows = [(node, row.tobytes()) for node, row in enumerate(matrix)]
    signatures_df = create_df(spark, rows, "node bigint, signature binary")
    component_ids = dict(find_hamming_components(signatures_df, index).collect())
    expected = reference_connected_components(
        range(400), lambda a, b: (matrix[a] != matrix[b]).sum() <= 3
    )
    assert 60 < len(component_ids) < 279
    actual = reference_connected_components(
        range(400), lambda a, b: component_ids.get(a, a) == component_ids.get(b, b)
    )
    assert actual == expected


def test_hot_key_of_dissimilar_signatures_is_split_by_rebucketing(
    spark, monkeypatch, tile_rows
):
    monkeypatch.setattr(linking, "CELL_BYTES", 10_000)
    index = HammingIndex()
    matrix = np.random.default_rng(1).integers(
        0, 1 << 16, (2000, index.symbols), np.uint16
    )
    matrix[:1000, : index.chunk_size], matrix[1000:, : index.chunk_size] = 0, 7
    # Create 100 pairs at the maximum distance that collide only on the first hot key.
    flip_mask = np.arange(index.symbols) % index.chunk_size <= index.errors
    flip_mask[0] = False
    matrix[100:200] = matrix[:100] ^ flip_mask
    rows = [(node, row.astype("<u2").tobytes()) for node, row in enumerate(matrix)]
    result_df = find_hamming_components(
        create_df(spark, rows, "node bigint, signature binary"), index
    )
    assert dict(result_df.collect()) == {node: node % 100 for node in range(200)}
    assert 0 < max(tile_rows) < len(rows)


@given(
    st.lists(st.integers(1, 25), min_size=1, max_size=3),
    st.floats(0, 0.3),
    st.integers(0, 99),
)
def test_connecting_pairs_match_brute_force_components_per_cell(sizes, density, seed):
    cells = np.repeat(range(len(sizes)), sizes)
    rows = np.arange(len(cells))
    upper_triangle = np.triu(
        np.random.default_rng(seed).random((len(rows), len(rows))) < density
    )
    adjacency = upper_triangle | upper_triangle.T
    pairs = linking._find_connecting_pairs(cells, rows, lambda a, b: adjacency[a, b])
    edges = set(map(frozenset, pairs.T))
    expected = reference_connected_components(
        rows, lambda a, b: cells[a] == cells[b] and adjacency[a, b]
    )
    assert (
        reference_connected_components(rows, lambda a, b: {a, b} in edges) == expected
    )


def test_signature_distance_estimates_jaccard_without_bias():
    base, errors = words(400, 1), []
    for seed in range(200):
        pair = [
            " ".join(words(60, seed) + base[seed:] + words(50, n)).encode()
            for n in (-1, 900)
        ]
        signatures = pa.array(
            [sketch["signature"] for sketch in DEFAULT_SIMILARITY.sketches(pair)]
        )
        a, b = DEFAULT_SIMILARITY.index.matrix(signatures)
        errors.append(
            (a == b).mean() - jaccard(*map(DEFAULT_SIMILARITY.shingles, pair))
        )
    assert abs(np.mean(errors)) < 0.05 and np.std(errors) < 0.04


def test_group_exceeding_cell_size_preserves_connectivity(spark, monkeypatch):
    monkeypatch.setattr(linking, "CELL_BYTES", 40_000)
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(1)
    base = words(100, 1)
    chain = words(600, 2)
    texts = [
        [f"x{n}" if rng.random() < n / 3000 else w for w in base] for n in range(200)
    ]
    texts += [chain[start : start + 100] for start in range(0, 500, 13) if start != 260]
    rng.shuffle(texts)
    shingles = [{tuple(tokens[n : n + 5]) for n in range(96)} for tokens in texts]
    expected = reference_connected_components(
        range(len(shingles)), lambda a, b: jaccard(shingles[a], shingles[b]) >= 0.75
    )
    result_df = find_near_duplicates(documents(spark, enumerate(map(" ".join, texts))))
    assert dict(result_df.select("doc_id", "component_id").collect()) == expected
    assert 20 < len(set(expected.values())) < 150


def test_long_revision_chain_is_verified_per_bucket(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(linking, "CELL_BYTES", 40_000)
    # Each revision shifts by 9 words. Across a gap, signatures are close but shingle sets are not.
    chain = words(9000, 1)
    revisions = {
        n: " ".join(chain[9 * n : 9 * n + 100]) for n in range(900) if n % 300 != 299
    }
    result_df = find_near_duplicates(documents(spark, revisions.items()))
    expected = {n: n // 300 * 300 for n in revisions}
    assert dict(result_df.select("doc_id", "component_id").collect()) == expected
    assert 0 < max(tile_rows) < 20 * len(revisions)


def test_edge_case_rows(spark):
    long_text = generate_text(200_000, 1)
    eight_words = "a b c d e f g h"
    rows = [
        (None, "Two\tWORDS"),
        (1, None),
        (2, ""),
        (3, " \n"),
        *[(4, "two words")] * 2,
        (5, "É"),
        (6, "é"),
        (7, long_text),
        (8, long_text + " more"),
        (9, eight_words),
        (10, eight_words[:-2]),
        (11, eight_words[:-4]),
    ]
    docs_df = documents(spark, rows)
    assert collect_sorted_tuples(find_near_duplicates(docs_df)) == [
        (None, 1, 4, False),
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        *[(4, 1, 4, True)] * 2,
        (5, 1, 5, True),
        (6, 1, 6, True),
        (7, len(DEFAULT_SIMILARITY.shingles(long_text.encode())), 7, True),
        (8, len(DEFAULT_SIMILARITY.shingles(long_text.encode())) + 1, 7, False),
        (9, 4, 9, True),
        (10, 3, 9, False),
        (11, 2, 11, True),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        9,
        11,
    ]


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_threshold_too_low_for_index():
    with pytest.raises(ValueError, match="miss pairs"):
        SimilaritySettings(threshold=0.6)
