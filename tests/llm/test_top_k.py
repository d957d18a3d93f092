"""Test histogram-based top-k selection against a full sort of all scores."""

import random

from tagloom.llm import statements
from tagloom.llm import top_k as search
from tagloom.llm.queries import nearest_vectors
from tagloom.operators import broadcasts
from tests.llm.support import (
    write_table,
    get_executed_plan,
    query_duckdb,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    create_df,
    collect_dicts,
    collect_sorted_tuples,
)


def vectors_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "vec_id bigint, vector bigint[]")
    )


def brute_force_top_k(queries, corpus, k):
    for query_id, query in sorted(queries):
        scores = [
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in corpus
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def test_job_matches_reference_sql(spark, data_dir):
    source_dir = data_dir / "sf0.1"
    expected = query_duckdb(source_dir, statements.NEAREST_VECTORS_SQL)
    assert_same_rows(collect_dicts(nearest_vectors(spark, source_dir)), expected)


def test_ties_and_duplicates_across_blocks_and_broadcast_batches(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERY_BLOCK", 7)
    monkeypatch.setattr(search, "CORPUS_BLOCK", 16)
    monkeypatch.setattr(search, "BINS", 8)
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_BYTES", 1700)
    rng = random.Random(1)
    corpus = [
        (n, rng.choices(range(-2, 3), k=4) if n % 3 else [2, 1, 0, 2])
        for n in range(300)
    ]
    corpus += [
        corpus[1],
        (-5, []),
        (-6, [0, 0, 0, 0]),
        (-7, [2]),
        (-8, [1, 1, 1, 1, 1]),
    ]
    queries = corpus[:20] + corpus[-4:]
    result_df = search.top_k(
        vectors_df(spark, queries + queries[:2]), vectors_df(spark, corpus), 40
    )
    assert collect_sorted_tuples(result_df) == list(
        brute_force_top_k(queries, corpus, 40)
    )


def test_batches_respect_broadcast_limit_and_do_not_shuffle_corpus(spark, monkeypatch):
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_BYTES", 400)
    batches = set()
    plans = []
    original_tiles = search._tiles

    def spy_tiles(blocks, groups, ranges):
        batches.add(tuple(sorted(row.vec_id for row in ranges.collect())))
        plans.append(
            get_executed_plan(tiles_df := original_tiles(blocks, groups, ranges))
        )
        return tiles_df

    monkeypatch.setattr(search, "_tiles", spy_tiles)
    # Three short vectors fit in a broadcast batch. The long vector exceeds the limit on its own.
    corpus = [(n, [n - 2, 1]) for n in range(5)] + [(5, [1] * 100)]
    result_df = search.top_k(vectors_df(spark, corpus), vectors_df(spark, corpus), 2)
    assert collect_sorted_tuples(result_df) == list(
        brute_force_top_k(corpus, corpus, 2)
    )
    assert (5,) in batches and max(map(len, batches)) <= 3
    assert not any(
        "Exchange" in plan.partition("BroadcastExchange")[0] for plan in plans
    )


def test_scores_beyond_double_precision_and_fewer_rows_than_k(spark):
    corpus = [(n, [10**9 + 1, n]) for n in range(4)]
    result_df = search.top_k(vectors_df(spark, corpus), vectors_df(spark, corpus), 9)
    assert collect_sorted_tuples(result_df) == list(
        brute_force_top_k(corpus, corpus, 9)
    )


def test_invalid_vectors_are_excluded(spark, tmp_path):
    invalid_vectors = [
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1e30, 1.0],
        [1e7, 1.0],
    ]
    rows = [(0, [1.0, -0.001]), (1, [0.5, 0.5]), (None, [9.0, 9.0])]
    rows += [(50 * n, vector) for n, vector in enumerate(invalid_vectors, 1)]
    embeddings_df = create_df(spark, rows, "vec_id bigint, embedding float[]")
    source_dir = write_table(embeddings_df, tmp_path, "embeddings")
    assert collect_sorted_tuples(nearest_vectors(spark, source_dir)) == [
        (0, 1, 1, 256 * 128 - 128)
    ]


def test_empty_tables_and_query_without_candidates(spark):
    empty_df = vectors_df(spark, [])
    single_df = vectors_df(spark, [(1, [3])])
    for queries_df, corpus_df in [
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ]:
        assert search.top_k(queries_df, corpus_df, 2).collect() == []
    assert collect_sorted_tuples(
        search.top_k(single_df, single_df, 2, exclude_own=False)
    ) == [(1, 1, 1, 9)]
