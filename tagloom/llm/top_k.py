"""Exact top-k inner-product search by distributed histogram selection.

Every query is scored against every vector, block by block, without materializing the score matrix.
Each pass aggregates a histogram of each query's scores across all tasks and narrows the query's
range to the bin containing its kth score. Once every range is a single value, a final pass keeps
the scores above it and the ties with the smallest ids. Memory use does not depend on k.

The corpus is never shuffled. Queries are broadcast in batches sized to fit the broadcast limit.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    transform,
    when,
)

from tagloom.functions.columns import ColumnOrName
from tagloom.llm.batches import Batches, map_batches
from tagloom.operators import broadcasts
from tagloom.session import store

BINS = 512
QUERY_BLOCK = 512
CORPUS_BLOCK = 2048

# Up to this squared norm, scores and their differences fit in 64 bits.
_MAX_SQUARED_NORM = 2.0**61
# Leave headroom so that hash skew rarely pushes a query batch over the broadcast limit.
_BROADCAST_FILL_RATIO = 0.9


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or to null if it is non-finite or too large."""

    def quantize_component(value):
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**62, floor(scaled))

    return transform(vector, quantize_component)


def top_k(
    queries: DataFrame, corpus: DataFrame, k: int, exclude_own: bool = True
) -> DataFrame:
    """Return up to ``k`` highest inner products per query, breaking ties by smallest id.

    Both inputs have ``vec_id`` and an integer ``vector``. Returns ``query_id``, ``rank`` (1-based),
    ``vec_id`` and ``score``. With ``exclude_own``, rows with the query's own id are excluded.

    A row is dropped if its id, its vector or any component is null, or if its norm is so large
    (about 1.5e9) that scores could overflow. Vectors with fewer dimensions, including empty ones,
    are zero-padded. Duplicate corpus rows are ranked separately, and queries are deduplicated.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    block_schema = (
        "rows array<struct<vec_id: bigint, vector: array<bigint>>>, length double"
    )
    blocks = store(
        map_batches(_filter_valid_vectors(corpus), _build_corpus_blocks, block_schema)
    )
    max_norm = blocks.agg(F.max("length")).first()[0] or 0.0

    # Bound the scores using the Cauchy-Schwarz inequality, with a margin for rounding error.
    score_bound = ceil(col("length") * (max_norm * (1 + 1e-9)))
    ranges = store(
        _filter_valid_vectors(queries)
        .distinct()
        .select(
            monotonically_increasing_id().alias("query"),
            "vec_id",
            "vector",
            (-score_bound).alias("low"),
            score_bound.alias("high"),
            lit(k).cast("long").alias("needed"),
        )
    )
    results = (
        _search_query_batch(blocks, batch, k, exclude_own)
        for batch in _split_query_batches(ranges)
    )
    return reduce(lambda acc, df: acc.union(df), results)


class _QueryBatch(NamedTuple):
    """Queries that fit in one broadcast: their score ranges, count and maximum range width."""

    ranges: DataFrame
    n_queries: int
    widest: int


class _ScoreTile(NamedTuple):
    """The score matrix of a query block (rows) against a corpus block (columns, sorted by id)."""

    queries: dict[str, np.ndarray]
    vec_ids: np.ndarray
    scores: np.ndarray


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    squared_norm = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
    return rows.selectExpr(
        "bigint(vec_id) AS vec_id",
        "CAST(vector AS array<bigint>) AS vector",
        f"sqrt({squared_norm}) AS length",
    ).filter(f"vec_id IS NOT NULL AND length <= {math.sqrt(_MAX_SQUARED_NORM)}")


def _split_query_batches(ranges: DataFrame, depth: int = 0) -> Iterator[_QueryBatch]:
    """Split queries by hash until each batch fits the broadcast limit or is a single query."""
    n_queries, size_bytes, max_width = ranges.selectExpr(
        "count(*)",
        "coalesce(sum(8 * size(vector) + 96), 0)",
        "coalesce(max(high - low), 0)",
    ).first()
    if size_bytes <= broadcasts.MAX_BROADCAST_BYTES or n_queries == 1:
        yield _QueryBatch(ranges, n_queries, max_width)
        return
    n_buckets = min(
        n_queries,
        math.ceil(
            size_bytes / (_BROADCAST_FILL_RATIO * broadcasts.MAX_BROADCAST_BYTES)
        ),
    )
    for bucket in range(n_buckets):
        bucket_ranges = ranges.filter(
            f"pmod(xxhash64({depth}, query), {n_buckets}) = {bucket}"
        )
        yield from (
            batch
            for batch in _split_query_batches(bucket_ranges, depth + 1)
            if batch.n_queries
        )


def _search_query_batch(
    blocks: DataFrame, query_batch: _QueryBatch, k: int, exclude_own: bool
) -> DataFrame:
    """Search one query batch, materializing the result so that its broadcasts can be released."""
    ranges, n_queries, max_width = query_batch
    build_tiles = partial(_tiles, blocks, math.ceil(max(n_queries, 1) / QUERY_BLOCK))
    while max_width > 0:
        compute_histograms = partial(_map_tiles, _compute_score_histogram, exclude_own)
        bin_counts = map_batches(
            build_tiles(ranges),
            compute_histograms,
            "query bigint, bin bigint, count bigint",
        )
        ranges = store(_narrow_score_ranges(ranges, bin_counts))
        max_width //= BINS

    schema = "query bigint, query_id bigint, vec_id bigint, score bigint"
    candidates = map_batches(
        build_tiles(ranges),
        partial(_map_tiles, _select_candidates, exclude_own),
        schema,
    )
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return store(ranked.filter(f"rank <= {k}"))


def _tiles(blocks: DataFrame, groups: int, ranges: DataFrame) -> DataFrame:
    """Pair every corpus block with each of the ``groups`` query blocks in a batch."""
    query_blocks = ranges.groupBy(
        expr(f"int(pmod(xxhash64(query), {groups})) AS group")
    ).agg(collect_list(struct(*ranges.columns)).alias("queries"))
    corpus_blocks = blocks.selectExpr(
        "rows", f"explode(sequence(0, {groups - 1})) AS group"
    )
    return corpus_blocks.join(broadcast(query_blocks), "group")


def _narrow_score_ranges(ranges: DataFrame, bin_counts: DataFrame) -> DataFrame:
    """Narrow each range to the bin containing the score at rank ``needed``.

    Falls back to the lowest non-empty bin if the range has fewer scores than that.
    """
    bin_desc_window = Window.partitionBy("query").orderBy(desc("bin"))
    histograms = (
        bin_counts.groupBy("query", "bin")
        .agg(F.sum("count").alias("count"))
        .withColumn("above", F.sum("count").over(bin_desc_window) - col("count"))
        .groupBy("query")
        .agg(expr("collect_list(struct(bin, above)) AS bins"))
    )
    return (
        ranges.join(histograms, "query")
        .withColumn(
            "found", expr("array_min(filter(bins, entry -> entry.above < needed))")
        )
        .withColumn("width", expr(f"(high - low) div {BINS} + 1"))
        .withColumn("start", expr("low + found.bin * width"))
        .selectExpr(
            "query",
            "vec_id",
            "vector",
            "start AS low",
            "least(high, start + width - 1) AS high",
            "needed - found.above AS needed",
        )
    )


def _build_corpus_blocks(batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), CORPUS_BLOCK):
            block = batch.slice(start, CORPUS_BLOCK).sort_by("vec_id")
            rows = block.select(["vec_id", "vector"]).to_struct_array()
            yield pa.record_batch(
                {
                    "rows": pa.ListArray.from_arrays([0, len(rows)], rows),
                    "length": [block["length"].to_numpy().max()],
                }
            )


def _map_tiles(
    step: Callable[[_ScoreTile], dict], exclude_own: bool, batches: Batches
) -> Batches:
    for queries, rows in _iter_block_pairs(batches):
        field_names = ("query", "vec_id", "low", "high", "needed")
        query_fields = {name: queries.field(name).to_numpy() for name in field_names}
        vec_ids = rows.field("vec_id").to_numpy()
        scores = _inner_products(queries.field("vector"), rows.field("vector"))
        if exclude_own:
            scores[query_fields["vec_id"][:, None] == vec_ids] = np.iinfo(np.int64).min
        yield pa.record_batch(step(_ScoreTile(query_fields, vec_ids, scores)))


def _iter_block_pairs(
    batches: Batches,
) -> Iterator[tuple[pa.StructArray, pa.StructArray]]:
    for batch in batches:
        for queries, rows in zip(batch["queries"], batch["rows"], strict=True):
            yield queries.values, rows.values


def _inner_products(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    a = _to_padded_matrix(left)
    b = _to_padded_matrix(right)
    n_dims = min(a.shape[1], b.shape[1])
    a, b = a[:, :n_dims], b[:, :n_dims]
    # Floating point is much faster, and exact as long as no sum can reach 2 ** 53.
    if int(abs(a).max(initial=0)) * int(abs(b).max(initial=0)) * n_dims < 1 << 53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _compute_score_histogram(tile: _ScoreTile) -> dict:
    """Count scores per query and bin.

    Bins below the tile's local top ``needed`` scores cannot affect the result and are pruned.
    """
    low, high, needed = (tile.queries[name] for name in ("low", "high", "needed"))
    in_range = (tile.scores >= low[:, None]) & (tile.scores <= high[:, None])
    rows = in_range.nonzero()[0]
    bins = (tile.scores[in_range] - low[rows]) // ((high - low) // BINS + 1)[rows]
    counts = np.bincount(rows * BINS + bins, minlength=len(low) * BINS).reshape(
        -1, BINS
    )
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    rows, bins = ((counts > 0) & (counts_above < needed[:, None])).nonzero()
    return {
        "query": tile.queries["query"][rows],
        "bin": bins,
        "count": counts[rows, bins],
    }


def _select_candidates(tile: _ScoreTile) -> dict:
    """Select the scores above each query's kth score, plus the first ``needed`` ties by id."""
    kth_score, needed = (tile.queries[name][:, None] for name in ("low", "needed"))
    ties = tile.scores == kth_score
    rows, columns = (
        (tile.scores > kth_score) | ties & (ties.cumsum(axis=1) <= needed)
    ).nonzero()
    return {
        "query": tile.queries["query"][rows],
        "query_id": tile.queries["vec_id"][rows],
        "vec_id": tile.vec_ids[columns],
        "score": tile.scores[rows, columns],
    }
