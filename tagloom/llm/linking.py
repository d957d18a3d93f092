"""Connected components over edges found by pairwise comparison within groups.

Candidate pairs are never materialized as rows. A task compares the members of a cell (a
size-limited bucket), skips pairs that are already connected, and emits at most one edge per member.

Groups that exceed one cell take two passes. The first hash-partitions the group into cells twice,
which connects a dense group at linear cost. The second compares every member outside the group's
largest component with all other members, one tile per task, so no edge is missed. Only this second
pass is superlinear. If a sparse group can be split into smaller parts that cover all of its edges,
the second pass runs on those parts instead.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, expr

from tagloom.llm.arrays import find_runs
from tagloom.llm.batches import Batches, map_batches
from tagloom.operators.broadcasts import broadcast_if_small
from tagloom.operators.graphs import connected_components
from tagloom.session import store

CELL_BYTES = 2 << 20
TASK_LINKS = 1_000_000
# A group is only worth splitting if tiling it exceeds this replication factor.
MAX_REPLICATION = 4
_SHORT_SWEEP_LENGTH = 4

# Takes a table and returns a vectorized predicate over pairs of row indices.
ComparatorFactory = Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]
# Maps nodes to rows of ``part`` (non-negative) and ``node`` in which linked nodes share a part.
GroupSplitter = Callable[[DataFrame], DataFrame]

_WHOLE_GROUP = -1
_LINK_SCHEMA = "node bigint, component bigint"


def link_within_groups(
    members: DataFrame,
    nodes: DataFrame,
    comparer: ComparatorFactory,
    owner: ComparatorFactory | None = None,
    parts_of: GroupSplitter | None = None,
) -> DataFrame:
    """Return the ``component`` of every ``node`` linked to another member of one of its groups.

    ``members`` has ``group``, ``node`` and the node's ``weight`` in bytes. ``nodes`` has one row
    per ``node`` with the columns that the comparer reads. Both are read more than once.

    ``owner`` optionally deduplicates edges across overlapping groups. Its predicate checks whether
    the ``group`` of two rows is the first, in some fixed order, that contains both.

    ``parts_of`` optionally splits large groups. It affects performance but never the result.
    """

    def find_edges(cells: DataFrame) -> DataFrame:
        rows = (
            cells.join(nodes, "node").repartition("cell").sortWithinPartitions("cell")
        )
        return map_batches(
            rows, partial(_find_spanning_edges, comparer, owner), _LINK_SCHEMA
        )

    cell_counts = members.groupBy("group").agg(
        ceil(F.sum("weight") / CELL_BYTES).alias("cells")
    )
    members = store(members.join(cell_counts, "group"))
    initial_cells = members.selectExpr(
        "*", "explode(sequence(1, least(cells, 2))) AS deal"
    ).selectExpr(
        "xxhash64(group, deal, pmod(xxhash64(node, group, deal), cells)) AS cell",
        "group",
        "node",
        "node AS component",
    )
    components = _resolve_components(find_edges(initial_cells))

    large_group_members = members.filter("cells > 1")
    if large_group_members.isEmpty():
        return components
    known = large_group_members.join(components, "node", "left").selectExpr(
        "group",
        f"{_WHOLE_GROUP}L AS part",
        "node",
        "weight",
        "coalesce(component, node) AS component",
    )
    if parts_of:
        known = _split_groups_if_cheaper(store(known), parts_of)
    return _resolve_components(components.union(find_edges(_open_tiles(known))))


def _plan_tile_layouts(known: DataFrame) -> DataFrame:
    """Return each disconnected part's largest component (``main``), block counts and ``cost``."""
    return (
        known.groupBy("group", "part", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group", "part")
        .agg(
            expr("max(struct(weight, component)) AS main"), expr("sum(weight) AS total")
        )
        .filter("total > main.weight")
        .withColumn("open", expr(f"ceil((total - main.weight) / {CELL_BYTES})"))
        .withColumn("closed", expr(f"ceil(main.weight / {CELL_BYTES})"))
        .selectExpr(
            "group",
            "part",
            "main.component AS main",
            "open",
            "closed",
            "double(total) * open + double(total - main.weight) * (closed - 1) AS cost",
        )
    )


def _split_groups_if_cheaper(known: DataFrame, parts_of: GroupSplitter) -> DataFrame:
    """Replace highly replicated groups with their parts where that lowers the tiling cost."""
    expensive_groups = _plan_tile_layouts(known).filter(f"open > {MAX_REPLICATION}")
    if expensive_groups.isEmpty():
        return known
    members = known.join(store(expensive_groups), "group", "left_semi").drop("part")
    split_members = members.join(parts_of(members.select("node").distinct()), "node")
    candidates = store(known.unionByName(split_members))
    is_whole = f"part = {_WHOLE_GROUP}"
    is_cheap = f"bool_or({is_whole} AND open <= {MAX_REPLICATION})"
    split_savings = f"sum(IF({is_whole}, cost, -cost))"
    keep_whole = expr(f"{is_cheap} OR {split_savings} <= 0 AS whole")
    split_decisions = broadcast_if_small(
        _plan_tile_layouts(candidates).groupBy("group").agg(keep_whole)
    )
    flagged_candidates = candidates.withColumn("whole", expr(is_whole))
    return flagged_candidates.join(split_decisions, ["group", "whole"], "left_semi")


def _open_tiles(known: DataFrame) -> DataFrame:
    """Build cells that cover every pair in a part, except pairs within its largest component.

    Members outside that component are hashed into the first ``open`` blocks, and members inside it
    into the remaining blocks. A tile is a pair of blocks, at least one of which is open.
    """
    block = "IF(component = main, open + pmod(xxhash64(node), closed), pmod(xxhash64(node), open))"
    paired_blocks = (
        "explode(sequence(0, IF(component = main, open, open + closed) - 1))"
    )
    return (
        known.join(_plan_tile_layouts(known), ["group", "part"])
        .selectExpr("*", f"{block} AS block", f"{paired_blocks} AS other")
        .filter("block != other")
        .selectExpr(
            "xxhash64(group, part, least(block, other), greatest(block, other)) AS cell",
            "group",
            "node",
            "component",
        )
    )


def _resolve_components(edges: DataFrame) -> DataFrame:
    """Compute connected components in one task if the edges fit, otherwise by graph contraction."""
    edges = store(edges.filter("node != component"))
    if edges.count() > TASK_LINKS:
        return store(connected_components(edges.toDF("a", "b")))
    return store(
        map_batches(edges.coalesce(1), _resolve_components_locally, _LINK_SCHEMA)
    )


def _find_spanning_edges(
    comparer: ComparatorFactory, owner: ComparatorFactory | None, batches: Batches
) -> Batches:
    for table in _rebatch_by_cell(batches):
        component_ids, component_indices = np.unique(
            table["component"].to_numpy(), return_inverse=True
        )
        pairs = _find_connecting_pairs(
            table["cell"].to_numpy(), component_indices, comparer(table)
        )
        if owner:
            pairs = pairs[:, owner(table)(*pairs)]
        roots = _union_find(np.arange(len(component_ids)), *component_indices[pairs])
        is_merged = roots != np.arange(len(component_ids))
        yield pa.record_batch(
            {
                "node": component_ids[is_merged],
                "component": component_ids[roots[is_merged]],
            }
        )


def _find_connecting_pairs(
    cells: np.ndarray, known: np.ndarray, are_linked: Callable
) -> np.ndarray:
    """Find enough linked row pairs to merge all connectable ``known`` components in each cell.

    A sweep compares each row with later rows of its cell at increasing offsets, vectorized across
    all cells. After a short initial sweep, only rows outside their cell's largest component need
    to be compared with all other rows.
    """
    starts, lengths = find_runs(cells)
    cell_end = np.repeat(starts + lengths, lengths)
    cell_component_keys = cell_end * len(cells) + known
    _, first_rows, labels = np.unique(
        cell_component_keys, return_index=True, return_inverse=True
    )
    pairs = [np.zeros((2, 0), int)]

    def sweep(
        roots: np.ndarray, order: np.ndarray, positions: np.ndarray, max_offset: int
    ) -> np.ndarray:
        for offset in range(1, max_offset + 1):
            positions = positions[positions + offset < cell_end[positions]]
            if not positions.size:
                break
            candidates = order[np.stack([positions, positions + offset])]
            unconnected = candidates[:, roots[candidates[0]] != roots[candidates[1]]]
            pairs.append(unconnected[:, are_linked(*unconnected)])
            roots = _union_find(roots, *pairs[-1])
        return roots

    rows = np.arange(len(cells))
    roots = sweep(first_rows[labels], rows, rows, _SHORT_SWEEP_LENGTH)
    size_order = np.lexsort((roots, np.bincount(roots)[roots], cell_end))
    is_outside_largest = roots[size_order] != roots[size_order[cell_end - 1]]
    needs_full_sweep = np.repeat(lengths > _SHORT_SWEEP_LENGTH + 1, lengths)
    sweep(roots, size_order, rows[is_outside_largest & needs_full_sweep], len(cells))
    return np.hstack(pairs)


def _rebatch_by_cell(batches: Batches) -> Iterator[pa.Table]:
    """Regroup batches sorted by cell into tables so that no cell spans two tables."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        last_cell_start = find_runs(table["cell"].to_numpy())[0][-1]
        if last_cell_start:
            yield table.slice(0, last_cell_start)
        buffered = table.slice(last_cell_start).to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _resolve_components_locally(batches: Batches) -> Batches:
    if edges := [np.stack([batch["node"], batch["component"]]) for batch in batches]:
        node_ids, endpoints = np.unique(np.hstack(edges), return_inverse=True)
        roots = _union_find(np.arange(len(node_ids)), *endpoints.reshape(2, -1))
        yield pa.record_batch({"node": node_ids, "component": node_ids[roots]})


def _union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Vectorized union-find: attach each pair's larger root to the smaller, then compress paths."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
