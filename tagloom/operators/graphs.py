"""Reachability and connected components, computed in O(log n) iterations of joins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tagloom.session import materialize, store


def find_reachable_nodes(start_nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return the start nodes and every ``node`` reachable from them via ``node -> next`` edges.

    Each node must have at most one outgoing edge, and paths must not cycle or merge. Uses pointer
    jumping: each iteration doubles both the jump distance and the length of the visited path.
    """
    visited_df = store(start_nodes_df)
    jumps_df = edges_df.filter("next IS NOT NULL")
    while True:
        new_nodes_df = jumps_df.join(visited_df, "node", "left_semi").selectExpr(
            "next AS node"
        )
        second_hop_df = jumps_df.selectExpr("node AS next", "next AS beyond")
        doubled_jumps_df = jumps_df.join(second_hop_df, "next").selectExpr(
            "node", "beyond AS next"
        )
        union_df = store(
            doubled_jumps_df.unionByName(new_nodes_df, allowMissingColumns=True)
        )
        new_nodes_df = union_df.filter("next IS NULL").drop("next")
        jumps_df = union_df.filter("next IS NOT NULL")
        if new_nodes_df.isEmpty():
            return visited_df
        visited_df = visited_df.unionByName(new_nodes_df)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with a representative ``component``.

    Uses randomized contraction. Each iteration reseeds the hash, labels every node with the
    lowest-hashing node among itself and its neighbours, and drops edges whose endpoints share a
    label. The graph shrinks by a constant fraction per iteration regardless of its topology
    (Bögeholz, Brand and Todor, "In-database connected component analysis"). Nodes that have only
    self-loops are omitted.
    """
    label_dfs: list[DataFrame] = []
    edges_df = store(edges_df.filter("a != b"))
    while not edges_df.isEmpty():
        rank_exprs = [
            f"struct(xxhash64({endpoint}, {len(label_dfs)}) AS rank, {endpoint} AS node)"
            for endpoint in "ab"
        ]
        labels_df = materialize(
            edges_df.selectExpr(
                "explode(array(a, b)) AS node",
                f"least({', '.join(rank_exprs)}) AS first",
            )
            .groupBy("node")
            .agg(expr("min(first).node AS component"))
        )
        label_dfs.append(labels_df)
        edges_df = store(
            edges_df.join(labels_df.toDF("a", "label_a"), "a")
            .join(labels_df.toDF("b", "label_b"), "b")
            .filter("label_a != label_b")
            .selectExpr(
                "least(label_a, label_b) AS a", "greatest(label_a, label_b) AS b"
            )
            .distinct()
        )
    if not label_dfs:
        return edges_df.toDF("node", "component")
    # Resolve labels in reverse iteration order so the smallest tables are joined first.
    resolved_df = label_dfs.pop()
    for labels_df in reversed(label_dfs):
        resolved_df = labels_df.join(
            resolved_df.toDF("component", "final"), "component", "left"
        ).selectExpr("node", "coalesce(final, component) AS component")
    return resolved_df
