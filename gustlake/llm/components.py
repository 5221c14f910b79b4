"""Connected components using union-find, implemented with joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustlake.llm.workspace import Workspace


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return `item` and its component's `root` for each vertex in `edges` (`item`, `other`).

    Each iteration merges every vertex with a neighbour, rewrites the edges to connect the merged
    sets and drops self-loops. The first iteration follows edge direction, which resolves a star
    graph immediately. Later ones choose neighbours by a reseeded hash, so any graph, even a chain,
    shrinks by a constant factor. The root is an arbitrary member of its component.
    """
    edges, edge_count = _checkpoint_unresolved_edges(
        edges.select("item", "other"), workspace
    )
    parent_mappings = []
    while edge_count:
        merge_targets = (
            _find_min_neighbours(edges, seed=len(parent_mappings))
            if parent_mappings
            else _find_merge_targets(edges)
        )
        parents = workspace.lookup(merge_targets)
        parent_mappings.append(parents)
        contracted_edges = relabel(relabel(edges, "item", parents), "other", parents)
        edges, edge_count = _checkpoint_unresolved_edges(contracted_edges, workspace)

    roots = parent_mappings[0] if parent_mappings else edges.toDF("item", "root")
    for parents in parent_mappings[1:]:
        roots = relabel(roots, "root", parents)
    return roots


def relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each vertex in `column` with its root, if it has one."""
    label_mapping = roots.select(
        F.col("item").alias("old_label"), F.col("root").alias("new_label")
    )
    joined = df.join(label_mapping, F.col(column) == F.col("old_label"), "left")
    return joined.withColumn(column, F.coalesce("new_label", column)).drop(
        "old_label", "new_label"
    )


def _checkpoint_unresolved_edges(
    edges: DataFrame, workspace: Workspace
) -> tuple[DataFrame, int]:
    return workspace.keep_with_total(edges.filter("item != other"), F.lit(1))


def _find_merge_targets(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr("stack(2, item, other, other, NULL) AS (item, other)")
    return endpoints.groupBy("item").agg(
        F.coalesce(F.min("other"), "item").alias("root")
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_vertex_expr = (
        f"if(xxhash64({seed}, item) < xxhash64({seed}, other), item, other) AS lower"
    )
    endpoints = edges.selectExpr(min_vertex_expr, "explode(array(item, other)) AS item")
    rank = F.xxhash64(F.lit(seed), "lower")
    return endpoints.groupBy("item").agg(F.min_by("lower", rank).alias("root"))
