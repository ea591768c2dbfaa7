"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Node ids are unique within a ``scope``, such as a school. Each iteration is checkpointed to shared storage,
replacing the previous checkpoint, so query plans stay short and a lost executor costs at most one iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join
from rollbook.storage.workspace import IterationCheckpointer


def connected_components(
    df: DataFrame, scope: Sequence[str], src_col: str, dst_col: str
) -> DataFrame:
    """Label each node in an edge list with the minimum node of its connected component.

    Returns the scope columns, ``node`` and ``component`` for every node except each component's minimum.
    Edges are rewired by alternating large-star and small-star steps (Kiveris et al., "Connected Components
    in MapReduce and Beyond", 2014), which never increases the edge count or collects a node's adjacency list.
    """
    oriented_edges = df.where(F.col(src_col) != F.col(dst_col)).select(
        *scope,
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("component"),
    )
    checkpointer = IterationCheckpointer()
    edges = checkpointer.store(oriented_edges.distinct())
    while not _is_star_forest(edges, scope):
        edges = checkpointer.store(_small_star(_large_star(edges, scope), scope))
    return edges


def _find_min_neighbours(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    return edges.groupBy(*scope, "node").agg(F.min("component").alias("least"))


def _large_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = _find_min_neighbours(edges, scope).withColumnRenamed(
        "node", "component"
    )
    joined = lookup_join(edges, min_neighbours, [*scope, "component"], "left")
    return joined.select(
        *scope, "node", F.coalesce("least", "component").alias("component")
    ).distinct()


def _small_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    joined = lookup_join(edges, _find_min_neighbours(edges, scope), [*scope, "node"])
    src = F.when(F.col("component") == F.col("least"), F.col("node")).otherwise(
        F.col("component")
    )
    return joined.select(
        *scope, src.alias("node"), F.col("least").alias("component")
    ).distinct()


def _is_star_forest(edges: DataFrame, scope: Sequence[str]) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints = edges.select(
        *scope, F.posexplode(F.array("node", "component")).alias("end", "node")
    )
    violates_star = F.some(F.col("end") == 0) & (F.count("*") > 1)
    return (
        endpoints.groupBy(*scope, "node")
        .agg(violates_star.alias("tangled"))
        .where("tangled")
        .isEmpty()
    )


def resolve_roots(
    df: DataFrame, scope: Sequence[str], node_col: str, parent_col: str
) -> DataFrame:
    """Resolve each node's root by following parent pointers. A root is a node that is its own parent.

    Returns the scope columns, ``node_col``, ``status``, ``root`` and ``depth``. The status is ``ok`` if a root is
    reached, ``broken`` if an ancestor is missing, and ``cycle`` if the path leads into a cycle; only ``ok``
    rows have a root and depth. Each iteration doubles the distance covered (pointer jumping), so if an iteration
    resolves no nodes, all remaining paths lead into cycles.
    """
    is_root = F.col(parent_col) == F.col(node_col)
    paths = df.select(
        *scope,
        node_col,
        F.col(parent_col).alias("root"),
        F.when(is_root, 0).otherwise(1).cast("bigint").alias("depth"),
        F.when(is_root, "ok").alias("status"),
    )
    checkpointer = IterationCheckpointer()
    prev_unresolved_count = None
    while True:
        paths = checkpointer.store(_jump_pointers(paths, scope, node_col))
        unresolved_count = paths.where(F.isnull("status")).count()
        if unresolved_count in (0, prev_unresolved_count):
            break
        prev_unresolved_count = unresolved_count

    has_root = F.col("status") == "ok"
    return paths.select(
        *scope,
        node_col,
        F.coalesce("status", F.lit("cycle")).alias("status"),
        F.when(has_root, F.col("root")).alias("root"),
        F.when(has_root, F.col("depth")).alias("depth"),
    )


def _jump_pointers(paths: DataFrame, scope: Sequence[str], node_col: str) -> DataFrame:
    """Extend each unresolved path with the path of the ancestor it currently points to."""
    ancestors = paths.select(
        *scope,
        F.col(node_col).alias("root"),
        F.struct("root", "depth", "status").alias("next"),
    )
    extended = lookup_join(
        paths.where(F.isnull("status")), ancestors, [*scope, "root"], "left"
    ).select(
        *scope,
        node_col,
        "next.root",
        (F.col("depth") + F.col("next.depth")).alias("depth"),
        F.when(F.isnull("next"), "broken")
        .otherwise(F.col("next.status"))
        .alias("status"),
    )
    return paths.where(F.isnotnull("status")).unionByName(extended)
