"""Connected components of entities that share keys, such as an address or an account.

Follows the large-star and small-star method of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
A chain of n edges converges in about log n iterations. Both steps need only a per-node minimum, which is salted to
handle skew from nodes connected to a large part of the graph.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, least

from traitmill.operators.skew import with_group_min
from traitmill.sources.scratch import Scratch, materialize


def build_edges_by_shared_key(
    df: DataFrame, node_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """Build edges (``node``, ``root``) from each node to the smallest node with its key: one per row, not per pair."""
    with_root_df = with_group_min(
        df.dropna(subset=[node_col, *key_cols]), key_cols, node_col, "root"
    )
    return with_root_df.select(col(node_col).alias("node"), "root").filter(
        "node != root"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row of their own.

    ``edges`` has two node columns, in either order. Each iteration is materialized to shared storage, which truncates
    the lineage and lets the job survive executor loss.
    """
    node_cols = edges.columns
    directed_edges = edges.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    ).filter("node != root")
    with Scratch(edges.sparkSession) as scratch:
        current_edges = scratch.materialize(directed_edges.distinct())
        while not _is_star_forest(current_edges):
            current_edges = scratch.materialize(_small_star(_large_star(current_edges)))
        return materialize(current_edges)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, root, root, node) AS (centre, neighbour)"
    )
    with_min_df = with_group_min(symmetric_edges, ["centre"], "neighbour", "smallest")
    return with_min_df.filter("neighbour > centre").selectExpr(
        "neighbour AS node", "least(centre, smallest) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min_df = with_group_min(edges, ["node"], "root", "smallest")
    return with_min_df.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (member, points)"
    )
    return (
        endpoints.groupBy("member")
        .agg(expr("bool_or(points) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )
