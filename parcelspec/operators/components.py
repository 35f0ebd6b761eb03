"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Unlike label
propagation, it halves a path's length in each iteration and never adds edges. Every step is a partially
aggregated minimum and a `skew_join`, so no single task has to collect all of a node's neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspec.operators.joins import skew_join
from parcelspec.storage.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with its `component`, identified by the component's smallest node.

    `edges` must have two non-null columns of the same orderable type. Runs eagerly, one job per iteration.
    """
    endpoint_cols = edges.columns
    parent_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    parent_edges = stage(parent_edges.filter("node <> parent").distinct(), "links")
    while not _is_star_forest(parent_edges):
        parent_edges = stage(_small_star(_large_star(parent_edges)), "links")
    roots = parent_edges.select("parent", "parent").distinct()
    return parent_edges.select("node", "parent").union(roots).toDF("node", "component")


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to that node's minimum parent."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = skew_join(edges, grandparents, ["parent"], "left")
    return joined.selectExpr("node", "coalesce(lowest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent and attach its other parents to that minimum."""
    joined = skew_join(edges, _get_min_parents(edges), ["node"])
    return joined.selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node is either a leaf with exactly one parent or a root with none."""
    node_roles = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, parents, has_children)"
    )
    role_counts = node_roles.groupBy("node").agg(
        F.expr("sum(parents) + max(has_children) AS ties")
    )
    return role_counts.filter("ties > 1").isEmpty()
