"""Exact single-linkage clustering of 3D points without pairwise comparisons.

Two points are neighbours when they differ by less than `threshold` on every axis (Chebyshev distance).
Space is divided into a grid of cubic cells of that size, so all points in a cell are neighbours and any
other neighbours lie in the 26 adjacent cells. One sorted sweep over the points of two adjacent cells
determines whether they are connected, and the clusters are the connected components of the cell graph.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from itertools import product
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelspec.operators.components import connected_components
from parcelspec.operators.joins import skew_join

AXES = range(3)

# The 13 offsets that cover every pair of adjacent cells exactly once.
NEIGHBOR_OFFSETS = [
    offset for offset in product((-1, 0, 1), repeat=3) if offset > (0, 0, 0)
]


def with_cluster(
    points: DataFrame,
    key_cols: Sequence[str],
    axis_cols: Sequence[str],
    threshold: Decimal,
) -> DataFrame:
    """Add a `cluster` ID shared by points that have the same key and are connected through neighbours.

    `points` must hold distinct coordinates with at most two decimal places. It is read several times, so stage it.
    """
    cell_size = ceil(threshold * 100)
    scaled_coords = [f"CAST({axis} * 100 AS BIGINT)" for axis in axis_cols]
    cell_indices = [
        f"({coord} - pmod({coord}, {cell_size})) DIV {cell_size} AS c{i}"
        for i, coord in enumerate(scaled_coords)
    ]
    cell_points = points.selectExpr(
        "*",
        f"struct({', '.join([*key_cols, *cell_indices])}) AS cell",
        f"array({', '.join(f'pmod({coord}, {cell_size})' for coord in scaled_coords)}) AS offsets",
    )
    adjacent_cells = _find_adjacent_cells(
        cell_points.select("cell").distinct(), key_cols
    )
    cell_edges = _find_connected_cells(
        adjacent_cells, cell_points.select("cell", "offsets"), cell_size
    )
    clusters = connected_components(cell_edges).toDF("cell", "cluster")
    joined = skew_join(cell_points, clusters, ["cell"], "left")
    return joined.selectExpr(*points.columns, "coalesce(cluster, cell) AS cluster")


def _find_adjacent_cells(cells: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Pair each occupied cell (`here`) with each adjacent occupied cell (`there`) at offset `step`."""
    offsets_sql = ", ".join(f"array{offset}" for offset in NEIGHBOR_OFFSETS)
    fields = [
        *(f"here.{name}" for name in key_cols),
        *(f"here.c{i} + step[{i}] AS c{i}" for i in AXES),
    ]
    exploded = cells.selectExpr(
        "cell AS here", f"explode(array({offsets_sql})) AS step"
    )
    candidates = exploded.selectExpr("*", f"struct({', '.join(fields)}) AS there")
    return candidates.join(cells.toDF("there"), "there", "left_semi")


def _find_connected_cells(
    adjacent_cells: DataFrame, points: DataFrame, cell_size: int
) -> DataFrame:
    """Return the adjacent cell pairs where some point in `here` is a neighbour of some point in `there`.

    With coordinates measured from each cell's own corner in the direction of `step`, this is a dominance
    test: the `here` point must be strictly greater than the `there` point on every axis where `step` is
    non-zero. A greater x has a 1 bit where the other has a 0 after a common binary prefix, which gives
    an equality to partition by. Sorting handles y, and a running maximum handles z. A sweep has one row
    per value of y, so at most `cell_size` rows however many points the cells hold.
    """
    endpoints = adjacent_cells.selectExpr(
        "*", "stack(2, 1, here, 0, there) AS (is_here, cell)"
    )
    # On an axis where the step is 0, every `here` point counts as greater. Use such an axis as x when
    # there is one, since the comparison then needs only a single bit.
    projection_exprs = (
        f"""struct(step[{i}] <> 0 AS moves, {i} AS axis, CASE step[{i}] WHEN 0 THEN is_here
            WHEN 1 THEN offsets[{i}] ELSE {cell_size - 1} - offsets[{i}] END AS ahead)"""
        for i in AXES
    )
    projected = skew_join(endpoints, points, ["cell"]).selectExpr(
        "here",
        "there",
        "is_here",
        f"sort_array(array({', '.join(projection_exprs)})) AS along",
    )
    top_bit = max((cell_size - 1).bit_length() - 1, 0)
    probes = projected.selectExpr(
        "here",
        "there",
        "is_here",
        *(f"along[{i}].ahead AS {name}" for i, name in enumerate("xyz")),
        f"explode(sequence(0, IF(along[0].moves, {top_bit}, 0))) AS bit",
    ).filter("getbit(x, bit) = is_here")
    sweep_cols = ["here", "there", "bit", "leading_bits"]
    z_bounds = (
        probes.withColumn("leading_bits", F.expr("shiftright(x, bit + 1)"))
        .groupBy(*sweep_cols, "y")
        .agg(
            F.expr("max(IF(is_here = 1, z, NULL)) AS z_here"),
            F.expr("min(IF(is_here = 0, z, NULL)) AS z_there"),
        )
    )
    greater_y_window = (
        Window.partitionBy(*sweep_cols)
        .orderBy(F.desc("y"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_connected = F.max("z_here").over(greater_y_window) > F.col("z_there")
    return (
        z_bounds.withColumn("linked", is_connected)
        .filter("linked")
        .select("here", "there")
    )
