"""Brute-force reference implementations, in exact arithmetic, of logic that SQL cannot express."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from decimal import Decimal
from itertools import combinations


def group_by_key(
    rows: Iterable, key: Callable, value: Callable = lambda row: row
) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(value(row))
    return groups


def quantile(values: list[Decimal], probability: str) -> Decimal:
    values = sorted(values)
    index, fraction = divmod(Decimal(probability) * (len(values) - 1), 1)
    low = values[int(index)]
    high = values[min(int(index) + 1, len(values) - 1)]
    return low + (high - low) * fraction


def filter_outliers(values: list[Decimal], iqr_factor: Decimal) -> list[Decimal]:
    q1 = quantile(values, "0.25")
    q3 = quantile(values, "0.75")
    return [
        value
        for value in values
        if q1 - iqr_factor * (q3 - q1) <= value <= q3 + iqr_factor * (q3 - q1)
    ]


def trim_outliers_iteratively(
    values: list[Decimal], iqr_factor: Decimal
) -> tuple[list[Decimal], int]:
    """Remove outliers until none remain. Return the inliers and the number of passes that removed values."""
    passes = 0
    while len(inliers := filter_outliers(values, iqr_factor)) < len(values):
        values, passes = inliers, passes + 1
    return values, passes


def components(nodes: Iterable, edges: Iterable[tuple]) -> list[set]:
    """Return the connected components, sorted by their smallest node."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return sorted(
        {id(members): members for members in component_by_node.values()}.values(),
        key=min,
    )


def cluster_by_distance(points: Iterable[tuple], threshold: Decimal) -> list[set]:
    points = set(points)
    pairs = combinations(points, 2)
    return components(
        points,
        (pair for pair in pairs if all(abs(a - b) < threshold for a, b in zip(*pair))),
    )
