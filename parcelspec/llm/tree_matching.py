"""Yang's simple tree matching: the maximum top-down, order-preserving matching of nodes with equal labels.

Structurally identical subtrees are matched directly and subtree comparisons are memoized, so repeated
table rows are cheap. Ties between siblings with the same label are broken by the number of shared text
blocks. Child lists are aligned with Hirschberg's algorithm, using memory linear in their lengths and
vectorized work proportional to the product of the lengths of their differing parts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import product, takewhile
from operator import eq
from typing import NamedTuple

import numpy as np

from parcelspec.llm.page_trees import Page, Shape

UNPAIRED = -1


class _Child(NamedTuple):
    """The matching features of a subtree: its subtree id and the digests of its blocks that occur in both pages."""

    form: int
    shared: frozenset[int]


def match_trees(page: Page, other: Page) -> list[int]:
    """Return the matching node in `other`, or `UNPAIRED`, for each node of `page`."""
    shapes = page.shape, other.shape
    if page.shape.written == other.shape.written:
        return list(range(len(page.shape.ends)))
    subtree_index = _SubtreeIndex()
    matches = [UNPAIRED] * len(page.shape.ends)
    stack = [(0, 0)]
    page_subtrees, other_subtrees = map(subtree_index.number, shapes)
    shared_digests = frozenset(block.digest for block in page.blocks) & {
        block.digest for block in other.blocks
    }

    def build_children(
        tree: Page, subtree_ids: list[int], nodes: list[int], repeated_labels: set[str]
    ) -> list[_Child]:
        blocks_per_node = (
            (
                tree.blocks[tree.spans[node]]
                if tree.shape.labels[node] in repeated_labels
                else ()
            )
            for node in nodes
        )
        return [
            _Child(subtree_ids[node], shared_digests & {b.digest for b in blocks})
            for node, blocks in zip(nodes, blocks_per_node)
        ]

    while stack:
        node, other_node = stack.pop()
        size = (
            page.shape.ends[node] - node
            if page_subtrees[node] == other_subtrees[other_node]
            else 1
        )
        matches[node : node + size] = range(other_node, other_node + size)
        if page_subtrees[node] != other_subtrees[other_node]:
            rows, columns = page.shape.children[node], other.shape.children[other_node]
            repeated_labels = _find_repeated_labels(
                page.shape, rows
            ) | _find_repeated_labels(other.shape, columns)
            pairs = _pair_children(
                subtree_index,
                build_children(page, page_subtrees, rows, repeated_labels),
                build_children(other, other_subtrees, columns, repeated_labels),
            )
            stack += [(rows[row], columns[column]) for row, column in pairs]
    return matches


def place_nodes(page: Page, exemplar: Page) -> list[int]:
    """Run `match_trees`, then map each unmatched repeat of an element to the slot of its previous occurrence."""
    node_slots = match_trees(page, exemplar)
    shape = page.shape
    if UNPAIRED in node_slots:
        exemplar_keys = list(
            enumerate(zip(exemplar.shape.parents, exemplar.shape.labels))
        )
        last_slot_by_key = {key: node for node, key in reversed(exemplar_keys[1:])}
        for node in range(1, len(node_slots)):
            key = node_slots[shape.parents[node]], shape.labels[node]
            if node_slots[node] == UNPAIRED:
                node_slots[node] = last_slot_by_key.get(key, UNPAIRED)
            last_slot_by_key[key] = node_slots[node]
    return node_slots


def _find_repeated_labels(shape: Shape, nodes: list[int]) -> set[str]:
    return {
        label
        for label, count in Counter(shape.labels[node] for node in nodes).items()
        if count > 1
    }


class _SubtreeIndex:
    """Assigns ids to structurally distinct subtrees and memoizes the maximum matching size of each pair."""

    def __init__(self) -> None:
        self._numbers = {}
        self._forms = {}
        self._sizes = {}

    def number(self, shape: Shape) -> list[int]:
        subtree_ids = [0] * len(shape.ends)
        for node in reversed(range(len(subtree_ids))):
            signature = shape.labels[node], tuple(
                subtree_ids[child] for child in shape.children[node]
            )
            subtree_ids[node] = subtree_id = self._numbers.setdefault(
                signature, len(self._numbers)
            )
            self._forms[subtree_id], self._sizes[subtree_id, subtree_id] = (
                signature,
                shape.ends[node] - node,
            )
        return subtree_ids

    def sizes_against(self, columns: Sequence[int]) -> Callable[[int], np.ndarray]:
        """Return a function that maps a subtree id to its maximum matching size with each subtree in `columns`."""
        unique_ids = {}
        inverse_indices = np.array(
            [
                unique_ids.setdefault(subtree_id, len(unique_ids))
                for subtree_id in columns
            ],
            np.int64,
        )
        return lru_cache(
            lambda row: np.array(
                [self._size(row, subtree_id) for subtree_id in unique_ids], np.int64
            )[inverse_indices]
        )

    def _size(self, subtree_id: int, other: int) -> int:
        stack = [(subtree_id, other)]
        while stack:
            if (pair := stack.pop()) in self._sizes:
                continue
            (label, rows), (other_label, columns) = map(self._forms.get, pair)
            if label != other_label:
                self._sizes[pair] = 0
            elif uncached_pairs := [
                child_pair
                for child_pair in product(set(rows), set(columns))
                if child_pair not in self._sizes
            ]:
                stack += [pair, *uncached_pairs]
            else:
                self._sizes[pair] = 1 + int(
                    _compute_alignment_scores(
                        map(self.sizes_against(columns), rows), len(columns)
                    )[-1]
                )
        return self._sizes[subtree_id, other]


def _compute_alignment_scores(
    score_rows: Iterable[np.ndarray], width: int
) -> np.ndarray:
    """Return the best order-preserving alignment score of the rows against each prefix of the columns."""
    totals = np.zeros(width + 1, np.int64)
    for row in score_rows:
        np.maximum.accumulate(np.maximum(totals[1:], totals[:-1] + row), out=totals[1:])
    return totals


def _pair_children(
    subtree_index: _SubtreeIndex, rows: list[_Child], columns: list[_Child]
) -> Iterator[tuple[int, int]]:
    prefix_len = sum(takewhile(bool, map(eq, rows, columns)))
    suffix_len = sum(
        takewhile(
            bool, map(eq, reversed(rows[prefix_len:]), reversed(columns[prefix_len:]))
        )
    )
    yield from ((i, i) for i in range(-suffix_len, prefix_len))
    get_match_sizes, columns_by_digest = subtree_index.sizes_against(
        [column.form for column in columns]
    ), defaultdict(list)
    for i, column in enumerate(columns):
        for digest in column.shared:
            columns_by_digest[digest].append(i)
    columns_by_digest = {
        digest: np.array(indices) for digest, indices in columns_by_digest.items()
    }
    # One extra matched node must outweigh any amount of shared text.
    node_weight = 1 + sum(map(len, columns_by_digest.values()))

    @lru_cache
    def score_row(row: _Child) -> np.ndarray:
        scores = get_match_sizes(row.form) * node_weight
        for indices in (
            columns_by_digest[digest]
            for digest in row.shared
            if digest in columns_by_digest
        ):
            scores[indices] += scores[indices] > 0
        return scores

    stack = [
        (prefix_len, len(rows) - suffix_len, prefix_len, len(columns) - suffix_len)
    ]
    while stack:
        top, bottom, left, right = stack.pop()
        if left < right and bottom - top == 1:
            if score_row(rows[top])[
                best_column := left + int(score_row(rows[top])[left:right].argmax())
            ]:
                yield top, best_column
        elif left < right and top < bottom:
            middle, width = (top + bottom) // 2, right - left
            forward_scores = _compute_alignment_scores(
                (score_row(row)[left:right] for row in rows[top:middle]), width
            )
            backward_scores = _compute_alignment_scores(
                (
                    score_row(row)[left:right][::-1]
                    for row in reversed(rows[middle:bottom])
                ),
                width,
            )
            split = left + int((forward_scores + backward_scores[::-1]).argmax())
            stack += [(top, middle, left, split), (middle, bottom, split, right)]
