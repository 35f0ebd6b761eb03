"""A logistic generalised additive model with pairwise interactions, fitted by cyclic boosting.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions" (2013).
Each term is a lookup table over the bins of one or two features. Boosting cycles through the terms, fits
a shallow tree to each term's bins and adds the leaf values to its table, so no trees need to be stored.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. Training stops when no split's gain exceeds `least_gain`, or after `cycles` rounds."""

    bins: int = 256
    pair_bins: int = 32
    pairs: int = 6
    cycles: int = 200
    learning_rate: float = 0.1
    ridge: float = 1.0
    least_gain: float = 4.0


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table. `table` has one axis per entry in `features`, binned by the matching `edges`."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return the index into the flattened table for each row of feature values."""
        bin_indices = [
            np.searchsorted(edges, values[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probability(self, values: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of feature values."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(values))
        return _sigmoid(log_odds)


def fit(
    values: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    Labels are 0 or 1. The model predicts 0.5 for empty training data, and the smoothed base rate for a single class.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(np.unique(labels)) < 2:
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(labels), intercept)
    main_effects = _init_terms(values, 1, config.bins)
    _boost(main_effects, values, labels, log_odds, config)

    def score_interaction(pair: Term) -> float:
        sums = _sum_gradients_and_hessians(pair, pair.cells(values), labels, log_odds)
        return max(_find_best_quadrant_split(sums, config.ridge)[0], 0.0)

    interactions = sorted(
        _init_terms(values, 2, config.pair_bins), key=score_interaction, reverse=True
    )[: config.pairs]
    _boost(interactions, values, labels, log_odds, config)
    return AdditiveModel(
        intercept,
        tuple(term for term in main_effects + interactions if term.table.any()),
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -40, 40)))


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return edges for roughly equal-frequency bins, each midway between two adjacent distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    lower_indices = np.unique(
        np.searchsorted(
            np.cumsum(counts), np.arange(1, num_bins) * len(values) / num_bins
        )
    )
    lower_indices = np.unique(np.minimum(lower_indices, len(distinct) - 2))
    lower_indices = lower_indices[lower_indices >= 0]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _init_terms(values: np.ndarray, order: int, num_bins: int) -> list[Term]:
    """Create a zero-initialised term for each combination of `order` non-constant features."""
    edges = [_compute_bin_edges(column, num_bins) for column in values.T]
    varying_features = [
        feature for feature, feature_edges in enumerate(edges) if len(feature_edges)
    ]
    return [
        Term(
            features,
            tuple(edges[f] for f in features),
            np.zeros([len(edges[f]) + 1 for f in features]),
        )
        for features in combinations(varying_features, order)
    ]


def _boost(
    terms: list[Term],
    values: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    how: BoostingConfig,
) -> None:
    """Run cyclic boosting, updating the term tables and `log_odds` in place."""
    cells_by_term = [term.cells(values) for term in terms]
    for _ in range(how.cycles):
        converged = True
        for term, cells in zip(terms, cells_by_term):
            fit_tree = (
                _fit_interval_tree if term.table.ndim == 1 else _fit_quadrant_tree
            )
            step = how.learning_rate * fit_tree(
                _sum_gradients_and_hessians(term, cells, labels, log_odds), how
            )
            if step.any():
                converged = False
                term.table[...] += step
                log_odds += step.take(cells)
        if converged:
            return


def _sum_gradients_and_hessians(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Sum the negative gradients and the Hessians of the log loss per cell, stacked along axis 0."""
    probs = _sigmoid(log_odds)
    sums = [
        np.bincount(cells, weights, term.table.size)
        for weights in (labels - probs, probs * (1 - probs))
    ]
    return np.reshape(sums, (2, *term.table.shape))


def _leaf_score(sums: np.ndarray, ridge: float) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + ridge)


def _leaf_values(
    sums: np.ndarray, leaves: list[tuple[slice, ...]], ridge: float
) -> np.ndarray:
    """Convert a tree to a lookup table, using one Newton step as each leaf's value."""
    table = np.zeros(sums.shape[1:])
    for leaf in leaves:
        table[leaf] = sums[0][leaf].sum() / (sums[1][leaf].sum() + ridge)
    return table


def _fit_interval_tree(sums: np.ndarray, how: BoostingConfig) -> np.ndarray:
    """Greedily fit a depth-2 tree to one feature's bins. Return zeros if no split exceeds the minimum gain."""

    def split(start: int, stop: int, depth: int) -> list[tuple[slice]]:
        cumsum = sums[:, start:stop].cumsum(1)
        left, total = cumsum[:, :-1], cumsum[:, -1:]
        gains = (
            _leaf_score(left, how.ridge)
            + _leaf_score(total - left, how.ridge)
            - _leaf_score(total, how.ridge)
        )
        if not depth or gains.max(initial=0) <= how.least_gain:
            return [(slice(start, stop),)]
        split_idx = start + 1 + int(gains.argmax())
        return split(start, split_idx, depth - 1) + split(split_idx, stop, depth - 1)

    leaves = split(0, sums.shape[1], 2)
    return _leaf_values(sums, leaves if len(leaves) > 1 else [], how.ridge)


def _find_best_quadrant_split(sums: np.ndarray, ridge: float) -> tuple[float, int, int]:
    """Return the gain, row index and column index of the best split of two features into quadrants."""
    cumsum = sums.cumsum(1).cumsum(2)
    top_left = cumsum[:, :-1, :-1]
    top = cumsum[:, :-1, -1:]
    left = cumsum[:, -1:, :-1]
    total = cumsum[:, -1:, -1:]
    quadrants = (
        top_left,
        top - top_left,
        left - top_left,
        total - top - left + top_left,
    )
    gains = sum(_leaf_score(quadrant, ridge) for quadrant in quadrants) - _leaf_score(
        total, ridge
    )
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    return float(gains.max()), row + 1, column + 1


def _fit_quadrant_tree(sums: np.ndarray, how: BoostingConfig) -> np.ndarray:
    """Fit a four-leaf tree to two features' bins. Return zeros unless its three splits average above `least_gain`."""
    gain, row, column = _find_best_quadrant_split(sums, how.ridge)
    leaves = [
        (a, b)
        for a in (slice(row), slice(row, None))
        for b in (slice(column), slice(column, None))
    ]
    return _leaf_values(sums, leaves if gain > 3 * how.least_gain else [], how.ridge)
