"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup tables: one per binned feature and one per selected feature pair. The tables are
trained by cyclic gradient boosting. Each update fits a tree of at most four leaves to one table's bins and applies
it with a small learning rate, so feature order does not bias the contributions.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np

FEATURE_BINS = 128
PAIR_BINS = 16

# Added to each leaf's Hessian sum to prevent large updates in leaves with few or confidently predicted examples.
_L2_PENALTY = 1.0


class Term(NamedTuple):
    """A lookup table over one or two features, binned at `edges`."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, rows[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)

    def contribution(self, rows: np.ndarray) -> np.ndarray:
        """Return this term's contribution to each row's log-odds."""
        return self.table.ravel()[self.cells(rows)]


class AdditiveModel(NamedTuple):
    """A binary classifier whose log-odds are an intercept plus the sum of the term contributions."""

    intercept: float
    terms: tuple[Term, ...]

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each feature row."""
        return _sigmoid(
            sum(
                (term.contribution(rows) for term in self.terms),
                np.full(len(rows), self.intercept),
            )
        )


def fit_additive(
    rows: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    pairs: int = 8,
    rounds: int = 100,
    learning_rate: float = 0.05,
) -> AdditiveModel:
    """Fit the main effects by boosting, then the top `pairs` pairwise interactions ranked by gain on the residuals."""
    intercept = float(np.log((weights @ labels + 0.5) / (weights @ (1 - labels) + 0.5)))
    log_odds = np.full(len(rows), intercept)

    def compute_grad_hess() -> tuple[np.ndarray, np.ndarray]:
        probability = _sigmoid(log_odds)
        return weights * (labels - probability), weights * probability * (
            1 - probability
        )

    def boost(terms: list[Term]) -> None:
        cells_by_term = [term.cells(rows) for term in terms]
        for _ in range(rounds):
            for term, cells in zip(terms, cells_by_term):
                update = (
                    learning_rate
                    * _fit_shallow_tree(
                        _build_histogram(term, cells, *compute_grad_hess())
                    )[0]
                )
                term.table[...] += update
                log_odds[...] += update.ravel()[cells]

    features = range(rows.shape[1])
    main_effects = [
        _init_term((feature,), [_compute_bin_edges(rows[:, feature], FEATURE_BINS)])
        for feature in features
    ]
    boost(main_effects)

    grad_hess = compute_grad_hess()
    pair_edges = [
        _compute_bin_edges(rows[:, feature], PAIR_BINS) for feature in features
    ]
    candidates = [
        _init_term((a, b), [pair_edges[a], pair_edges[b]])
        for a, b in combinations(features, 2)
    ]
    candidates.sort(
        key=lambda term: -_fit_shallow_tree(
            _build_histogram(term, term.cells(rows), *grad_hess)
        )[1]
    )
    boost(candidates[:pairs])
    return AdditiveModel(intercept, (*main_effects, *candidates[:pairs]))


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Place bin edges at the quantiles and in the widest gaps, midway between adjacent values to leave a margin."""
    distinct, counts = np.unique(values, return_counts=True)
    quantile_indices = np.searchsorted(
        np.cumsum(counts), np.linspace(0, len(values), num_bins * 3 // 4 + 1)[1:-1]
    )
    split_indices = np.union1d(
        quantile_indices, np.argsort(-np.diff(distinct), kind="stable")[: num_bins // 4]
    )
    split_indices = split_indices[split_indices < len(distinct) - 1]
    return (distinct[split_indices] + distinct[split_indices + 1]) / 2


def _init_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    return Term(
        features,
        tuple(edges),
        np.zeros([len(feature_edges) + 1 for feature_edges in edges]),
    )


def _build_histogram(
    term: Term, cells: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Return the gradient and Hessian sums per cell, stacked along a new first axis."""
    sums = [
        np.bincount(cells, values, term.table.size) for values in (gradient, hessian)
    ]
    return np.reshape(sums, (2, *term.table.shape))


def _fit_shallow_tree(histogram: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit a depth-2 tree and return its per-cell Newton steps and its gain."""
    if histogram.ndim == 2:
        split = _compute_split_gains(histogram).argmax() + 1
        (left, left_gain), (right, right_gain) = _fit_stump(
            histogram[:, :split]
        ), _fit_stump(histogram[:, split:])
        return np.concatenate([left, right]), left_gain + right_gain
    row_steps, row_gain = _fit_pair_tree(histogram)
    column_steps, column_gain = _fit_pair_tree(histogram.swapaxes(1, 2))
    return (
        (row_steps, row_gain)
        if row_gain >= column_gain
        else (column_steps.T, column_gain)
    )


def _fit_pair_tree(histogram: np.ndarray) -> tuple[np.ndarray, float]:
    """Split on the first feature, then split each child on the second, maximising the total gain."""
    left = histogram.cumsum(axis=1)
    right = left[:, -1:] - left
    gains = _compute_split_gains(left).max(axis=1) + _compute_split_gains(right).max(
        axis=1
    )
    split = gains.argmax()
    is_left = np.arange(histogram.shape[1])[:, None] <= split
    return (
        np.where(
            is_left, _fit_stump(left[:, split])[0], _fit_stump(right[:, split])[0]
        ),
        gains[split],
    )


def _fit_stump(histogram: np.ndarray) -> tuple[np.ndarray, float]:
    steps = np.zeros(histogram.shape[1])
    if not len(steps):
        return steps, 0.0
    gains = _compute_split_gains(histogram)
    split = gains.argmax() + 1
    for leaf in (slice(split), slice(split, None)):
        gradient, hessian = histogram[:, leaf].sum(axis=1)
        steps[leaf] = gradient / (hessian + _L2_PENALTY)
    return steps, gains[split - 1]


def _compute_split_gains(histogram: np.ndarray) -> np.ndarray:
    """Return the gain of splitting after each bin of the last axis. The final entry corresponds to no split."""
    left = histogram.cumsum(axis=-1)
    right = left[..., -1:] - left
    return left[0] ** 2 / (left[1] + _L2_PENALTY) + right[0] ** 2 / (
        right[1] + _L2_PENALTY
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
