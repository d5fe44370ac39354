"""Histogram-based gradient-boosted decision trees for binary classification, grown level by level."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 32
_L2_PENALTY = 2.0


class Tree(NamedTuple):
    """A complete binary tree in heap order, rooted at 1. A row goes right if its feature exceeds the threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row. `rows` must be contiguous."""
        nodes = np.ones(len(rows), np.int64)
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        for _ in range(len(self.leaves).bit_length() - 1):
            nodes = 2 * nodes + (
                rows.ravel()[row_offsets + self.features[nodes]]
                > self.thresholds[nodes]
            )
        return self.leaves[nodes - len(self.leaves)]


class BoostedTrees(NamedTuple):
    """An ensemble of trees whose predictions sum to the log-odds."""

    trees: tuple[Tree, ...]

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each feature row."""
        rows = np.ascontiguousarray(rows)
        return sum((tree.predict(rows) for tree in self.trees), np.zeros(len(rows)))


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    count: int = 110,
    depth: int = 6,
    learning_rate: float = 0.2,
    sample_size: int = 8_000,
) -> BoostedTrees:
    """Fit `count` trees by Newton boosting on the logistic loss.

    Each tree is trained on about `sample_size` rows, sampled in proportion to their gradient magnitude.
    """
    rows, rng = np.ascontiguousarray(rows), np.random.default_rng(0)
    edges = np.array([_compute_bin_edges(column) for column in rows.T])
    bins = np.column_stack(
        [
            np.searchsorted(cuts, column).astype(np.uint8)
            for cuts, column in zip(edges, rows.T)
        ]
    )
    trees, log_odds = [], np.zeros(len(rows))
    for _ in range(count):
        probability = 0.5 + 0.5 * np.tanh(log_odds / 2)
        gradient = labels - probability
        hessian = probability * (1 - probability)
        sample_prob = np.minimum(
            (np.abs(gradient) + 1e-9) * sample_size / (np.abs(gradient) + 1e-9).sum(), 1
        )
        sampled = np.flatnonzero(rng.random(len(rows)) < sample_prob)
        trees.append(
            _grow_tree(
                bins[sampled],
                edges,
                (gradient / sample_prob)[sampled],
                (hessian / sample_prob)[sampled],
                depth,
                learning_rate,
            )
        )
        log_odds += trees[-1].predict(rows)
    return BoostedTrees(tuple(trees))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    distinct = np.unique(values)
    if len(distinct) > BINS:
        distinct = np.unique(
            np.quantile(values, np.linspace(0, 1, BINS), method="nearest")
        )
    return np.pad(
        (distinct[1:] + distinct[:-1]) / 2,
        (0, BINS + 1 - len(distinct)),
        constant_values=np.inf,
    )


def _grow_tree(
    bins: np.ndarray,
    edges: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    features = np.zeros(1 << depth, np.int64)
    thresholds = np.zeros(1 << depth, edges.dtype)
    global_bins = bins + np.arange(len(edges)) * BINS
    weights = [np.repeat(values, len(edges)) for values in (gradient, hessian)]
    node_ids = np.zeros(len(bins), np.int64)
    for width in (1 << level for level in range(depth)):
        indices = (global_bins + node_ids[:, None] * edges.size).ravel()
        left = np.reshape(
            [np.bincount(indices, values, width * edges.size) for values in weights],
            (2, width, -1, BINS),
        )
        left = left.cumsum(axis=-1)
        right = left[..., -1:] - left
        gains = left[0] ** 2 / (left[1] + _L2_PENALTY) + right[0] ** 2 / (
            right[1] + _L2_PENALTY
        )
        feature, split_bin = np.divmod(gains.reshape(width, -1).argmax(axis=1), BINS)
        features[width : 2 * width], thresholds[width : 2 * width] = (
            feature,
            edges[feature, split_bin],
        )
        node_ids = 2 * node_ids + (
            bins[np.arange(len(bins)), feature[node_ids]] > split_bin[node_ids]
        )
    gradient_sums, hessian_sums = (
        np.bincount(node_ids, values, 1 << depth) for values in (gradient, hessian)
    )
    return Tree(
        features,
        thresholds,
        learning_rate * gradient_sums / (hessian_sums + _L2_PENALTY),
    )
