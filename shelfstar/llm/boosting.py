"""Gradient-boosted trees and isotonic calibration for a dense feature matrix of bounded size."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 48
_LEAF_PENALTY = 5.0
_SPLIT_PENALTY = 2.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees stored as (tree, node) arrays; node n has children 2n + 1 and 2n + 2."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 60,
        depth: int = 3,
        learning_rate: float = 0.2,
    ) -> "BoostedTrees":
        """Minimize the logistic loss using Newton boosting with histogram-based split finding."""
        edges = np.stack([_compute_bin_edges(column) for column in rows.T])
        bins = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(edges, rows.T, strict=True)]
        )
        base_margin = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        margins = np.full(len(labels), base_margin)
        trees = []
        for _ in range(num_trees):
            probs = 1 / (1 + np.exp(-margins))
            gradients, hessians = probs - labels, probs * (1 - probs)
            features, split_bins, leaf_ids = _grow_tree(
                bins, gradients, hessians, depth
            )
            grad_sum, hess_sum = (
                np.bincount(leaf_ids, w, 2**depth) for w in (gradients, hessians)
            )
            leaf_values = -learning_rate * grad_sum / (hess_sum + _LEAF_PENALTY)
            margins += leaf_values[leaf_ids]
            trees.append((features, edges[features, split_bins], leaf_values))
        return cls(base_margin, *map(np.stack, zip(*trees, strict=True)))

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each row."""
        (num_trees, num_internal_nodes), row_ids = (
            self.features.shape,
            np.arange(len(rows))[:, None],
        )
        tree_ids = np.arange(num_trees)
        nodes = np.zeros((len(rows), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            go_right = (
                rows[row_ids, self.features[tree_ids, nodes]]
                > self.thresholds[tree_ids, nodes]
            )
            nodes = 2 * nodes + 1 + go_right
        return self.base + self.leaves[tree_ids, nodes - num_internal_nodes].sum(axis=1)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges at the midpoints between distinct values, padded with infinity."""
    distinct = np.unique(values)
    edges = (distinct[1:] + distinct[:-1]) / 2
    if len(edges) >= _NUM_BINS:
        edges = edges[np.linspace(0, len(edges) - 1, _NUM_BINS - 1).astype(int)]
    return np.append(edges, np.full(_NUM_BINS - len(edges), np.inf))


def _grow_tree(
    bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
):
    """Grow a tree level-wise; return each node's feature and last left bin, and each row's leaf."""
    num_rows, num_features = bins.shape
    flat_bins = bins + np.arange(num_features) * _NUM_BINS
    nodes, splits = np.zeros(num_rows, np.int64), []
    for level in range(depth):
        shape, keys = (2**level, num_features, _NUM_BINS), (
            nodes[:, None] * num_features * _NUM_BINS + flat_bins
        ).ravel()
        left_grad, left_hess = (
            np.bincount(keys, np.repeat(weights, num_features), np.prod(shape))
            .reshape(shape)
            .cumsum(2)
            for weights in (gradients, hessians)
        )
        right_grad = left_grad[..., -1:] - left_grad
        right_hess = left_hess[..., -1:] - left_hess
        gains = left_grad**2 / (left_hess + _LEAF_PENALTY)
        gains += right_grad**2 / (right_hess + _LEAF_PENALTY)
        # The last bin means "no split"; a real split must exceed its gain by the split penalty.
        gains[..., :-1] -= _SPLIT_PENALTY
        features, split_bins = np.divmod(
            gains.reshape(2**level, -1).argmax(axis=1), _NUM_BINS
        )
        nodes = 2 * nodes + (
            bins[np.arange(num_rows), features[nodes]] > split_bins[nodes]
        )
        splits.append((features, split_bins))
    return *map(np.concatenate, zip(*splits, strict=True)), nodes


@dataclass(frozen=True)
class Isotonic:
    """Isotonic regression: the best-fitting non-decreasing mapping from scores to probabilities."""

    scores: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> "Isotonic":
        """Fit using the pool adjacent violators algorithm. With no labels, always predict zero."""
        distinct, inverse, counts = np.unique(
            scores, return_inverse=True, return_counts=True
        )
        pools = []
        for high, total, count in zip(
            distinct, np.bincount(inverse, labels), counts, strict=True
        ):
            low = high
            while pools and pools[-1][2] / pools[-1][3] >= total / count:
                low, _, prev_total, prev_count = pools.pop()
                total = total + prev_total
                count = count + prev_count
            pools.append((low, high, total, count))
        table = np.array(pools or [(0, 0, 0, 1)], float)
        return cls(table[:, :2].ravel(), np.repeat(table[:, 2] / table[:, 3], 2))

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities)
