"""AdaBoost.M1 over shallow decision trees, trained on weighted histograms of a bounded sample."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Lower bound on a tree's error, since zero error would give it infinite weight.
_MIN_ERROR = 1e-10


@dataclass(frozen=True)
class TreeLimits:
    max_bins: int = 32
    """Maximum number of bins per feature. Features with more distinct values are binned by quantile."""
    min_leaf_share: float = 0.01
    """Minimum fraction of the total weight in each child of a split, to avoid overfitting individual rows."""


def _descend(
    values: np.ndarray,
    node_ids: np.ndarray,
    features: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    """Move each row from node i to child 2i + 1, or to 2i + 2 if its value is at or above the threshold."""
    split_values = values.take(
        (features * len(node_ids)).take(node_ids) + np.arange(len(node_ids))
    )
    return 2 * node_ids + 1 + (split_values >= thresholds.take(node_ids))


class Tree(NamedTuple):
    """A complete binary tree. A node that doesn't split has a threshold that no value reaches."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    """Whether each leaf predicts the positive class."""
    error: float
    weight: float

    def votes(self, values: np.ndarray) -> np.ndarray:
        """Return the tree's prediction for each column of a (feature, row) matrix."""
        node_ids = np.zeros(values.shape[1], dtype=int)
        for _ in range(len(self.features).bit_length()):
            node_ids = _descend(values, node_ids, self.features, self.thresholds)
        return self.leaves[node_ids - len(self.features)]


def _bin_lower_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    distinct = np.unique(values)
    if len(distinct) <= max_bins:
        return distinct
    return np.unique(np.sort(values)[np.arange(max_bins) * len(values) // max_bins])


def _grow_tree(
    bins: np.ndarray,
    is_positive: np.ndarray,
    weights: np.ndarray,
    depth: int,
    num_bins: int,
    min_leaf_share: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow a tree level by level, maximizing Gini gain. Return split features, bin thresholds and each row's leaf index."""
    features = np.zeros(0, int)
    thresholds = np.zeros(0, int)
    node_ids = np.zeros(len(weights), int)
    for level in range(depth):
        num_nodes = 2**level
        offsets = ((node_ids - len(features)) * 2 + is_positive) * num_bins
        histograms = np.array(
            [
                np.bincount(offsets + feature_bins, weights, num_nodes * 2 * num_bins)
                for feature_bins in bins
            ]
        )
        left_weights = (
            np.cumsum(histograms.reshape(-1, num_nodes, 2, num_bins), axis=3)
            .transpose(2, 1, 0, 3)
            .reshape(2, num_nodes, -1)
        )
        child_weights = np.array(
            [left_weights, np.maximum(left_weights[:, :, -1:] - left_weights, 0)]
        )
        child_totals = child_weights[:, 0] + child_weights[:, 1]
        impurity = (
            child_weights[:, 0] * child_weights[:, 1] / np.maximum(child_totals, 1e-300)
        ).sum(axis=0)
        # Round so that equivalent splits tie exactly; ties go to the first feature and the lowest threshold.
        gain = np.round(impurity[:, -1:] - impurity, 12) * (
            np.minimum(*child_totals) > min_leaf_share - 1e-12
        )
        best_splits = np.where(gain.max(axis=1) > 0, gain.argmax(axis=1), num_bins - 1)
        features = np.append(features, best_splits // num_bins)
        thresholds = np.append(thresholds, best_splits % num_bins + 1)
        node_ids = _descend(bins, node_ids, features, thresholds)
    return features, thresholds, node_ids - len(features)


def fit_boosted_trees(
    values: np.ndarray,
    is_positive: np.ndarray,
    depth: int,
    max_rounds: int,
    limits: TreeLimits,
) -> list[Tree]:
    """Train on a (feature, row) matrix, stopping early if a tree is perfect or no better than chance.

    Each round multiplies the weights of misclassified rows by exp(tree weight), following Breiman. The result is
    independent of row order.
    """
    lower_edges = [_bin_lower_edges(feature, limits.max_bins) for feature in values]
    num_bins = max(map(len, lower_edges))
    padded_edges = np.array(
        [
            np.append(edges, [np.inf] * (num_bins + 1 - len(edges)))
            for edges in lower_edges
        ]
    )
    binned = [
        np.searchsorted(edges, feature, "right") - 1
        for edges, feature in zip(lower_edges, values)
    ]
    unique_samples, weights = np.unique(
        [*binned, is_positive], axis=1, return_counts=True
    )
    bins = np.ascontiguousarray(unique_samples[:-1])
    is_positive = unique_samples[-1].astype(bool)
    trees = []
    while len(trees) < max_rounds:
        weights = weights / weights.sum()
        features, thresholds, leaf_ids = _grow_tree(
            bins, is_positive, weights, depth, num_bins, limits.min_leaf_share
        )
        leaves = (
            np.round(
                np.bincount(
                    leaf_ids, np.where(is_positive, weights, -weights), 2**depth
                ),
                12,
            )
            > 0
        )
        misclassified = leaves[leaf_ids] != is_positive
        error = float(weights @ misclassified)
        if error > 0.5 - _MIN_ERROR:
            break
        tree_weight = float(np.log((1 - error) / max(error, _MIN_ERROR)) / 2)
        trees.append(
            Tree(
                features, padded_edges[features, thresholds], leaves, error, tree_weight
            )
        )
        if error <= _MIN_ERROR:
            break
        weights[misclassified] *= np.exp(tree_weight)
    return trees
