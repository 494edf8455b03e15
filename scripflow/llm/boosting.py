"""Histogram gradient-boosted trees, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from scripflow.llm.linear import sigmoid


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. `ridge` is an L2 penalty that shrinks leaves with few samples."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    ridge: float = 1.0
    min_leaf_curvature: float = 0.1


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per array row. Node i has children 2i + 1 and 2i + 2.

    A sample goes right if its feature value exceeds the threshold. Nodes without a split have an
    infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of label 1, vectorized over samples and trees at each level."""
        tree_ids = np.arange(len(self.leaves))
        num_internal_nodes = self.features.shape[1]
        node_ids = np.zeros((len(samples), len(tree_ids)), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.thresholds[tree_ids, node_ids])
        return sigmoid(
            self.prior
            + self.leaves[tree_ids, node_ids - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    settings: BoostingSettings,
) -> Forest:
    """Fit gradient-boosted trees with logistic loss. With no samples, the model predicts 0.5."""
    num_internal_nodes = 2**settings.depth - 1
    forest = Forest(
        np.log((weights @ labels + 0.5) / (weights @ (1 - labels) + 0.5)),
        np.zeros((settings.trees, num_internal_nodes), np.int64),
        np.full((settings.trees, num_internal_nodes), np.inf),
        np.zeros((settings.trees, num_internal_nodes + 1)),
    )
    if not len(samples):
        return forest
    bin_edges = np.array(
        [_quantile_bin_edges(column, settings.bins) for column in samples.T]
    )
    binned = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)]
    )
    logits = np.full(len(samples), forest.prior)
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        probs = sigmoid(logits)
        neg_gradient, hessian = weights * (labels - probs), weights * probs * (
            1 - probs
        )
        node_ids = np.zeros(len(samples), np.int64)
        for num_nodes in 2 ** np.arange(settings.depth):
            feature, split_bin = _find_best_splits(
                binned, node_ids, num_nodes, neg_gradient, hessian, settings
            )
            level = slice(num_nodes - 1, 2 * num_nodes - 1)
            features[level], thresholds[level] = feature, bin_edges[feature, split_bin]
            node_ids = 2 * node_ids + (
                binned[np.arange(len(samples)), feature[node_ids]] > split_bin[node_ids]
            )
        leaf_sums = [
            np.bincount(node_ids, values, len(leaves))
            for values in (neg_gradient, hessian)
        ]
        leaves[:] = (
            settings.learning_rate * leaf_sums[0] / (leaf_sums[1] + settings.ridge)
        )
        logits += leaves[node_ids]
    return forest


def _quantile_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edges of equal-frequency bins.

    Each edge is the midpoint between a quantile and the next distinct value. The last is infinite.
    """
    distinct_values = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(
        values, np.arange(1, num_bins + 1) / num_bins, method="lower"
    )
    return (
        quantiles
        + distinct_values[np.searchsorted(distinct_values, quantiles, "right")]
    ) / 2


def _find_best_splits(
    binned: np.ndarray,
    node_ids: np.ndarray,
    num_nodes: int,
    neg_gradient: np.ndarray,
    hessian: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    shape = (num_nodes, binned.shape[1], settings.bins)
    flat_indices = (
        (node_ids[:, None] * shape[1] + np.arange(shape[1])) * settings.bins + binned
    ).ravel()
    left_neg_gradient, left_hessian = (
        np.bincount(flat_indices, np.repeat(values, shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(2)
        for values in (neg_gradient, hessian)
    )
    right_neg_gradient, right_hessian = (
        left[..., -1:] - left for left in (left_neg_gradient, left_hessian)
    )
    score = left_neg_gradient**2 / (left_hessian + settings.ridge)
    score += right_neg_gradient**2 / (right_hessian + settings.ridge)
    gain = score - score[..., -1:]
    gain[np.minimum(left_hessian, right_hessian) < settings.min_leaf_curvature] = 0
    feature, split_bin = np.divmod(
        gain.reshape(num_nodes, -1).argmax(axis=1), settings.bins
    )
    return feature, np.where(gain.max(axis=(1, 2)) > 0, split_bin, settings.bins - 1)
