"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

NUM_BINS = 256


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for the number of trees, tree depth, learning rate and regularisation."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    ridge: float = 1.0
    min_gain: float = 0.5


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row, where node ``n`` has children ``2n + 1`` and ``2n + 2``.

    A sample goes to the right child if its value for the node's ``feature`` exceeds ``threshold``.
    A node that does not split has an infinite threshold.
    """

    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's probability of class 1.

        Traversal runs level by level, vectorised over all rows and trees.
        """
        num_trees, num_internal_nodes = self.feature.shape
        tree_indices = np.arange(num_trees)
        nodes = np.zeros((len(features), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                features, self.feature[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.threshold[tree_indices, nodes])
        return sigmoid(
            self.bias + self.leaf[tree_indices, nodes - num_internal_nodes].sum(axis=1)
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


def prior_margin(labels: np.ndarray) -> float:
    """Return the smoothed log-odds of class 1, or 0 if there are no labels."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def fit_forest(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit gradient-boosted trees with logistic loss, growing each tree level by level."""
    edges = np.stack([_bin_edges(column) for column in features.T])
    binned = np.stack([np.searchsorted(*pair) for pair in zip(edges, features.T)])
    num_internal_nodes = 2**params.depth - 1
    row_indices = np.arange(len(labels))
    forest = Forest(
        prior_margin(labels),
        np.zeros((params.trees, num_internal_nodes), np.int64),
        np.full((params.trees, num_internal_nodes), np.inf),
        np.zeros((params.trees, num_internal_nodes + 1)),
    )
    margins = np.full(len(labels), forest.bias)
    for tree in range(params.trees):
        probs = sigmoid(margins)
        gradients, hessians = probs - labels, probs * (1 - probs)
        nodes = np.zeros(len(labels), np.int64)
        for num_nodes in 2 ** np.arange(params.depth):
            feature, split_bin = _find_best_splits(
                binned, nodes, num_nodes, gradients, hessians, params
            )
            forest.feature[tree, num_nodes - 1 : 2 * num_nodes - 1] = feature
            forest.threshold[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                feature, split_bin
            ]
            nodes = 2 * nodes + (binned[feature[nodes], row_indices] > split_bin[nodes])
        grad_sum, hess_sum = (
            np.bincount(nodes, weights, num_internal_nodes + 1)
            for weights in (gradients, hessians)
        )
        forest.leaf[tree] = -params.learning_rate * grad_sum / (hess_sum + params.ridge)
        margins += forest.leaf[tree, nodes]
    return forest


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges, midway between the values around each quantile, padded with inf."""
    distinct, counts = np.unique(values.astype(np.float64), return_counts=True)
    indices = np.unique(
        np.searchsorted(
            np.cumsum(counts), np.arange(1, NUM_BINS) / NUM_BINS * len(values)
        )
    )
    indices = indices[indices < len(distinct) - 1]
    edges = (distinct[indices] + distinct[indices + 1]) / 2
    return np.pad(edges, (0, NUM_BINS - len(edges)), constant_values=np.inf)


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""

    def cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(nodes * NUM_BINS + bins, weights, num_nodes * NUM_BINS)
            for bins in binned
        ]
        return (
            np.reshape(histograms, (-1, num_nodes, NUM_BINS))
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )

    def score_node(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + params.ridge)

    left = cumulative_histograms(gradients), cumulative_histograms(hessians)
    parent = [sums[..., -1:] for sums in left]
    gains = (
        score_node(*left)
        + score_node(parent[0] - left[0], parent[1] - left[1])
        - score_node(*parent)
    )
    feature = gains.max(axis=2).argmax(axis=1)
    gains = gains[np.arange(num_nodes), feature]
    # Empty bins tie on gain, so choose the middle one to leave the widest margin.
    split_bin = np.array(
        [np.median(np.flatnonzero(row == row.max())) for row in gains]
    ).astype(np.int64)
    split_bin = np.where(
        gains[np.arange(num_nodes), split_bin] == gains.max(axis=1),
        split_bin,
        gains.argmax(axis=1),
    )
    return feature, np.where(
        gains.max(axis=1) > params.min_gain, split_bin, NUM_BINS - 1
    )
