"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters that control ensemble size and regularization.

    ``l2`` is the L2 penalty on leaf values, and ``min_leaf_hessian`` is the minimum hessian sum
    required on each side of a split.
    """

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_hessian: float = 0.25


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per array row, in heap order: node n has children 2n+1 and 2n+2.

    Values above a node's threshold go right. Nodes that do not split have an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Return each row's probability of class 1, traversing all trees one level at a time."""
        n_trees, n_internal = self.features.shape
        rows = np.arange(len(values))[:, None]
        trees = np.arange(n_trees)
        nodes = np.zeros((len(values), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            go_right = (
                values[rows, self.features[trees, nodes]]
                > self.thresholds[trees, nodes]
            )
            nodes = 2 * nodes + 1 + go_right
        return _sigmoid(self.bias + self.leaves[trees, nodes - n_internal].sum(axis=1))


def fit_forest(
    values: np.ndarray, labels: np.ndarray, settings: BoostingSettings
) -> Forest:
    """Fit a forest by Newton boosting on the logistic loss. With no rows, it predicts 0.5."""
    edges = _compute_bin_edges(values, settings.bins)
    binned = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(edges, values.T, strict=True)]
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins, trees = np.full(len(labels), bias), []
    for _ in range(settings.trees):
        probs = _sigmoid(margins)
        gradients, hessians = probs - labels, probs * (1 - probs)
        features, split_bins, leaf_ids = _grow_tree(
            binned, gradients, hessians, settings
        )
        grad, hess = (
            np.bincount(leaf_ids, x, 2**settings.depth) for x in (gradients, hessians)
        )
        leaves = -settings.learning_rate * grad / (hess + settings.l2)
        margins += leaves[leaf_ids]
        trees.append((features, edges[features, split_bins], leaves))
    return Forest(bias, *map(np.array, zip(*trees, strict=True)))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edges of each feature's quantile bins, midway between observed values."""
    edges = np.full((values.shape[1], n_bins), np.inf)
    if len(values):
        for feature, column in enumerate(values.T):
            distinct = np.append(np.unique(column), np.inf)
            lower = np.quantile(column, np.arange(1, n_bins) / n_bins, method="lower")
            edges[feature, :-1] = (
                lower + distinct[np.searchsorted(distinct, lower, "right")]
            ) / 2
    return edges


def _grow_tree(
    binned: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each internal node's split feature and last left bin, and each row's leaf index."""
    rows, node_ids = np.arange(len(binned)), np.zeros(len(binned), np.intp)
    features, split_bins = [], []
    for level in range(settings.depth):
        cum_grad, cum_hess = (
            _build_histograms(
                binned, node_ids, weights, 2**level, settings.bins
            ).cumsum(axis=2)
            for weights in (gradients, hessians)
        )
        feature, split_bin = _find_best_splits(cum_grad, cum_hess, settings)
        node_ids = 2 * node_ids + (
            binned[rows, feature[node_ids]] > split_bin[node_ids]
        )
        features.append(feature)
        split_bins.append(split_bin)
    return np.concatenate(features), np.concatenate(split_bins), node_ids


def _build_histograms(
    binned: np.ndarray,
    node_ids: np.ndarray,
    weights: np.ndarray,
    n_nodes: int,
    n_bins: int,
) -> np.ndarray:
    """Sum the weights by node, feature and bin."""
    sums = [
        np.bincount(node_ids * n_bins + col, weights, n_nodes * n_bins)
        for col in binned.T
    ]
    return np.reshape(sums, (-1, n_nodes, n_bins)).swapaxes(0, 1)


def _find_best_splits(
    cum_grad: np.ndarray, cum_hess: np.ndarray, settings: BoostingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Find each node's best feature and bin from cumulative histograms; the last bin if unsplit."""

    def leaf_score(gradient, hessian):
        return gradient**2 / (hessian + settings.l2)

    total_grad = cum_grad[..., -1:]
    total_hess = cum_hess[..., -1:]
    gains = leaf_score(cum_grad, cum_hess) + leaf_score(
        total_grad - cum_grad, total_hess - cum_hess
    )
    gains -= leaf_score(total_grad, total_hess)
    gains[np.minimum(cum_hess, total_hess - cum_hess) < settings.min_leaf_hessian] = 0
    gains = gains.reshape(len(gains), -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), settings.bins)
    return feature, np.where(gains.max(axis=1) > 0, split_bin, settings.bins - 1)
