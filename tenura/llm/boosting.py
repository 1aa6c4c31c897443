"""Histogram-based gradient-boosted trees for binary classification, stored as three flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. `sample_rows` caps the number of labelled rows collected for training."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 255
    l2: float = 1.0
    min_gain: float = 0.01
    sample_rows: int = 50_000


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row. Node `n` has children `2n+1` and `2n+2`.

    A sample goes to the right child if its feature value exceeds the node's threshold. Nodes that
    do not split have an infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1, vectorised over samples and trees one level at a time."""
        trees = np.arange(len(self.leaves))
        num_internal = self.features.shape[1]
        nodes = np.zeros((len(samples), len(trees)), np.int64)
        for _ in range(num_internal.bit_length()):
            feature_values = np.take_along_axis(
                samples, self.features[trees, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (feature_values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.prior + self.leaves[trees, nodes - num_internal].sum(axis=1)
        )

    def probability_sql(self, features_col: str) -> str:
        """Build a SQL expression that predicts the probability of label 1 from a feature array column."""
        num_internal = self.features.shape[1]

        def render_node(tree: int, node: int) -> str:
            if node >= num_internal:
                return f"{self.leaves[tree, node - num_internal]:.17e}"
            left_sql = render_node(tree, 2 * node + 1)
            threshold = self.thresholds[tree, node]
            if np.isinf(threshold):
                return left_sql
            condition = (
                f"{features_col}[{self.features[tree, node]}] > {threshold:.17e}"
            )
            return f"if({condition}, {render_node(tree, 2 * node + 2)}, {left_sql})"

        terms = ", ".join(
            [
                f"{self.prior:.17e}",
                *(render_node(tree, 0) for tree in range(len(self.leaves))),
            ]
        )
        return f"1 / (1 + exp(-aggregate(array({terms}), 0D, (total, term) -> total + term)))"


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute quantile bin edges midway between adjacent distinct values. Unused edges are infinite."""
    edges = np.full(num_bins, np.inf)
    distinct = np.unique(values)
    if len(distinct) > 1:
        quantiles = np.quantile(values, np.linspace(0, 1, num_bins - 1), method="lower")
        lower_indices = np.unique(
            np.searchsorted(distinct, quantiles).clip(max=len(distinct) - 2)
        )
        edges[: len(lower_indices)] = (
            distinct[lower_indices] + distinct[lower_indices + 1]
        ) / 2
    return edges


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    grad_stats: list[np.ndarray],
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a level."""
    num_bins = config.bins
    node_offsets = nodes * config.bins
    histograms = np.empty((2, num_nodes, len(binned), num_bins))
    for feature, column in enumerate(binned):
        indices = node_offsets + column
        for histogram, stat in zip(histograms, grad_stats):
            histogram[:, feature] = np.bincount(
                indices, stat, num_nodes * num_bins
            ).reshape(num_nodes, num_bins)

    def score_node(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + config.l2)

    left = histograms.cumsum(axis=3)
    parent = left[..., -1:]
    gains = (score_node(left) + score_node(parent - left) - score_node(parent)).reshape(
        num_nodes, -1
    )
    feature, split_bin = np.divmod(gains.argmax(axis=1), num_bins)
    return feature, np.where(
        gains.max(axis=1) > config.min_gain, split_bin, num_bins - 1
    )


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> Forest:
    """Fit trees level by level with Newton steps on the logistic loss.

    Labels must be between 0 and 1. With no training samples, the model always predicts 0.5.
    """
    edges = np.array([_compute_bin_edges(column, config.bins) for column in samples.T])
    binned = np.array(
        [
            np.searchsorted(col_edges, column)
            for col_edges, column in zip(edges, samples.T)
        ],
        np.uint16,
    )
    num_internal = 2**config.depth - 1
    sample_indices = np.arange(len(samples))
    forest = Forest(
        prior=float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))),
        features=np.zeros((config.trees, num_internal), np.int64),
        thresholds=np.zeros((config.trees, num_internal)),
        leaves=np.zeros((config.trees, num_internal + 1)),
    )
    margins = np.full(len(samples), forest.prior)
    for tree in range(config.trees):
        predicted = _sigmoid(margins)
        grad_stats = [labels - predicted, predicted * (1 - predicted)]
        nodes = np.zeros(len(samples), np.int64)
        for num_nodes in 2 ** np.arange(config.depth):
            feature, split_bin = _find_best_splits(
                binned, nodes, num_nodes, grad_stats, config
            )
            forest.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = feature
            forest.thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                feature, split_bin
            ]
            nodes = 2 * nodes + (
                binned[feature[nodes], sample_indices] > split_bin[nodes]
            )
        residual, hessian = (
            np.bincount(nodes, stat, num_internal + 1) for stat in grad_stats
        )
        forest.leaves[tree] = config.learning_rate * residual / (hessian + config.l2)
        margins += forest.leaves[tree, nodes]
    return forest
