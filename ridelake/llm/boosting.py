"""Gradient-boosted trees for binary classification (Friedman, 2001) and isotonic calibration.

Both are fitted on a bounded sample held in a small dense matrix, and applied to arrays inside Spark tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 64
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row. The root is node 1, and node ``n`` has children ``2n`` and ``2n + 1``."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        monotone_mask: np.ndarray,
        num_trees: int = 40,
        depth: int = 3,
        learning_rate: float = 0.3,
        min_gain: float = 4.0,
    ) -> BoostedTrees:
        """Fit the trees by Newton boosting on the logistic loss, with histogram-based splits.

        A feature flagged in ``monotone_mask`` can split a node only if its higher values score higher.
        """
        edges = [_bin_edges(column) for column in features.T]
        bins = np.column_stack(
            [np.searchsorted(cuts, column) for cuts, column in zip(edges, features.T)]
        )
        num_leaves = 1 << depth
        model = cls(
            np.zeros((num_trees, num_leaves), int),
            np.full((num_trees, num_leaves), np.inf),
            np.zeros((num_trees, num_leaves)),
        )
        margins = np.zeros(len(labels))
        rows = np.arange(len(labels))
        for feature, threshold, leaf_value in zip(
            model.feature, model.threshold, model.leaf_value
        ):
            probs = 1 / (1 + np.exp(-margins))
            neg_grad, hess = weights * (labels - probs), weights * probs * (1 - probs)
            nodes = np.ones(len(labels), int)
            for _ in range(depth):
                for node in np.unique(nodes):
                    in_node = nodes == node
                    gains = _split_gains(
                        bins[in_node], neg_grad[in_node], hess[in_node], monotone_mask
                    )
                    column = gains.max(axis=1).argmax()
                    if gains.max() > min_gain:
                        best_thresholds = edges[column][
                            np.flatnonzero(gains[column] == gains.max())
                        ]
                        feature[node], threshold[node] = column, np.median(
                            best_thresholds
                        )
                nodes = 2 * nodes + (features[rows, feature[nodes]] > threshold[nodes])
            leaf_sums = [
                np.bincount(nodes - num_leaves, values, num_leaves)
                for values in (neg_grad, hess)
            ]
            leaf_value[:] = (
                learning_rate * leaf_sums[0] / (leaf_sums[1] + _L2_REGULARIZATION)
            )
            margins += leaf_value[nodes - num_leaves]
        return model

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each row."""
        total = np.zeros(len(features))
        rows = np.arange(len(features))
        for feature, threshold, leaf_value in zip(
            self.feature, self.threshold, self.leaf_value
        ):
            nodes = np.ones(len(features), int)
            for _ in range(len(leaf_value).bit_length() - 1):
                nodes = 2 * nodes + (features[rows, feature[nodes]] > threshold[nodes])
            total += leaf_value[nodes - len(leaf_value)]
        return total


@dataclass(frozen=True)
class IsotonicCalibrator:
    """Isotonic regression from margins to positive-class probabilities, linearly interpolated between steps."""

    margins: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(
        cls, margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> IsotonicCalibrator:
        """Fit with the pool adjacent violators algorithm (PAVA). With no examples, every probability is 0."""
        values, inverse = np.unique(margins, return_inverse=True)
        pools: list[tuple[float, float, float, float]] = []
        for high, pos_weight, weight in zip(
            values,
            np.bincount(inverse, weights * labels),
            np.bincount(inverse, weights),
        ):
            low = high
            while pools and pools[-1][2] / pools[-1][3] >= pos_weight / weight:
                low, _, prev_pos_weight, prev_weight = pools.pop()
                pos_weight = pos_weight + prev_pos_weight
                weight = weight + prev_weight
            pools.append((low, high, pos_weight, weight))
        steps = np.array(pools or [(0, 0, 0, 1)], float)
        return cls(
            steps[:, :2].ravel(), np.repeat(np.clip(steps[:, 2] / steps[:, 3], 0, 1), 2)
        )

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.shares)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges sampled evenly from the midpoints between adjacent distinct values."""
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    return midpoints[
        np.linspace(0, len(midpoints) - 1, min(len(midpoints), _BINS - 1))
        .round()
        .astype(int)
    ]


def _split_gains(
    bins: np.ndarray, neg_grad: np.ndarray, hess: np.ndarray, monotone_mask: np.ndarray
) -> np.ndarray:
    """Return the gain (twice the loss reduction) of splitting after each bin of each feature."""
    num_features = bins.shape[1]
    flat_bins = (bins + _BINS * np.arange(num_features)).ravel()
    cum_neg_grad, cum_hess = (
        np.bincount(flat_bins, np.repeat(values, num_features), num_features * _BINS)
        .reshape(num_features, _BINS)
        .cumsum(axis=1)
        for values in (neg_grad, hess)
    )
    left = cum_neg_grad / (cum_hess + _L2_REGULARIZATION)
    right = (cum_neg_grad[:, -1:] - cum_neg_grad) / (
        cum_hess[:, -1:] - cum_hess + _L2_REGULARIZATION
    )
    gains = (
        left * cum_neg_grad
        + right * (cum_neg_grad[:, -1:] - cum_neg_grad)
        - (left * cum_neg_grad)[:, -1:]
    )
    return np.where(monotone_mask[:, None] & (right < left), 0, gains)
