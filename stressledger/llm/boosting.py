"""Gradient-boosted binary classifier, trained on a bounded sample and applied on executors."""

from dataclasses import dataclass

import numpy as np

from stressledger.llm.training import sigmoid

_MAX_SPLITS = 31
_LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. The root is node 1; node i has children 2i and 2i + 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the log odds of each row."""
        n_trees, n_leaves = self.leaves.shape
        trees = np.arange(n_trees)
        nodes = np.ones((len(rows), n_trees), np.int64)
        for _ in range(n_leaves.bit_length() - 1):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + (values > self.thresholds[trees, nodes])
        return self.leaves[trees, nodes - n_leaves].sum(axis=1)


def _compute_split_thresholds(values: np.ndarray) -> np.ndarray:
    """Return a feature's candidate split thresholds, padded with infinity (all rows go left)."""
    distinct = np.unique(values)
    if len(distinct) > _MAX_SPLITS + 1:
        distinct = np.unique(
            np.quantile(values, np.linspace(0, 1, _MAX_SPLITS + 1), method="lower")
        )
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    return np.pad(
        midpoints, (0, _MAX_SPLITS + 1 - len(midpoints)), constant_values=np.inf
    )


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Minimize the logistic loss with Newton boosting, growing each tree level-wise."""
    splits = np.array([_compute_split_thresholds(column) for column in rows.T])
    bins = np.column_stack([np.searchsorted(*pair) for pair in zip(splits, rows.T)])
    flat_bins = bins + np.arange(len(splits)) * splits.shape[1]
    shape = (n_trees, 2**depth)
    model = BoostedTrees(np.zeros(shape, np.int64), np.zeros(shape), np.zeros(shape))
    margins = np.zeros(len(rows))

    def score_leaf(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + _LEAF_L2_PENALTY)

    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        probs = sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        nodes = np.ones(len(rows), np.int64)
        for width in 2 ** np.arange(depth):
            hist_indices = (flat_bins + (nodes[:, None] - width) * splits.size).ravel()
            residual_sum, hessian_sum = (
                np.bincount(
                    hist_indices, values.repeat(len(splits)), width * splits.size
                )
                .reshape(width, *splits.shape)
                .cumsum(axis=2)
                for values in (residuals, hessians)
            )
            gains = score_leaf(residual_sum, hessian_sum) + score_leaf(
                residual_sum[..., -1:] - residual_sum,
                hessian_sum[..., -1:] - hessian_sum,
            )
            best_splits = gains.reshape(width, -1).argmax(axis=1)
            features[width : 2 * width] = best_splits // splits.shape[1]
            thresholds[width : 2 * width] = splits.ravel()[best_splits]
            nodes = 2 * nodes + (
                rows[np.arange(len(rows)), features[nodes]] > thresholds[nodes]
            )
        nodes -= len(leaves)
        residual_sum, hessian_sum = (
            np.bincount(nodes, values, len(leaves)) for values in (residuals, hessians)
        )
        leaves[:] = learning_rate * residual_sum / (hessian_sum + _LEAF_L2_PENALTY)
        margins += leaves[nodes]
    return model


def fit_calibration(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression from held-out margins to probabilities (pool adjacent violators).

    Returns the x and y coordinates of the calibration curve, for `numpy.interp`.
    """
    distinct, inverse, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    pools: list[tuple[float, float, float, int]] = []
    for margin, positives, count in zip(distinct, np.bincount(inverse, labels), counts):
        min_margin = margin
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            min_margin, _, prev_positives, prev_count = pools.pop()
            positives = positives + prev_positives
            count = count + prev_count
        pools.append((min_margin, margin, positives, count))
    pool_stats = np.array(pools)
    return pool_stats[:, :2].ravel(), (pool_stats[:, 2] / pool_stats[:, 3]).repeat(2)
