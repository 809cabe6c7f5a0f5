"""Gradient-boosted trees with isotonic calibration, for a bounded sample of dense features.

The model is a few small arrays. It is serialized with each task and scores features where they are
computed, so neither features nor candidates have to be shuffled or transferred to the JVM. Fitting
is deterministic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FOLDS = 5
TREES, DEPTH, LEARNING_RATE = 80, 4, 0.15
BINS, L2_PENALTY, MIN_LEAF_WEIGHT = 64, 1.0, 0.1


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees. Node ``i`` has children ``2i`` and ``2i + 1``; the root is 1."""

    prior: float
    columns: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Minimize the logistic loss, fitting one tree per Newton step."""
        bin_edges = np.array([_compute_bin_edges(column) for column in features.T])
        bins = np.column_stack(list(map(np.searchsorted, bin_edges, features.T)))
        prior = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        margins = np.full(len(labels), prior)
        rows = np.arange(len(labels))
        columns, split_bins = np.zeros((2, TREES, 2**DEPTH), np.int64)
        leaves = np.zeros((TREES, 2**DEPTH))
        for tree in range(TREES):
            probabilities = 1 / (1 + np.exp(-margins))
            residuals, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            nodes = np.ones(len(labels), np.int64)
            for level_start in 2 ** np.arange(DEPTH):
                splits = _find_best_splits(
                    bins, nodes - level_start, level_start, residuals, hessians
                )
                (
                    columns[tree, level_start : 2 * level_start],
                    split_bins[tree, level_start : 2 * level_start],
                ) = splits
                nodes = 2 * nodes + (
                    bins[rows, columns[tree, nodes]] > split_bins[tree, nodes]
                )
            nodes -= 2**DEPTH
            residual_sum, hessian_sum = (
                np.bincount(nodes, values, 2**DEPTH) for values in (residuals, hessians)
            )
            leaves[tree] = LEARNING_RATE * residual_sum / (hessian_sum + L2_PENALTY)
            margins += leaves[tree, nodes]
        return cls(prior, columns, bin_edges[columns, split_bins], leaves)

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds for each row."""
        trees = np.arange(len(self.leaves))
        rows = np.arange(len(features))[:, None]
        nodes = np.ones((len(features), len(trees)), np.int64)
        for _ in range(DEPTH):
            values = features[rows, self.columns[trees, nodes]]
            nodes = 2 * nodes + (values > self.thresholds[trees, nodes])
        return self.prior + self.leaves[trees, nodes - 2**DEPTH].sum(axis=1)


@dataclass(frozen=True)
class CalibratedClassifier:
    """Boosted trees with an isotonic calibration curve that maps margins to probabilities."""

    trees: BoostedTrees
    margins: np.ndarray
    rates: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return np.interp(self.trees.margins(features), self.margins, self.rates)


def fit_classifier(
    features: np.ndarray, labels: np.ndarray, folds: np.ndarray
) -> tuple[CalibratedClassifier, np.ndarray]:
    """Fit trees on all rows and calibrate them on out-of-fold margins.

    Also returns the calibrated out-of-fold probabilities. With no rows, every probability is 0.
    """
    oof_margins = np.zeros(len(labels))
    for fold in np.unique(folds):
        holdout = folds == fold
        oof_margins[holdout] = BoostedTrees.fit(
            features[~holdout], labels[~holdout]
        ).margins(features[holdout])
    curve = fit_isotonic_curve(oof_margins, labels)
    return CalibratedClassifier(BoostedTrees.fit(features, labels), *curve), np.interp(
        oof_margins, *curve
    )


def fit_isotonic_curve(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) and return each pool's mean score and positive rate."""
    unique_scores, inverse, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    pools: list[np.ndarray] = []
    for pool in np.column_stack(
        [counts, unique_scores * counts, np.bincount(inverse, labels)]
    ):
        while pools and pools[-1][2] * pool[0] >= pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    sizes, score_sums, positives = np.array(pools or [[1, 0, 0]]).T
    return score_sums / sizes, positives / sizes


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the midpoints between distinct values, evenly subsampled and padded with infinity."""
    unique_values = np.unique(values.astype(float))
    midpoints = (unique_values[1:] + unique_values[:-1]) / 2
    indices = np.linspace(0, len(midpoints) - 1, min(len(midpoints), BINS - 1)).astype(
        int
    )
    return np.append(midpoints[indices], np.full(BINS - len(indices), np.inf))


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's highest-gain column and last left bin. The final bin means no split."""
    n_columns = bins.shape[1]
    flat_indices = (
        (nodes[:, None] * n_columns + np.arange(n_columns)) * BINS + bins
    ).ravel()
    left_resid, left_hess = (
        np.bincount(
            flat_indices, np.repeat(values, n_columns), n_nodes * n_columns * BINS
        )
        .reshape(n_nodes, n_columns, BINS)
        .cumsum(axis=2)
        for values in (residuals, hessians)
    )
    right_resid = left_resid[..., -1:] - left_resid
    right_hess = left_hess[..., -1:] - left_hess
    gain = left_resid**2 / (left_hess + L2_PENALTY) + right_resid**2 / (
        right_hess + L2_PENALTY
    )
    gain[..., :-1][np.minimum(left_hess, right_hess)[..., :-1] < MIN_LEAF_WEIGHT] = -1
    return np.divmod(gain.reshape(n_nodes, -1).argmax(axis=1), BINS)
