"""Gradient-boosted trees with isotonic calibration, for a bounded sample of dense features and 0/1 labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_N_BINS = 32
_L2 = 1.0
_MIN_CHILD_WEIGHT = 0.3


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees stored in heap order.

    Node ``i`` routes a sample to its right child, ``2i + 2``, if the feature value exceeds the threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 50,
        depth: int = 3,
        learning_rate: float = 0.2,
    ) -> BoostedTrees:
        """Fit trees by Newton boosting on the logistic loss, choosing splits from histograms over quantile bins."""
        n_internal = 2**depth - 1
        base_margin = float(
            np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        )
        internal_nodes = np.zeros((n_trees, n_internal))
        leaves = np.zeros((n_trees, 2**depth))
        model = cls(base_margin, internal_nodes.astype(int), internal_nodes, leaves)
        bin_edges = np.stack([_compute_bin_edges(column) for column in samples.T])
        bins = np.stack(
            [
                np.searchsorted(feature_edges, column)
                for feature_edges, column in zip(bin_edges, samples.T)
            ]
        )
        margins = np.full(len(samples), base_margin)
        for tree_idx in range(n_trees):
            probabilities = _sigmoid(margins)
            gradients = labels - probabilities
            hessians = probabilities * (1 - probabilities)
            nodes = np.zeros(len(samples), int)
            for level in range(depth):
                features, split_bins = _find_best_splits(
                    bins, nodes, 2**level, gradients, hessians
                )
                level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
                (
                    model.features[tree_idx, level_slice],
                    model.thresholds[tree_idx, level_slice],
                ) = (features, bin_edges[features, split_bins])
                nodes = 2 * nodes + (
                    bins[features[nodes], np.arange(len(samples))] > split_bins[nodes]
                )
            newton_steps = np.bincount(nodes, gradients, 2**depth) / (
                np.bincount(nodes, hessians, 2**depth) + _L2
            )
            model.leaves[tree_idx] = learning_rate * newton_steps
            margins += model.leaves[tree_idx, nodes]
        return model

    def margins(self, samples: np.ndarray) -> np.ndarray:
        tree_indices = np.arange(len(self.leaves))
        n_internal = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_indices)), int)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_indices, nodes])
        return self.base + self.leaves[tree_indices, nodes - n_internal].sum(axis=1)


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Compute upper bin edges at midpoints between distinct values.

    Quantiles are taken over the distinct values so that sparse features can still be split.
    """
    values = np.unique(column)
    bin_edges = np.full(_N_BINS, np.inf)
    midpoints = (values[1:] + values[:-1]) / 2
    quantile_edges = midpoints[
        np.unique(
            np.linspace(0, len(midpoints) - 1, min(_N_BINS - 1, len(midpoints))).astype(
                int
            )
        )
    ]
    bin_edges[: len(quantile_edges)] = quantile_edges
    return bin_edges


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and the last bin of its left child. With no gain, all bins go left."""
    histogram_indices = bins + nodes * _N_BINS
    left_gradient, left_hessian = (
        np.stack(
            [
                np.bincount(indices, values, n_nodes * _N_BINS).reshape(n_nodes, -1)
                for indices in histogram_indices
            ],
            1,
        ).cumsum(axis=2)
        for values in (gradients, hessians)
    )
    right_gradient = left_gradient[..., -1:] - left_gradient
    right_hessian = left_hessian[..., -1:] - left_hessian
    scores = left_gradient**2 / (left_hessian + _L2) + right_gradient**2 / (
        right_hessian + _L2
    )
    scores[..., :-1][
        np.minimum(left_hessian, right_hessian)[..., :-1] < _MIN_CHILD_WEIGHT
    ] = -1
    return np.divmod(scores.reshape(n_nodes, -1).argmax(axis=1), _N_BINS)


def fit_isotonic_regression(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression with the pool adjacent violators algorithm (PAVA).

    Returns each pool's mean margin and positive rate, both in increasing order.
    """
    unique_margins, pool_indices = np.unique(margins, return_inverse=True)
    sizes, pools = np.bincount(pool_indices), []
    for pool in zip(
        sizes.tolist(),
        (unique_margins * sizes).tolist(),
        np.bincount(pool_indices, labels).tolist(),
    ):
        while pools and pools[-1][2] * pool[0] >= pool[2] * pools[-1][0]:
            pool = tuple(
                current + previous for current, previous in zip(pool, pools.pop())
            )
        pools.append(pool)
    sizes, margin_sums, positive_counts = np.array(pools).T
    return margin_sums / sizes, positive_counts / sizes


@dataclass(frozen=True)
class CalibratedTrees:
    """Boosted trees fitted on all samples, with isotonic probability calibration fitted on out-of-fold margins."""

    trees: BoostedTrees
    knots: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(
        cls, samples: np.ndarray, labels: np.ndarray, folds: np.ndarray
    ) -> CalibratedTrees:
        """Fit and calibrate the trees. Empty input calibrates to 0, and single-class input to that class's label."""
        out_of_fold_margins = np.zeros(len(samples))
        for fold in np.unique(folds):
            is_holdout = folds == fold
            out_of_fold_margins[is_holdout] = BoostedTrees.fit(
                samples[~is_holdout], labels[~is_holdout]
            ).margins(samples[is_holdout])
        knots = (
            fit_isotonic_regression(out_of_fold_margins, labels)
            if len(samples)
            else (np.zeros(1), np.zeros(1))
        )
        return cls(BoostedTrees.fit(samples, labels), knots)

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        margins = self.trees.margins(samples)
        # The calibration curve is flat beyond its outer knots. A small sigmoid term preserves the ranking there.
        return (1 - 1e-4) * np.interp(margins, *self.knots) + 1e-4 * _sigmoid(margins)
