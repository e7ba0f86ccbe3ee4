"""Gradient-boosted oblivious trees, trained on a bounded sample with small integer features."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shelfscore.llm.calibration import sigmoid

# Feature values range from 0 to this maximum, inclusive.
MAX_FEATURE_VALUE = 63


class BoostedTrees(NamedTuple):
    """Ensemble storing each tree's split feature and threshold per level, and its leaf values."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each sample."""
        goes_right = samples[:, self.features] > self.cuts
        leaf_idx = goes_right @ (1 << np.arange(self.cuts.shape[1]))
        return self.leaves[np.arange(len(self.leaves)), leaf_idx].sum(axis=1)


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.4,
    penalty: float = 1.0,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss. All nodes at a level share one split."""
    n_features = samples.shape[1]
    n_values = MAX_FEATURE_VALUE + 1
    feature_bins = samples + n_values * np.arange(n_features)
    splits = np.zeros((2, n_trees, depth), np.int64)
    model = BoostedTrees(*splits, np.zeros((n_trees, 2**depth)))
    margins = np.zeros(len(samples))
    for tree in range(n_trees):
        probs, leaf_idx = sigmoid(margins), np.zeros(len(samples), np.int64)
        residuals, hessians = labels - probs, probs * (1 - probs)
        weights = np.repeat([residuals, hessians], n_features, axis=1)
        for level in range(depth):
            shape = (2**level, n_features, n_values)
            bins = (feature_bins + (leaf_idx * n_features * n_values)[:, None]).ravel()
            g, h = (
                np.bincount(bins, w, np.prod(shape)).reshape(shape).cumsum(2)
                for w in weights
            )
            gains = g**2 / (h + penalty) + (g[..., -1:] - g) ** 2 / (
                h[..., -1:] - h + penalty
            )
            feature, threshold = divmod(int(gains.sum(axis=0).argmax()), n_values)
            model.features[tree, level], model.cuts[tree, level] = feature, threshold
            leaf_idx += (samples[:, feature] > threshold) << level
        residual_sums, hessian_sums = (
            np.bincount(leaf_idx, w, 2**depth) for w in (residuals, hessians)
        )
        model.leaves[tree] = learning_rate * residual_sums / (hessian_sums + penalty)
        margins += model.leaves[tree][leaf_idx]
    return model
