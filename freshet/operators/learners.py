"""Regression models that a Spark task fits to the hourly data of a single dam.

Spark parallelizes across dams; one dam's training set has at most about 26,000 rows. A learner
takes training features (``known``), training targets and features to predict on (``new``), and
returns predictions for the latter. NaN marks a missing feature value.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

Learner = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def least_squares(
    known: np.ndarray, targets: np.ndarray, new: np.ndarray
) -> np.ndarray:
    """Fit minimum-norm ordinary least squares with an intercept and predict on ``new``."""

    def build_design_matrix(features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(features)), np.nan_to_num(features)])

    return (
        build_design_matrix(new)
        @ np.linalg.lstsq(build_design_matrix(known), targets, rcond=None)[0]
    )


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted symmetric (oblivious) regression trees, without row subsampling.

    All nodes at the same depth share one split. This limits overfitting to a few flood events and
    routes all rows through a level with a single vectorized comparison.
    """

    trees: int = 100
    rate: float = 0.05
    depth: int = 5
    bins: int = 32
    leaf_penalty: float = 1.0
    input_share: float = 0.5
    seed: int = 0

    def __call__(
        self, known: np.ndarray, targets: np.ndarray, new: np.ndarray
    ) -> np.ndarray:
        n_train, n_features = known.shape
        binned = np.stack([self._encode(*column) for column in zip(known.T, new.T)])
        bin_counts = np.stack(
            [np.bincount(feature[:n_train], minlength=self.bins) for feature in binned]
        )
        predictions = np.zeros(n_train + len(new))
        rng = np.random.default_rng(self.seed)
        for _ in range(self.trees):
            feature_idx = rng.permutation(n_features)[
                : math.ceil(self.input_share * n_features)
            ]
            residuals = targets - predictions[:n_train]
            predictions += self.rate * self._tree(
                binned[feature_idx], bin_counts[feature_idx], residuals
            )
        return predictions[n_train:]

    def _encode(self, known: np.ndarray, new: np.ndarray) -> np.ndarray:
        """Bin one feature, using edges from the training values only. NaN maps to bin 0."""
        distinct = np.unique(known[~np.isnan(known)])
        edges = distinct[:: max(1, math.ceil(len(distinct) / (self.bins - 1)))][1:]
        values = np.concatenate([known, new])
        binned = np.where(
            np.isnan(values), 0, 1 + np.searchsorted(edges, values, side="right")
        )
        return binned.astype(np.min_scalar_type(self.bins))

    def _tree(
        self, binned: np.ndarray, bin_counts: np.ndarray, residuals: np.ndarray
    ) -> np.ndarray:
        """Fit one tree on the training rows, which come first, and return predictions for all rows.

        The histogram stores the residual sum and row count per feature, bin and node as the real
        and imaginary parts of a complex number, so one pass accumulates both. After a split, only
        the smaller side is recomputed; the other side is derived by histogram subtraction.
        """
        n_train, n_features = len(residuals), len(binned)
        index_dtype = np.min_scalar_type((n_features * self.bins) << self.depth)
        feature_offsets = self.bins * np.arange(n_features, dtype=index_dtype)[:, None]
        residual_sums = np.zeros((n_features, self.bins))
        for feature_sums, feature in zip(residual_sums, binned):
            np.add.at(feature_sums, feature[:n_train].astype(np.intp), residuals)
        hist = (residual_sums + 1j * bin_counts)[..., None]
        leaf_idx = np.zeros(binned.shape[1], dtype=np.min_scalar_type(1 << self.depth))
        for level in range(self.depth):
            left_hist = hist.cumsum(1)
            split_feature, split_bin = self._best_cut(
                left_hist.imag.copy(), left_hist.real.copy()
            )
            is_left_smaller = (
                2 * left_hist[split_feature, split_bin].imag.sum() < n_train
            )
            in_smaller_side = (np.less_equal if is_left_smaller else np.greater)(
                binned[split_feature], split_bin
            )
            if level + 1 < self.depth:
                (row_idx,) = in_smaller_side[:n_train].nonzero()
                hist_idx = (binned.take(row_idx, 1) + feature_offsets) * (
                    1 << level
                ) + leaf_idx.take(row_idx)
                weights = (residuals.take(row_idx) + 1j)[None].repeat(n_features, 0)
                smaller_hist = np.zeros(hist.shape, complex)
                np.add.at(
                    smaller_hist.ravel(),
                    hist_idx.ravel().astype(np.intp),
                    weights.ravel(),
                )
                hist = np.concatenate([hist - smaller_hist, smaller_hist], axis=2)
            leaf_idx += in_smaller_side.view(np.uint8) * leaf_idx.dtype.type(1 << level)
        leaf_idx = leaf_idx.astype(np.intp)
        hist = np.zeros(1 << self.depth, complex)
        np.add.at(hist, leaf_idx[:n_train], residuals + 1j)
        return (hist.real / (hist.imag + self.leaf_penalty)).take(leaf_idx)

    def _best_cut(self, n_left: np.ndarray, left: np.ndarray) -> tuple[int, int]:
        """Return the feature and bin of the split that most reduces squared error across all nodes.

        Both input arrays are modified in place.
        """
        n_right = n_left[:, -1:] - n_left
        right = left[:, -1:] - left
        for gain, count in ((left, n_left), (right, n_right)):
            count += self.leaf_penalty
            gain *= gain
            gain /= count
        left += right
        return divmod(int(left.sum(2).argmax()), self.bins)
