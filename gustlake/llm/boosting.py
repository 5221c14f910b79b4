"""Gradient-boosted trees and isotonic calibration, fitted on a bounded matrix of dense features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from gustlake.llm.ftrl import sigmoid

TREES = 60
DEPTH = 3
LEARNING_RATE = 0.2

_BINS = 32
_L2 = 1.0

# Weight of the raw probability in the calibrated score. Preserves ranking where the curve is flat.
_RAW_SCORE_WEIGHT = 0.01


@dataclass(frozen=True)
class Tree:
    """A complete binary tree. Node `i` routes to `2i + 2` above its threshold, else `2i + 1`."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        row_indices = np.arange(len(samples))
        nodes = np.zeros(len(samples), np.intp)
        for _ in range(len(self.cuts).bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (samples[row_indices, self.features[nodes]] > self.cuts[nodes])
            )
        return self.leaves[nodes - len(self.cuts)]


@dataclass(frozen=True)
class BoostedTrees:
    base: float
    trees: tuple[Tree, ...]

    @classmethod
    def fit(cls, samples: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Fit trees by Newton boosting on the logistic loss, using histogram-based splits."""
        base_margin = float(
            np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1))
        )
        thresholds = np.stack([_find_candidate_splits(column) for column in samples.T])
        bins = np.column_stack(
            [
                np.searchsorted(bin_edges, column)
                for bin_edges, column in zip(thresholds, samples.T)
            ]
        )
        margins = np.full(len(samples), base_margin)
        trees = []
        for _ in range(TREES):
            probs = sigmoid(margins)
            trees.append(
                _grow_tree(bins, thresholds, labels - probs, probs * (1 - probs))
            )
            margins += trees[-1].predict(samples)
        return cls(base_margin, tuple(trees))

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        return sigmoid(self.base + sum(tree.predict(samples) for tree in self.trees))


@dataclass(frozen=True)
class IsotonicCalibration:
    """A monotonically increasing mapping from raw probabilities to observed positive rates."""

    raw: np.ndarray
    calibrated: np.ndarray

    @classmethod
    def fit(cls, raw_probs: np.ndarray, labels: np.ndarray) -> IsotonicCalibration:
        """Fit by pooling adjacent violators, with pseudo-observations to anchor 0 and 1."""
        values, groups = np.unique(np.append(raw_probs, [0, 1]), return_inverse=True)
        counts = np.bincount(groups)
        positives = np.bincount(groups, np.append(labels, [0, 1]))
        pools = []
        for pool in np.column_stack([counts, positives, counts * values]):
            while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
                pool = pool + pools.pop()
            pools.append(pool)
        counts, positives, totals = np.transpose(pools)
        return cls(totals / counts, positives / counts)

    def apply(self, raw_probs: np.ndarray) -> np.ndarray:
        return (1 - _RAW_SCORE_WEIGHT) * np.interp(
            raw_probs, self.raw, self.calibrated
        ) + _RAW_SCORE_WEIGHT * raw_probs


def _find_candidate_splits(column: np.ndarray) -> np.ndarray:
    """Return evenly sampled midpoints between distinct values, padded with infinity."""
    values = np.unique(column)
    midpoints = (values[:-1] + values[1:]) / 2
    num_splits = min(len(midpoints), _BINS - 1)
    thresholds = midpoints[np.linspace(0, len(midpoints) - 1, num_splits).astype(int)]
    return np.append(thresholds, np.full(_BINS - num_splits, np.inf))


def _grow_tree(
    bins: np.ndarray,
    thresholds: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> Tree:
    num_samples, num_features = bins.shape
    bin_ids = bins + np.arange(num_features) * _BINS
    stats = np.repeat(residuals, num_features), np.repeat(hessians, num_features)
    nodes, splits = np.zeros(num_samples, np.intp), []
    for level in range(DEPTH):
        histogram_indices = (bin_ids + nodes[:, None] * thresholds.size).ravel()
        residual_sum, hessian_sum = (
            np.bincount(histogram_indices, stat, thresholds.size << level)
            .reshape(-1, num_features, _BINS)
            .cumsum(axis=2)
            for stat in stats
        )
        right_residual = residual_sum[..., -1:] - residual_sum
        right_hessian = hessian_sum[..., -1:] - hessian_sum
        gains = residual_sum**2 / (hessian_sum + _L2) + right_residual**2 / (
            right_hessian + _L2
        )
        best_splits = gains.reshape(1 << level, -1).argmax(axis=1)
        splits.append(best_splits)
        nodes = 2 * nodes + (
            bin_ids[np.arange(num_samples), best_splits[nodes] // _BINS]
            > best_splits[nodes]
        )
    residual_sum, hessian_sum = (
        np.bincount(nodes, stat, 1 << DEPTH) for stat in (residuals, hessians)
    )
    split_ids = np.concatenate(splits)
    return Tree(
        split_ids // _BINS,
        thresholds.ravel()[split_ids],
        LEARNING_RATE * residual_sum / (hessian_sum + _L2),
    )
