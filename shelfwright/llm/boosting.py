"""Gradient-boosted decision trees for binary classification on small integer features."""

from dataclasses import dataclass

import numpy as np

from shelfwright.llm.arrays import GOLDEN_RATIO_64
from shelfwright.llm.calibration import sigmoid

# Feature values are clipped to 0 ... NUM_BINS - 1, and each value is a bin of the split histograms.
NUM_BINS = 64
# Rows per prediction batch, small enough to fit in the CPU cache while traversing all trees.
PREDICT_BATCH_ROWS = 256


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, indexed from 1 so that node n has children 2n and 2n + 1.

    A row goes right if its value for the node's feature exceeds the node's threshold in `cuts`.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        trees: int = 60,
        depth: int = 6,
        learning_rate: float = 0.3,
        l2_penalty: float = 2.0,
    ) -> "BoostedTrees":
        """Minimize log loss with Newton steps, growing each tree level by level."""
        unique_rows, counts = np.unique(
            np.column_stack([_bin_features(rows), labels]), axis=0, return_counts=True
        )
        rows = unique_rows[:, :-1]
        labels = unique_rows[:, -1]
        model = cls(
            *(
                np.zeros((trees, 1 << depth), dtype)
                for dtype in (np.intp, np.intp, np.float64)
            )
        )
        logits = np.zeros(len(rows))
        row_indices = np.arange(len(rows))
        for features, thresholds, leaves in zip(
            model.features, model.cuts, model.leaves
        ):
            probs = sigmoid(logits)
            derivatives = (counts * (probs - labels), counts * probs * (1 - probs))
            nodes = np.ones(len(rows), np.intp)
            for width in 1 << np.arange(depth):
                level = slice(width, 2 * width)
                features[level], thresholds[level] = _find_best_splits(
                    rows, nodes - width, width, derivatives, l2_penalty
                )
                nodes = 2 * nodes + (
                    rows[row_indices, features[nodes]] > thresholds[nodes]
                )
            gradient, hessian = (
                np.bincount(nodes - len(leaves), derivative, len(leaves))
                for derivative in derivatives
            )
            leaves[:] = -learning_rate * gradient / (hessian + l2_penalty)
            logits += leaves[nodes - len(leaves)]
        return model

    def logits(self, rows: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of label 1."""
        rows, hashes = np.clip(rows, 0, NUM_BINS - 1).astype(np.uint8), np.zeros(
            len(rows), np.uint64
        )
        # Duplicate rows are common, so deduplicate by hash before traversing the trees.
        for values in filter(np.any, rows.T):
            hashes *= GOLDEN_RATIO_64
            hashes += values
        _, unique_indices, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        batches = np.split(
            unique_indices,
            range(PREDICT_BATCH_ROWS, len(unique_indices), PREDICT_BATCH_ROWS),
        )
        return np.concatenate([self._walk(rows[batch]) for batch in batches])[inverse]

    def _walk(self, rows: np.ndarray) -> np.ndarray:
        (trees, width), thresholds = self.leaves.shape, self.cuts.astype(np.uint8)
        tree_starts = width * np.arange(trees)
        row_starts = rows.shape[1] * np.arange(len(rows))[:, None]
        values = rows.ravel()
        nodes = np.ones((len(rows), trees), np.intp)
        for _ in range(width.bit_length() - 1):
            flat_indices = nodes + tree_starts
            nodes += nodes
            nodes += values.take(
                self.features.take(flat_indices) + row_starts
            ) > thresholds.take(flat_indices)
        return self.leaves.take(nodes + (tree_starts - width)).sum(axis=1)


def _bin_features(rows: np.ndarray) -> np.ndarray:
    return np.clip(rows, 0, NUM_BINS - 1).astype(np.intp)


def _find_best_splits(
    rows: np.ndarray,
    nodes: np.ndarray,
    width: int,
    derivatives: tuple[np.ndarray, np.ndarray],
    l2_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and threshold with the highest gain for each node in a level."""
    n_features = rows.shape[1]
    bin_indices = (
        (nodes[:, None] * n_features + np.arange(n_features)) * NUM_BINS + rows
    ).ravel()
    histograms = (
        np.bincount(
            bin_indices,
            np.repeat(derivative, n_features),
            width * n_features * NUM_BINS,
        )
        for derivative in derivatives
    )
    gradient, hessian = (
        histogram.reshape(width, n_features, NUM_BINS).cumsum(axis=2)
        for histogram in histograms
    )
    right_gain = (gradient[..., -1:] - gradient) ** 2 / (
        hessian[..., -1:] - hessian + l2_penalty
    )
    return np.divmod(
        (gradient**2 / (hessian + l2_penalty) + right_gain)
        .reshape(width, -1)
        .argmax(axis=1),
        NUM_BINS,
    )
