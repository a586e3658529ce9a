"""Probability calibration of raw model scores using held-out examples."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss on held-out logits, or 1 if there are no examples.

    Labels are smoothed as in Platt scaling, so perfectly classified examples do not drive it to 0.
    """
    if not len(labels):
        return 1.0
    positives = labels.sum()
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    # The loss is convex in the inverse temperature, so bisect on the sign of its gradient.
    low, high = 0.01, 100.0
    for _ in range(50):
        inv_temperature = (low * high) ** 0.5
        is_overconfident = (sigmoid(logits * inv_temperature) - targets) @ logits > 0
        low, high = (
            (low, inv_temperature) if is_overconfident else (inv_temperature, high)
        )
    return 1 / low


def find_precision_threshold(
    scores: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 above which held-out examples reach `min_precision`."""
    order = np.argsort(-scores, kind="stable")
    scores = scores[order]
    precision_at_k = np.cumsum(labels[order]) / np.arange(1, len(order) + 1)
    thresholds = np.maximum(np.append(scores[1:], 0), 0.5)[: len(scores)]
    candidates = np.flatnonzero(
        (precision_at_k >= min_precision) & (scores > thresholds)
    )
    return (
        float(thresholds[candidates[-1]])
        if len(candidates)
        else float(scores.max(initial=0.5))
    )
