"""A two-layer neural network for binary classification, small enough to train on a single machine."""

from dataclasses import dataclass

import numpy as np

from shelfwright.llm.calibration import sigmoid

TRAINING_STEPS = 2000
BATCH_ROWS = 128
LEARNING_RATE = 0.005
WEIGHT_DECAY = 0.001


@dataclass(frozen=True)
class TwoLayerNetwork:
    """A binary classifier with standardized inputs, one hidden ReLU layer and one output logit."""

    center: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]

    @classmethod
    def fit(
        cls, inputs: np.ndarray, labels: np.ndarray, hidden: int, seed: int = 0
    ) -> "TwoLayerNetwork":
        """Train by minimizing log loss with Adam. With no training examples, every logit is 0."""
        rng = np.random.default_rng(seed)
        n_features = inputs.shape[1]
        weights = (
            rng.normal(0, n_features**-0.5, (n_features, hidden)),
            np.zeros(hidden),
            np.zeros(hidden),
            np.zeros(1),
        )
        if not len(labels):
            return cls(np.zeros(n_features), np.ones(n_features), weights)
        network = cls(
            inputs.mean(axis=0), np.maximum(inputs.std(axis=0), 1e-3), weights
        )
        moments = [np.zeros((2, *weight.shape)) for weight in weights]
        for step in range(1, TRAINING_STEPS + 1):
            batch = rng.integers(len(labels), size=BATCH_ROWS)
            lr = (
                LEARNING_RATE
                * (1 - step / TRAINING_STEPS)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            grads = network.gradients(inputs[batch], labels[batch])
            for weight, (first_moment, second_moment), grad in zip(
                weights, moments, grads
            ):
                grad = grad + WEIGHT_DECAY * weight
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.001 * (grad**2 - second_moment)
                weight -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
        return network

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of label 1."""
        return self._forward(inputs)[-1]

    def gradients(
        self, inputs: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the gradient of the mean log loss with respect to each array in `weights`."""
        standardized, activations, logits = self._forward(inputs)
        output_grads = (sigmoid(logits) - labels) / len(labels)
        hidden_grads = np.outer(output_grads, self.weights[2]) * (activations > 0)
        first_layer_grads = (standardized.T @ hidden_grads, hidden_grads.sum(axis=0))
        return (
            *first_layer_grads,
            output_grads @ activations,
            output_grads.sum(keepdims=True),
        )

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.weights
        standardized = (inputs - self.center) / self.scale
        activations = np.maximum(standardized @ hidden_weights + hidden_bias, 0)
        return standardized, activations, activations @ output_weights + output_bias
