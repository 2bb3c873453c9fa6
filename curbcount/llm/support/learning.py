"""Shared utilities for the small NumPy models."""

from collections.abc import Sequence

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the logistic function elementwise."""
    result = np.negative(values)
    with np.errstate(over="ignore"):
        np.exp(result, out=result)
    result += 1
    return np.reciprocal(result, out=result)


class Adam:
    """Gradient descent with an adaptive learning rate per weight (Kingma and Ba, 2015)."""

    def __init__(self, weights: Sequence[np.ndarray]) -> None:
        self._weights = weights
        self._means = [np.zeros_like(param) for param in weights]
        self._squares = [np.zeros_like(param) for param in weights]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Perform one optimization step, updating the weights in place."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        param_states = zip(self._weights, self._means, self._squares, gradients)
        for weights, first_moment, second_moment, gradient in param_states:
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
