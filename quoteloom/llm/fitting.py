"""Shared utilities for fitting small linear models."""

from collections.abc import Callable

import numpy as np


def sigmoid(logits: np.ndarray | float) -> np.ndarray | float:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimize_adam(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    num_weights: int,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Fit zero-initialized weights with `steps` iterations of full-batch Adam and linear learning rate decay."""
    weights, first_moment, second_moment = np.zeros((3, num_weights))
    for step in range(1, steps + 1):
        grad = grad_fn(weights)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights -= rate * (1 - (step - 1) / steps) * direction
    return weights
