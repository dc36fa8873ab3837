"""Fit a small number of parameters to statistics already aggregated by Spark."""

from collections.abc import Callable

import numpy as np

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(-log_odds, 0))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x0: np.ndarray
) -> np.ndarray:
    """Find the minimizer of a strictly convex ``objective`` with BFGS. It must return its value and gradient."""
    x, identity = x0, np.eye(len(x0))
    value, gradient = objective(x)
    inverse_hessian = identity
    for _ in range(_MAX_ITERATIONS):
        step = -inverse_hessian @ gradient
        while (expected_decrease := -gradient @ step) > _TOLERANCE:
            next_value, next_gradient = objective(x + step)
            if next_value <= value - 1e-4 * expected_decrease:
                break
            step /= 4
        else:
            return x
        gradient_delta = next_gradient - gradient
        projection = identity - np.outer(step, gradient_delta) / (step @ gradient_delta)
        inverse_hessian = projection @ inverse_hessian @ projection.T + np.outer(
            step, step
        ) / (step @ gradient_delta)
        x = x + step
        value = next_value
        gradient = next_gradient
    return x
