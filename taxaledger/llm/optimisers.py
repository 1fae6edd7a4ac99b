"""Adam and L-BFGS optimisers for model training."""

from collections import deque
from collections.abc import Callable

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates weights in place."""

    def __init__(self, weights: np.ndarray) -> None:
        self._weights, self._steps = weights, 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one gradient update to the weights."""
        self._steps += 1
        # The 1e-20 terms stop moments decaying into slow subnormal floats when gradients are zero.
        self._mean += 0.1 * (gradient + 1e-20 - self._mean)
        self._square += 0.01 * (gradient * gradient + 1e-20 - self._square)
        step_size = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        self._weights -= step_size * self._mean / (np.sqrt(self._square) + 1e-6)


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iterations: int = 100,
) -> np.ndarray:
    """Minimise a smooth convex function with L-BFGS. `objective` returns (value, gradient)."""
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(max_iterations):
        step = -_apply_inverse_hessian(history, gradient)
        new_value, new_gradient = objective(x + step)
        while (
            new_value > value + 1e-4 * (gradient @ step) and np.abs(step).max() > 1e-12
        ):
            step /= 2
            new_value, new_gradient = objective(x + step)
        if value - new_value <= 1e-7 * abs(value):
            break
        history.append((step, new_gradient - gradient))
        x = x + step
        value = new_value
        gradient = new_gradient
    return x


def _apply_inverse_hessian(history: deque, gradient: np.ndarray) -> np.ndarray:
    """Multiply `gradient` by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    result, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ result / (step @ grad_delta))
        result -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        result *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_delta @ result / (step @ grad_delta)) * step
    return result
