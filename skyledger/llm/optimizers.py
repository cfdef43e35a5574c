"""Gradient descent utilities for the small neural networks in this package."""

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def scatter_add_rows(indexes: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Sum `rows` by index into a table with `n_rows` rows. This is the gradient of an embedding lookup."""
    width = rows.shape[1]
    table = np.zeros(n_rows * width, rows.dtype)
    np.add.at(
        table,
        np.add.outer(indexes.astype(np.intp) * width, np.arange(width)).ravel(),
        rows.ravel(),
    )
    return table.reshape(n_rows, width)


class Adam:
    """Adam (Kingma and Ba, 2015) with linear learning rate decay to zero over `steps`. Updates weights in place."""

    def __init__(self, weights: Weights, lr: float, steps: int):
        self._weights = weights
        self._rate = lr
        self._steps = steps
        self._taken = 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights) -> None:
        lr = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        lr *= (1 - 0.99**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            self._weights[name] -= (
                lr * self._means[name] / (np.sqrt(self._squares[name]) + 1e-8)
            )
