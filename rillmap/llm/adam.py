"""Flat weight vectors for small neural networks, and the Adam optimizer (Kingma and Ba, 2015) that updates them."""

import math
from collections.abc import Mapping
from types import SimpleNamespace

import numpy as np

Shapes = Mapping[str, tuple[int, ...]]


def zero_weights(shapes: Shapes) -> np.ndarray:
    """Allocate a zero-initialized flat weight vector for all layers."""
    return np.zeros(sum(map(math.prod, shapes.values())), np.float32)


def get_layer_views(weights: np.ndarray, shapes: Shapes) -> SimpleNamespace:
    """Return a named view into the flat weight vector for each layer."""
    parts = np.split(
        weights, np.cumsum([math.prod(shape) for shape in shapes.values()])[:-1]
    )
    return SimpleNamespace(
        **{
            name: part.reshape(shape)
            for (name, shape), part in zip(shapes.items(), parts)
        }
    )


class Adam:
    """Adam optimizer that updates a weight vector in place."""

    def __init__(
        self, weights: np.ndarray, beta1: float = 0.9, beta2: float = 0.99
    ) -> None:
        self._weights = weights
        self._momentum = beta1
        self._smoothing = beta2
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._steps = 0

    def step(self, gradient: np.ndarray, rate: float) -> None:
        """Perform one optimization step, given the loss gradient and the learning rate."""
        self._steps += 1
        self._mean += (1 - self._momentum) * (gradient - self._mean)
        self._square += (1 - self._smoothing) * (gradient**2 - self._square)
        bias_corrected_rate = (
            rate
            * math.sqrt(1 - self._smoothing**self._steps)
            / (1 - self._momentum**self._steps)
        )
        self._weights -= (
            bias_corrected_rate * self._mean / (np.sqrt(self._square) + 1e-7)
        )
