"""The Adam optimizer (Kingma and Ba, 2015) for a flat parameter vector."""

from __future__ import annotations

import numpy as np

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_EPSILON = 1e-6


class Adam:
    def __init__(self, parameters: np.ndarray) -> None:
        self._parameters, self._steps = parameters, 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one Adam update to the parameters in place."""
        self._steps += 1
        # A small offset keeps the moment estimates of unused parameters from decaying into slow subnormal floats.
        gradient = gradient + 1e-15
        self._mean += (1 - _MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - _SQUARE_DECAY) * (gradient * gradient - self._square)
        step_size = (
            learning_rate
            * (1 - _SQUARE_DECAY**self._steps) ** 0.5
            / (1 - _MEAN_DECAY**self._steps)
        )
        self._parameters -= step_size * self._mean / (np.sqrt(self._square) + _EPSILON)
