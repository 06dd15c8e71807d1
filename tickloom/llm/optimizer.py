"""Gradient descent optimizer for the small models in this package."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

MEAN_MEMORY, SQUARE_MEMORY = 0.9, 0.99


class Adam:
    """Adam with decoupled weight decay (AdamW) and a learning rate that decays linearly to zero over ``steps``."""

    def __init__(
        self, weights: Mapping[str, np.ndarray], steps: int, rate: float, decay: float
    ):
        self.weights = weights
        self.steps = steps
        self.rate = rate
        self.decay = decay
        self.done = 0
        self.moments = {
            name: (np.zeros_like(param), np.zeros_like(param))
            for name, param in weights.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        """Perform one optimization step, updating the weights in place."""
        learning_rate = self.rate * (1 - self.done / self.steps)
        self.done += 1
        for name, gradient in gradients.items():
            param, (exp_avg, exp_avg_sq) = self.weights[name], self.moments[name]
            exp_avg += (1 - MEAN_MEMORY) * (gradient - exp_avg)
            exp_avg_sq += (1 - SQUARE_MEMORY) * (gradient**2 - exp_avg_sq)
            denom = np.sqrt(exp_avg_sq / (1 - SQUARE_MEMORY**self.done)) + 1e-6
            param -= learning_rate * (
                exp_avg / (1 - MEAN_MEMORY**self.done) / denom + self.decay * param
            )
