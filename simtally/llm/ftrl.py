"""FTRL-proximal logistic regression on binary features.

From McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Each feature has two
accumulators: ``z`` sums its gradients, adjusted for learning rate changes, and ``n`` sums its squared
gradients. The weight is derived from both and is exactly zero while ``z`` is within the L1 penalty.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


def sigmoid(margin: np.ndarray | float) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal optimizer with a per-coordinate learning rate of ``alpha / (beta + sqrt(n))``.

    The L1 penalty is ``l1 + l1_noise * sqrt(n)``. The gradients of an uninformative feature sum to
    about ``sqrt(n)``, so a fixed penalty alone would give every frequent word a nonzero weight.
    """

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 3.0
    l1_noise: float = 2.5
    l2: float = 0.0

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        sqrt_n = np.sqrt(n)
        thresholded = np.maximum(np.abs(z) - self.l1 - self.l1_noise * sqrt_n, 0)
        return np.copysign(thresholded, -z) / (
            (self.beta + sqrt_n) / self.alpha + self.l2
        )

    def learn(
        self,
        z: np.ndarray,
        n: np.ndarray,
        offset: float,
        examples: Iterable[tuple[np.ndarray, int]],
    ) -> None:
        """Update ``z`` and ``n`` in place from (unique feature indices, 0/1 label) examples."""
        for indices, label in examples:
            old_z, old_n = z[indices], n[indices]
            weights = self.weights(old_z, old_n)
            gradient = sigmoid(offset + weights.sum()) - label
            new_n = old_n + gradient**2
            sigma = (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha
            z[indices], n[indices] = old_z + gradient - sigma * weights, new_n
