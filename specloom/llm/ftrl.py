"""Multinomial logistic regression trained with FTRL (McMahan et al., 2013), and calibration by temperature scaling."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal with per-coordinate learning rates. ``l1`` and ``l2`` are the elastic net penalties."""

    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.005
    l2: float = 0.01
    epochs: int = 3

    def fit(
        self,
        examples: Iterable[tuple[np.ndarray, np.ndarray, int]],
        n_features: int,
        n_classes: int,
    ) -> np.ndarray:
        """Fit ``(n_features, n_classes)`` weights to examples of (unique feature indices, feature values, label)."""
        examples = list(examples)
        z, grad_sq_sum = np.zeros((2, n_features, n_classes), np.float32)
        for features, values, label in examples * self.epochs:
            old_z = z[features]
            old_sq_sum = grad_sq_sum[features]
            weights = self._weights(old_z, old_sq_sum)
            errors = softmax(values @ weights)
            errors[label] -= 1
            gradient = np.outer(values, errors)
            grad_sq_sum[features] = new_sq_sum = old_sq_sum + gradient**2
            z[features] = (
                old_z
                + gradient
                - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.alpha * weights
            )
        return self._weights(z, grad_sq_sum)

    def _weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Compute the weights in closed form. A weight is exactly zero wherever ``abs(z) <= l1``."""
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss on held-out logits, or 1 if there are none.

    Labels are smoothed with a pseudo-count of one, as in Platt scaling, so that a perfectly classified sample does not
    cause overconfidence. The loss is convex in the inverse temperature, so the optimum is found by bisection.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 1)
    target_logit = np.mean(
        (1 - smoothing) * logits[np.arange(len(labels)), labels]
        + smoothing * logits.mean(axis=1)
    )
    low, high = 0.01, 100.0
    for _ in range(40):
        middle = (low * high) ** 0.5
        is_overconfident = (
            np.mean((softmax(logits / middle) * logits).sum(axis=1)) > target_logit
        )
        low, high = (middle, high) if is_overconfident else (low, middle)
    return low
