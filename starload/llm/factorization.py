"""A second-order factorization machine (Rendle, 2010) for sparse binary features.

    logit = bias + sum of w[i] x[i] + sum over pairs of <v[i], v[j]> x[i] x[j]

The pairwise term models feature interactions. It is computed in linear time as
0.5 * (|sum of v[i] x[i]|^2 - sum of |v[i] x[i]|^2).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from starload.llm.ragged import Ragged

_EXAMPLES_PER_STEP = 128
_INITIAL_SPREAD = 0.05


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model with a linear weight and a row of latent ``factors`` per binary feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: Ragged) -> np.ndarray:
        """Predict the probability of label 1 for each row of distinct feature indices."""
        adjusted_weights = self.weights - 0.5 * (self.factors**2).sum(axis=1)
        factor_sums = features.holding(self.factors[features.values]).sums(float)
        linear_terms = features.holding(adjusted_weights[features.values]).sums(float)
        return _sigmoid(self.bias + linear_terms + 0.5 * (factor_sums**2).sum(axis=1))


def fit_machine(
    features: Ragged,
    labels: np.ndarray,
    scales: np.ndarray,
    rank: int = 8,
    steps: int = 1000,
    learning_rate: float = 0.05,
    l1_penalty: float = 0.05,
    l2_penalty: float = 3e-3,
) -> FactorizationMachine:
    """Fit the model by minimizing log loss with Adam on class-balanced mini-batches.

    ``scales`` gives the expected magnitude of each feature's weight; features with larger scales
    learn faster and are regularized less. ``l1_penalty`` applies to the weights, relative to the
    total loss over all examples, and ``l2_penalty`` applies to the factors. ``rank=0`` gives a
    linear model. If either class has no examples, the model predicts the smoothed class prior.
    """
    rng = np.random.default_rng(0)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        log_odds = float(
            np.log((len(class_indices[1]) + 1) / (len(class_indices[0]) + 1))
        )
        return FactorizationMachine(log_odds, 0 * scales, np.zeros((len(scales), rank)))

    # Column 0 holds the weights and the remaining columns the factors; the last row holds the bias.
    scales = (np.append(scales, 1)[:, None] ** np.array([1] + [0.5] * rank)).astype(
        np.float32
    )
    params = rng.normal(0, _INITIAL_SPREAD, scales.shape).astype(np.float32)
    params[:, 0] = params[-1] = 0
    mean = np.zeros_like(params)
    variance = np.zeros_like(params)
    for step in range(1, steps + 1):
        rows = np.concatenate(
            [rng.choice(idx, _EXAMPLES_PER_STEP // 2) for idx in class_indices]
        )
        batch = features.take(rows)
        multi_hot = np.zeros((len(rows), len(scales)), np.float32)
        multi_hot[batch.rows, batch.values] = multi_hot[:, -1] = 1

        gradient = _gradient(multi_hot, labels[rows], params * scales) * scales
        gradient[:-1, 0] += l1_penalty / len(labels) * np.sign(params[:-1, 0])
        gradient[:, 1:] += l2_penalty * params[:, 1:]
        gradient[-1, 1:] = 0
        mean += 0.1 * (gradient - mean)
        variance += max(0.01, 1 / step) * (gradient**2 - variance)
        params -= (
            learning_rate * (1 - (step - 1) / steps) * mean / (np.sqrt(variance) + 1e-6)
        )

    scaled_params = (params * scales).astype(float)
    return FactorizationMachine(
        scaled_params[-1, 0], scaled_params[:-1, 0], scaled_params[:-1, 1:]
    )


def _gradient(
    multi_hot: np.ndarray, labels: np.ndarray, params: np.ndarray
) -> np.ndarray:
    """Compute the gradient of a batch's mean log loss with respect to the weights and factors."""
    factors = params[:, 1:]
    sums = multi_hot @ np.column_stack(
        (params[:, 0] - 0.5 * (factors**2).sum(axis=1), factors)
    )
    logits = sums[:, 0] + 0.5 * (sums[:, 1:] ** 2).sum(axis=1)
    errors = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
    sums[:, 0] = 1
    gradient = multi_hot.T @ (errors[:, None] * sums)
    gradient[:, 1:] -= gradient[:, :1] * factors
    return gradient


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -np.clip(logits, -36, 36)))
