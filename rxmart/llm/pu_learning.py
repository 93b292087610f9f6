"""Train a classifier from positive and unlabelled (PU) examples only.

Unlabelled examples are a mixture in which a fraction `prior` is positive. Their loss as negatives,
minus `prior` times that of the labelled positives, therefore estimates the loss on true negatives.
A flexible model can push this estimate below zero by overfitting the labelled positives, so it is
clamped at zero, following Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk
Estimator" (2017).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """A sparse matrix in COO format: the `row`, `column` and `value` of each non-zero entry."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.shape[0])

    def transposed(self) -> SparseRows:
        return SparseRows(self.column, self.row, self.value, self.shape[::-1])


@dataclass(frozen=True)
class OptimizerConfig:
    """Adam settings. The L1 penalty is `sparsity` times the sampling noise of the positives."""

    steps: int = 300
    rate: float = 0.1
    sparsity: float = 0.01


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def pu_risk(
    margins: np.ndarray, is_labelled: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk under logistic loss, and the gradient for each margin.

    `is_labelled` marks the known positives. When the estimated negative-class risk is below zero,
    its negated gradient is returned instead, so that a descent step increases it.
    """
    pos_weights = prior * is_labelled / is_labelled.sum()
    neg_weights = ~is_labelled / (~is_labelled).sum() - pos_weights
    pos_risk = np.logaddexp(0, -margins) @ pos_weights
    neg_risk = np.logaddexp(0, margins) @ neg_weights
    if neg_risk < 0:
        return pos_risk, -neg_weights * sigmoid(margins)
    return pos_risk + neg_risk, neg_weights * sigmoid(margins) - pos_weights * sigmoid(
        -margins
    )


def fit_pu(
    features: SparseRows,
    is_labelled: np.ndarray,
    prior: float,
    config: OptimizerConfig = OptimizerConfig(),
) -> tuple[float, np.ndarray]:
    """Fit a linear model of the log-odds and return its bias and non-negative weights.

    If there are no positive or no unlabelled examples, the model always predicts the prior.
    """
    parameters = np.append(np.log(prior / (1 - prior)), np.zeros(features.shape[1]))
    if is_labelled.all() or not is_labelled.any():
        return parameters[0], parameters[1:]
    l1_penalty = config.sparsity * prior / np.sqrt(is_labelled.sum())
    features_t = features.transposed()
    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step in range(1, config.steps + 1):
        _, margin_grads = pu_risk(
            parameters[0] + features.times(parameters[1:]), is_labelled, prior
        )
        gradient = np.append(
            margin_grads.sum(), features_t.times(margin_grads) + l1_penalty
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-12
        parameters -= config.rate * first_moment / (1 - 0.9**step) / scale
        parameters[1:] = np.maximum(parameters[1:], 0)
    return parameters[0], parameters[1:]
