"""A generalised additive model with pairwise interactions (GA2M), fitted by cyclic boosting.

This follows Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise
Interactions" (2013). Features are discretised into bins. Each term is a lookup table over the bins
of one or two features, and a sample's log-odds is the intercept plus its entry in each table.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters: fit `cycles` trees of `depth` per term, for up to `pairs` interactions."""

    cycles: int = 100
    learning_rate: float = 0.05
    depth: int = 2
    bins: int = 64
    pairs: int = 6
    pair_bins: int = 16
    ridge: float = 1.0


@dataclass(frozen=True)
class Term:
    """A log-odds lookup `table` with one axis per feature, binned at `edges`."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, samples: np.ndarray, features: tuple[int, ...], n_bins: int) -> Term:
        edges = tuple(
            _compute_bin_edges(samples[:, feature], n_bins) for feature in features
        )
        return cls(features, edges, np.zeros([len(cuts) + 1 for cuts in edges]))

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's flat index into the lookup table."""
        bins = [
            np.searchsorted(cuts, samples[:, f])
            for f, cuts in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)

    def histogram(self, cells: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.bincount(cells, weights, self.table.size).reshape(self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probability(self, samples: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(samples)]
        return _sigmoid(log_odds)


def fit_additive_model(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    Labels must be in [0, 1]. With no training samples, the model always predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    if not len(samples):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(samples), intercept)
    features = range(samples.shape[1])
    main_effects = [
        Term.blank(samples, (feature,), config.bins) for feature in features
    ]
    _boost(main_effects, samples, labels, log_odds, config)

    derivatives = _residuals_and_hessians(labels, log_odds)
    candidates = [
        Term.blank(samples, pair, config.pair_bins)
        for pair in combinations(features, 2)
    ]
    candidates.sort(
        key=lambda term: -_interaction_gain(term, samples, derivatives, config.ridge)
    )
    interactions = candidates[: config.pairs]
    _boost(interactions, samples, labels, log_odds, config)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _residuals_and_hessians(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the residual (negative gradient) and Hessian of each sample's log loss."""
    probs = _sigmoid(log_odds)
    return labels - probs, probs * (1 - probs)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges midway between adjacent values, at the quantiles and in the widest gaps.

    Quantiles alone would put the edge of an outlier cluster in the same bin as typical samples.
    """
    distinct, counts = np.unique(values, return_counts=True)
    quantiles = np.searchsorted(
        np.cumsum(counts), np.arange(1, n_bins) * len(values) / n_bins
    )
    widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: n_bins // 8]
    lower_idx = np.union1d(quantiles[quantiles < len(distinct) - 1], widest_gaps)
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _boost(
    terms: list[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    config: BoostingConfig,
) -> None:
    """Fit a shallow tree per term in each cycle, updating its table and `log_odds` in place."""
    term_cells = [(term, term.cells(samples)) for term in terms]
    for _ in range(config.cycles):
        for term, cells in term_cells:
            residual, hessian = (
                term.histogram(cells, d)
                for d in _residuals_and_hessians(labels, log_odds)
            )
            step = config.learning_rate * _fit_tree(
                residual, hessian, config.depth, config.ridge
            )
            term.table[...] += step
            log_odds += step.ravel()[cells]


def _fit_tree(
    residual: np.ndarray, hessian: np.ndarray, depth: int, ridge: float
) -> np.ndarray:
    """Fit a greedy tree to a 1D or 2D histogram and return the Newton step for each cell."""
    total_residual = residual.sum()
    total_hessian = hessian.sum()
    best_score = total_residual**2 / (total_hessian + ridge)
    best_split = None
    for axis in range(residual.ndim if depth else 0):
        other_axes = tuple(other for other in range(residual.ndim) if other != axis)
        left_residual, left_hessian = (
            np.cumsum(hist.sum(axis=other_axes))[:-1] for hist in (residual, hessian)
        )
        scores = left_residual**2 / (left_hessian + ridge)
        scores += (total_residual - left_residual) ** 2 / (
            total_hessian - left_hessian + ridge
        )
        if scores.max(initial=0) > best_score:
            best_score = scores.max()
            best_split = (axis, scores.argmax() + 1)
    if best_split is None:
        return np.full(residual.shape, total_residual / (total_hessian + ridge))
    axis, split_idx = best_split
    children = zip(
        np.split(residual, [split_idx], axis), np.split(hessian, [split_idx], axis)
    )
    return np.concatenate(
        [_fit_tree(*child, depth - 1, ridge) for child in children], axis
    )


def _interaction_gain(
    term: Term, samples: np.ndarray, derivatives: tuple, ridge: float
) -> float:
    """Score a feature pair by how much of the residual its best four-quadrant split explains."""

    def sum_quadrants(weights: np.ndarray) -> np.ndarray:
        top_left = term.histogram(cells, weights).cumsum(axis=0).cumsum(axis=1)
        top = top_left[:, -1:]
        left = top_left[-1:]
        total = top_left[-1, -1]
        return np.stack(
            [top_left, top - top_left, left - top_left, total - top - left + top_left]
        )

    cells = term.cells(samples)
    residual, hessian = map(sum_quadrants, derivatives)
    return float((residual**2 / (hessian + ridge)).sum(axis=0).max())
