"""A generalised additive model with pairwise interactions (Lou et al., 2012 and 2013).

A row's log odds are a sum of table lookups, with one table per feature and one per selected
feature pair. The tables are learned by cyclic gradient boosting of shallow trees, each restricted
to the features of a single table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

Term = tuple[int, ...]

RIDGE_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for feature binning, pairwise interactions and boosting."""

    bins: int = 64
    pairs: int = 8
    cycles: int = 100
    pair_cycles: int = 30
    learning_rate: float = 0.05


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model with bin ``edges`` per feature and a log-odds lookup table per term."""

    edges: Sequence[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig = BoostingConfig(),
    ) -> AdditiveModel:
        """Fit the model to 0/1 ``labels``. With no training rows, it always predicts 0.5."""
        edges = [_bin_edges(values, config.bins) for values in features.T]
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        booster = _Booster(edges, features, labels, intercept)
        non_constant = [
            index for index, feature_edges in enumerate(edges) if len(feature_edges)
        ]
        main_effects = [(index,) for index in non_constant]
        tables = booster.boost(main_effects, config.cycles, config.learning_rate)
        pairs = sorted(combinations(non_constant, 2), key=booster.gain, reverse=True)[
            : config.pairs
        ]
        tables |= booster.boost(pairs, config.pair_cycles, config.learning_rate)
        return cls(edges, intercept, tables)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = _bin_features(self.edges, features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[index] for index in term)]
        return _sigmoid(log_odds)


class _Booster:
    """Boosting state: the binned features, labels and current log odds of the training rows."""

    def __init__(
        self,
        edges: Sequence[np.ndarray],
        features: np.ndarray,
        labels: np.ndarray,
        start: float,
    ) -> None:
        self.sizes = [len(feature_edges) + 1 for feature_edges in edges]
        self.bins = _bin_features(edges, features)
        self.labels = labels
        self.log_odds = np.full(len(labels), start)

    def boost(
        self, terms: Sequence[Term], cycles: int, learning_rate: float
    ) -> dict[Term, np.ndarray]:
        tables = {term: np.zeros(self._shape(term)) for term in terms}
        cells = {term: self._cells(term) for term in terms}
        for term in list(terms) * cycles:
            fit_tree = _fit_interval_tree if len(term) == 1 else _fit_quadrant_tree
            step = learning_rate * fit_tree(*self._histograms(term, cells[term]))
            tables[term] += step
            self.log_odds += step.ravel()[cells[term]]
        return tables

    def gain(self, pair: Term) -> float:
        """Estimate the loss reduction from fitting one tree on a feature pair."""
        gradient, hessian = self._histograms(pair, self._cells(pair))
        return float((_fit_quadrant_tree(gradient, hessian) * gradient).sum())

    def _shape(self, term: Term) -> list[int]:
        return [self.sizes[index] for index in term]

    def _cells(self, term: Term) -> np.ndarray:
        return np.ravel_multi_index(
            [self.bins[index] for index in term], self._shape(term)
        )

    def _histograms(self, term: Term, cells: np.ndarray) -> list[np.ndarray]:
        shape = self._shape(term)
        probs = _sigmoid(self.log_odds)
        derivatives = self.labels - probs, probs * (1 - probs)
        return [
            np.bincount(cells, values, np.prod(shape)).reshape(shape)
            for values in derivatives
        ]


def _fit_interval_tree(
    gradient: np.ndarray, hessian: np.ndarray, depth: int = 2
) -> np.ndarray:
    """Fit a greedy tree on one feature and return the Newton step for each bin."""
    step = gradient.sum() / (hessian.sum() + RIDGE_PENALTY)
    if depth and len(gradient) > 1:
        gains = (
            _split_sums(gradient, 0) ** 2 / (_split_sums(hessian, 0) + RIDGE_PENALTY)
        ).sum(axis=0)
        if gains.max() > step * gradient.sum():
            best_split = [gains.argmax() + 1]
            children = zip(
                np.split(gradient, best_split), np.split(hessian, best_split)
            )
            return np.concatenate(
                [_fit_interval_tree(*child, depth - 1) for child in children]
            )
    return np.full(len(gradient), step)


def _fit_quadrant_tree(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Find the best pair of splits, one per feature, and return the Newton step for each cell."""
    grad_sums, hess_sums = (
        _split_sums(_split_sums(hist, -1), -2) for hist in (gradient, hessian)
    )
    steps = grad_sums / (hess_sums + RIDGE_PENALTY)
    gains = (steps * grad_sums).sum(axis=(0, 1))
    split_row, split_col = np.unravel_index(gains.argmax(), gains.shape)
    rows, cols = np.indices(gradient.shape)
    return steps[
        (rows > split_row).astype(int),
        (cols > split_col).astype(int),
        split_row,
        split_col,
    ]


def _split_sums(values: np.ndarray, axis: int) -> np.ndarray:
    """Return the left and right sums of every split along ``axis``, stacked on a new first axis."""
    left_sums, total = np.split(np.cumsum(values, axis), [-1], axis)
    return np.stack([left_sums, total - left_sums])


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute bin edges midway between adjacent values: half quantile-based, half equal-width."""
    distinct = np.unique(values)
    if len(distinct) < 2:
        return np.empty(0)
    fractions = np.linspace(0, 1, num_bins // 2, endpoint=False)
    candidates = np.append(
        np.quantile(values, fractions), distinct[0] + fractions * np.ptp(distinct)
    )
    upper_idx = np.unique(
        np.searchsorted(distinct, candidates, side="right").clip(1, len(distinct) - 1)
    )
    return (distinct[upper_idx - 1] + distinct[upper_idx]) / 2


def _bin_features(
    edges: Sequence[np.ndarray], features: np.ndarray
) -> list[np.ndarray]:
    return [
        np.searchsorted(feature_edges, values)
        for feature_edges, values in zip(edges, features.T)
    ]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
