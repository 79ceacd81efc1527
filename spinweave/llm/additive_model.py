"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum over lookup tables: one per feature and one per selected feature pair. The
tables are learned by cyclic boosting of shallow trees, each restricted to a single term.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters.

    Each cycle adds one tree to every term. `ridge` is an L2 penalty that shrinks leaves with
    little support.
    """

    n_bins: int = 64
    n_cycles: int = 60
    n_pairs: int = 8
    n_pair_bins: int = 16
    n_pair_cycles: int = 40
    learning_rate: float = 0.05
    ridge: float = 1.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds, with one axis per feature and one cell per bin."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def flat(cls, features: tuple[int, ...], edges: Sequence[np.ndarray]) -> Term:
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features,
            term_edges,
            np.zeros([len(axis_edges) + 1 for axis_edges in term_edges]),
        )

    def cells(self, samples: np.ndarray) -> np.ndarray:
        bins = [
            edges.searchsorted(samples[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        settings: BoostingSettings = BoostingSettings(),
    ) -> AdditiveModel:
        """Fit on finite features and 0/1 labels. With no samples, the model always predicts 0.5.

        Feature pairs are ranked by the gain of their best tree on the main-effect residuals.
        """
        intercept = float(
            np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        )
        if not len(labels):
            return cls(intercept, ())
        features = range(samples.shape[1])
        booster = _Booster(samples, labels, intercept, settings)

        fine_edges = [
            _bin_edges(samples[:, feature], settings.n_bins) for feature in features
        ]
        main_effects = [Term.flat((feature,), fine_edges) for feature in features]
        booster.boost(main_effects, settings.n_cycles, n_levels=2)

        coarse_edges = [
            _bin_edges(samples[:, feature], settings.n_pair_bins)
            for feature in features
        ]
        candidates = [
            Term.flat(pair, coarse_edges) for pair in combinations(features, 2)
        ]
        interactions = sorted(candidates, key=booster.gain, reverse=True)[
            : settings.n_pairs
        ]
        booster.boost(interactions, settings.n_pair_cycles, n_levels=1)
        return cls(intercept, (*main_effects, *interactions))

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        contributions = (term.table.take(term.cells(samples)) for term in self.terms)
        return _logistic(sum(contributions, np.full(len(samples), self.intercept)))


class _Booster:
    """Fits terms by taking Newton steps on the logistic loss."""

    def __init__(
        self,
        samples: np.ndarray,
        labels: np.ndarray,
        intercept: float,
        settings: BoostingSettings,
    ) -> None:
        self.rows = np.asfortranarray(samples)
        self.labels = labels
        self.settings = settings
        self.log_odds = np.zeros(len(labels))
        self._shift(intercept)

    def boost(self, terms: Sequence[Term], n_cycles: int, n_levels: int) -> None:
        term_cells = [term.cells(self.rows) for term in terms]
        for _, (term, cells) in product(range(n_cycles), zip(terms, term_cells)):
            step = self.settings.learning_rate * self._tree(
                self._histogram(term, cells), n_levels
            )
            term.table[...] += step
            self._shift(step.take(cells))

    def gain(self, term: Term) -> float:
        return self._cut_scores(self._histogram(term, term.cells(self.rows))).max()

    def _shift(self, delta: np.ndarray | float) -> None:
        self.log_odds += delta
        predicted = _logistic(self.log_odds)
        self.derivatives = self.labels - predicted, predicted * (1 - predicted)

    def _histogram(self, term: Term, cells: np.ndarray) -> np.ndarray:
        """Sum the residuals and Hessians in each of the term's cells."""
        sums = [
            np.bincount(cells, weights, term.table.size) for weights in self.derivatives
        ]
        return np.reshape(sums, (2, *term.table.shape))

    def _cut_scores(self, histogram: np.ndarray) -> np.ndarray:
        """Return the gain from splitting all axes after each cell. The last cell means no split."""
        regions = [histogram]
        for axis in range(1, histogram.ndim):
            left_sums = [region.cumsum(axis) for region in regions]
            regions = left_sums + [
                region.take([-1], axis) - region for region in left_sums
            ]
        return sum(
            residual**2 / (hessian + self.settings.ridge)
            for residual, hessian in regions
        )

    def _tree(self, histogram: np.ndarray, n_levels: int) -> np.ndarray:
        """Fit a tree that splits all axes once per level, and return each cell's leaf value."""
        residual, hessian = (cells.sum() for cells in histogram)
        values = np.full(
            histogram.shape[1:], residual / (hessian + self.settings.ridge)
        )
        if n_levels and values.size > 1:
            best_split = np.unravel_index(
                self._cut_scores(histogram).argmax(), values.shape
            )
            for region in product(
                *((slice(i + 1), slice(i + 1, None)) for i in best_split)
            ):
                values[region] = self._tree(histogram[:, *region], n_levels - 1)
        return values


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges at the midpoint between each quantile and the next distinct value."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower")
    lower_indices = np.unique(
        distinct.searchsorted(quantiles).clip(max=len(distinct) - 2)
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds.clip(-500, 500)))
