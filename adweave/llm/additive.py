"""A generalised additive model with pairwise interactions for binary classification (labels 0 and 1).

Based on Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models with pairwise interactions" (2013).
Features are binned. Shallow trees are boosted cyclically, one feature at a time, and summed into one
lookup table per feature. The pairs that best explain the residuals are fitted in the same way. A score
is the sum of table entries, and each table can be interpreted as the effect of its features.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from adweave.llm.training import prior_log_odds, sigmoid


@dataclass(frozen=True)
class BoostingConfig:
    """Binning, boosting cycle and shrinkage settings for main effects and pairwise interactions."""

    bins: int = 64
    cycles: int = 100
    pairs: int = 6
    pair_bins: int = 16
    pair_cycles: int = 30
    learning_rate: float = 0.05
    smoothing: float = 2.0


@dataclass(frozen=True)
class Term:
    """A log-odds lookup `table` with one axis per feature in `features` and upper bin boundaries in `edges`."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return the flat table index for each row of a feature matrix."""
        bin_indices = [
            np.searchsorted(edges, samples[:, feature])
            for feature, edges in zip(self.features, self.edges, strict=True)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A model that predicts log odds as a bias plus one entry from each term's lookup table."""

    bias: float
    terms: list[Term]

    def score(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of a feature matrix."""
        return sigmoid(
            sum(
                (term.table.flat[term.cells(samples)] for term in self.terms),
                np.full(len(samples), self.bias),
            )
        )


def fit_additive_model(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit a model to a feature matrix, independent of row order. Fall back to the prior if a class is missing."""
    bias = prior_log_odds(labels)
    if len(np.unique(labels)) < 2:
        return AdditiveModel(bias, [])
    order = np.lexsort([labels, *samples.T])
    samples, labels, log_odds = (
        samples[order],
        labels[order],
        np.full(len(labels), bias),
    )

    def init_terms(features_per_term: int, num_bins: int) -> list[Term]:
        edges = [_compute_bin_edges(values, num_bins) for values in samples.T]
        return [
            Term(
                features,
                tuple(edges[feature] for feature in features),
                np.zeros([len(edges[feature]) + 1 for feature in features]),
            )
            for features in combinations(range(len(edges)), features_per_term)
        ]

    def build_histogram(term: Term, cell_indices: np.ndarray) -> np.ndarray:
        """Sum the residuals and log-loss Hessians for each cell of a term."""
        probs = sigmoid(log_odds)
        histogram = [
            np.bincount(cell_indices, weights, term.table.size)
            for weights in (labels - probs, probs * (1 - probs))
        ]
        return np.reshape(histogram, (2, *term.table.shape))

    def boost(terms: list[Term], num_cycles: int) -> None:
        indexed_terms = [(term, term.cells(samples)) for term in terms]
        for term, cell_indices in indexed_terms * num_cycles:
            update = config.learning_rate * _fit_tree(
                build_histogram(term, cell_indices), config.smoothing
            )
            term.table[...] += update
            log_odds[...] += update.flat[cell_indices]

    main_effects = init_terms(1, config.bins)
    boost(main_effects, config.cycles)
    interactions = init_terms(2, config.pair_bins)
    interactions.sort(
        key=lambda term: -_find_best_pair_split(
            build_histogram(term, term.cells(samples)), config.smoothing
        )[0]
    )
    boost(interactions[: config.pairs], config.pair_cycles)
    return AdditiveModel(bias, main_effects + interactions[: config.pairs])


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute bin edges at midpoints of adjacent values, half by quantile and half evenly spaced over the range."""
    unique_values = np.unique(values)
    fractions = np.linspace(0, 1, num_bins // 2, endpoint=False)
    candidates = np.concatenate(
        [
            np.quantile(values, fractions),
            unique_values[0] + fractions * np.ptp(unique_values),
        ]
    )
    upper_indices = np.unique(np.searchsorted(unique_values, candidates, side="right"))
    upper_indices = upper_indices[upper_indices < len(unique_values)]
    return (unique_values[upper_indices - 1] + unique_values[upper_indices]) / 2


def _fit_tree(histogram: np.ndarray, smoothing: float, depth: int = 2) -> np.ndarray:
    """Fit a shallow tree to a residual histogram and return the Newton step of each cell's leaf.

    A single feature is split greedily. A pair is split on one feature, then each child on the other.
    These splits are chosen jointly, because the first split alone has no gain for a pure interaction.
    """
    if histogram.ndim == 3:
        _, axis, split_index = _find_best_pair_split(histogram, smoothing)
        subtrees = [
            _fit_tree(child.sum(axis), smoothing, depth=1)
            for child in np.split(histogram, [split_index], axis)
        ]
        return np.repeat(
            np.stack(subtrees, axis - 1),
            [split_index, histogram.shape[axis] - split_index],
            axis - 1,
        )
    split_index = int(_compute_split_gains(histogram, smoothing).argmax()) + 1
    if depth and split_index < histogram.shape[1]:
        return np.concatenate(
            [
                _fit_tree(child, smoothing, depth - 1)
                for child in np.split(histogram, [split_index], 1)
            ]
        )
    return np.full(
        histogram.shape[1], histogram[0].sum() / (histogram[1].sum() + smoothing)
    )


def _find_best_pair_split(
    histogram: np.ndarray, smoothing: float
) -> tuple[float, int, int]:
    """Return the gain of the best two-feature tree, and the axis and index of its root split."""
    candidates = []
    for axis in (1, 2):
        left_sums = np.moveaxis(histogram, axis, 1).cumsum(axis=1)
        gains = sum(
            _compute_split_gains(child, smoothing).max(axis=1)
            for child in (left_sums, left_sums[:, -1:] - left_sums)
        )
        candidates.append((float(gains.max()), axis, int(gains.argmax()) + 1))
    return max(candidates)


def _compute_split_gains(histogram: np.ndarray, smoothing: float) -> np.ndarray:
    """Compute the gain of splitting after each bin on the last axis. The final entry represents no split."""
    left_sums = histogram.cumsum(axis=-1)
    return sum(
        child[0] ** 2 / (child[1] + smoothing)
        for child in (left_sums, left_sums[..., -1:] - left_sums)
    )
