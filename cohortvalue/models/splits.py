"""Compute candidate split thresholds and select each node's best split from the ``histograms`` totals."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Gain differences below this tolerance are treated as rounding error.
GAIN_TOLERANCE = 1e-13

_ROWS, _COLUMNS = 1, 2


def thresholds(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return midpoints between distinct values: all if the values fit in ``n_bins``, else those for quantile bins."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= n_bins:
        return midpoints
    edges = []
    for midpoint, middle_rank in zip(
        midpoints.tolist(), (counts.cumsum() - counts / 2)[1:].tolist()
    ):
        if middle_rank > (len(edges) + 1) * len(values) / n_bins:
            edges.append(midpoint)
    return np.array(edges)


def with_siblings(
    counted: np.ndarray, parents: np.ndarray, sides: np.ndarray
) -> np.ndarray:
    """Return totals for all children by subtracting the ``counted`` children, given by ``sides``, from ``parents``."""
    left = np.where(sides[:, None] == 0, counted, parents - counted)
    return np.stack([left, parents - left], axis=2).reshape(
        len(parents), 2 * len(sides), -1
    )


class SplitRule(NamedTuple):
    """Samples ``n_tried`` features per node and minimizes weighted Gini impurity, or variance without class weights."""

    n_thresholds: Sequence[int]
    n_tried: int
    min_leaf_rows: int
    class_weights: np.ndarray | None
    seed: int

    @property
    def n_measures(self) -> int:
        """The number of totals per node and candidate split: one count per class, or a count and a sum."""
        return 2 if self.class_weights is None else len(self.class_weights)

    def row_seed(self, tree_index: int) -> tuple[int, ...]:
        """Return the seed for sampling a tree's rows."""
        return self.seed, _ROWS, tree_index

    def tried(self, tree_index: int, levels: Sequence[np.ndarray]) -> np.ndarray:
        """Return a mask of the splits to evaluate per node below ``levels``. Nodes below a leaf cannot split."""
        rng = np.random.default_rng([self.seed, _COLUMNS, tree_index, len(levels)])
        feature_mask = (
            rng.random((2 ** len(levels), len(self.n_thresholds))).argsort()
            < self.n_tried
        )
        if levels:
            feature_mask[(levels[-1] == sum(self.n_thresholds)).repeat(2)] = False
        return np.column_stack(
            [
                feature_mask.repeat(self.n_thresholds, axis=1),
                np.ones(len(feature_mask), bool),
            ]
        )

    def choose(
        self, candidate_mask: np.ndarray, totals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's best split in ``candidate_mask``, its gain, and the totals of its children."""
        left = np.zeros((len(totals), *candidate_mask.shape))
        left[:, candidate_mask] = totals
        right = left[..., -1:] - left
        (n_left, weight, left_purity), (n_right, _, right_purity) = map(
            self._describe, (left, right)
        )
        gains = _safe_divide(
            left_purity + right_purity - left_purity[:, -1:], weight[:, -1:]
        )
        gains[
            (np.minimum(n_left, n_right) < self.min_leaf_rows)
            | (gains <= GAIN_TOLERANCE)
        ] = -1
        gains[:, -1] = 0
        nodes = np.arange(len(gains))
        best = (gains >= gains.max(axis=1, keepdims=True) - GAIN_TOLERANCE).argmax(
            axis=1
        )
        child_totals = np.stack(
            [left[:, nodes, best].T, right[:, nodes, best].T], axis=1
        )
        return best, gains[nodes, best], child_totals.reshape(-1, len(totals))

    def smaller_sides(self, child_totals: np.ndarray) -> np.ndarray:
        """Return which child of each node has fewer rows: 0 for left (including ties), 1 for right."""
        n_rows, _, _ = self._describe(child_totals.T.reshape(self.n_measures, -1, 2))
        return n_rows.argmin(axis=1)

    def _describe(
        self, totals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row count, total weight, and the purity term that is subtracted in the weighted impurity."""
        if self.class_weights is None:
            return totals[0], totals[0], _safe_divide(totals[1] ** 2, totals[0])
        weighted = totals * self.class_weights[:, None, None]
        weight = weighted.sum(axis=0)
        return (
            totals.sum(axis=0),
            weight,
            _safe_divide((weighted**2).sum(axis=0), weight),
        )


def _safe_divide(numerator: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return numerator / np.where(weight > 0, weight, 1)
