"""An R-tree over the count vectors of sets (Zhang, Li, Wang, Zhang, Xing and Yuan, 2017).

Each set is represented by a point whose coordinates are its token counts per bucket. For two sets, the sum of the
element-wise minima is an upper bound on the intersection size, and the sum of the maxima is a lower bound on the union
size. The corners of a bounding box give the same two bounds for every point inside it.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

from cohortvalue.llm.kernels.arrays import sizes_to_offsets
from cohortvalue.llm.kernels.shingles import group_counts

FANOUT = 8

# About one bucket per token gives a nearly exact overlap bound. For larger sets, bucket IDs are capped at this width.
MAX_GROUP_BITS = 11


class CountTree:
    """A packed R-tree of sets, each a non-empty sorted array of hashes."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self.sets = sets
        self.sizes = np.array([len(tokens) for tokens in sets])
        self.bits = min(int(self.sizes.max()).bit_length(), MAX_GROUP_BITS)
        points = np.stack([self._point(tokens) for tokens in sets])
        self.order = _packing_order(points, np.arange(len(sets)))
        lower = upper = points[self.order]
        self.levels = [(lower, upper)]
        while len(lower) > FANOUT:
            child_offsets = np.arange(0, len(lower), FANOUT)
            lower = np.minimum.reduceat(lower, child_offsets)
            upper = np.maximum.reduceat(upper, child_offsets)
            self.levels.append((lower, upper))

    def candidates(self, tokens: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return the indices of sets whose Jaccard upper bound against ``tokens`` is at least ``threshold``."""
        point = self._point(tokens)
        nodes = np.zeros(1, np.intp)
        for lower, upper in reversed(self.levels):
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(lower)]
            max_intersection = np.minimum(upper[nodes], point).sum(axis=1)
            min_union = np.maximum(lower[nodes], point).sum(axis=1)
            nodes = nodes[_meets_threshold(max_intersection, min_union, threshold)]
        return self.order[nodes]

    def verify(
        self, tokens: np.ndarray, indices: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and exact Jaccard similarities of candidates that match ``tokens`` at ``threshold``."""
        if not len(indices):
            return indices, np.zeros(0)
        candidate_tokens = np.concatenate([self.sets[idx] for idx in indices])
        is_shared = (
            tokens.take(np.searchsorted(tokens, candidate_tokens), mode="clip")
            == candidate_tokens
        )
        intersection_sizes = np.add.reduceat(
            is_shared, sizes_to_offsets(self.sizes[indices])[:-1], dtype=np.int64
        )
        union_sizes = len(tokens) + self.sizes[indices] - intersection_sizes
        is_similar = _meets_threshold(intersection_sizes, union_sizes, threshold)
        return indices[is_similar], (intersection_sizes / union_sizes)[is_similar]

    def _point(self, tokens: np.ndarray) -> np.ndarray:
        return group_counts(tokens, self.bits).astype(np.int32)


def _meets_threshold(
    intersection_sizes: np.ndarray, union_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return (
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )


def _packing_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points for bulk loading by recursively splitting the highest-variance axis at subtree boundaries."""
    if len(indices) <= FANOUT:
        return indices
    subset = points[indices]
    indices = indices[np.argsort(subset[:, subset.var(axis=0).argmax()], kind="stable")]
    split_idx = 1 << (len(indices) - 1).bit_length() - 1
    return np.concatenate(
        [
            _packing_order(points, indices[:split_idx]),
            _packing_order(points, indices[split_idx:]),
        ]
    )
