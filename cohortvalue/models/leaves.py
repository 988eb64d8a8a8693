"""Executor-side batch scoring: find each row's leaf in every tree and sum the leaf values."""

from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortvalue.models.histograms import iter_feature_columns


class FlatTree(NamedTuple):
    """A tree's nodes and leaf values in preorder. Each node is a (feature, threshold) pair, or None for a leaf.

    Forest leaves hold class probabilities; boosted leaves hold one margin update. Leaf indices must fit in one byte.
    """

    nodes: Sequence[tuple[int, float] | None]
    values: np.ndarray


def predict_stage_probabilities(
    vectors: pa.StructArray, stages: Sequence[Sequence[FlatTree]]
) -> pa.ListArray:
    """Score unwrapped MLlib vectors, returning one probability per class for a forest, or one per boosted stage."""
    columns = list(iter_feature_columns(vectors, finite_only=False))
    n_rows = len(vectors)
    probabilities = []

    @cache
    def goes_left(feature: int, threshold: float) -> np.ndarray:
        (row_indices, values), mask = columns[feature], np.full(n_rows, threshold >= 0)
        mask[row_indices] = values <= threshold
        return -mask.view(np.uint8)

    for trees in stages:
        total = np.zeros((n_rows, *trees[0].values.shape[1:]))
        for tree in trees:
            total += tree.values.take(_find_leaf_indices(tree, goes_left), axis=0)
        probabilities.append(
            1 / (1 + np.exp(-2 * total))
            if total.ndim == 1
            else total / sum(total.T)[:, None]
        )
    matrix = np.column_stack(probabilities)
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _find_leaf_indices(
    tree: FlatTree, goes_left: Callable[[int, float], np.ndarray]
) -> np.ndarray:
    """Return each row's leaf index. Working bottom-up, each node selects a child's result with a 0xFF or 0x00 mask."""
    stack = []
    leaf_indices = reversed(np.arange(len(tree.values)).astype(np.uint8))
    for node in reversed(tree.nodes):
        if node is None:
            stack.append(next(leaf_indices))
        else:
            left, right = stack.pop(), stack.pop()
            stack.append(right ^ ((left ^ right) & goes_left(*node)))
    return stack.pop()
