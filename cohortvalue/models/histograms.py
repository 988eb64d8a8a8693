"""Executor-side histogram aggregation for one tree level: compute the left-child totals of every candidate split.

Candidate splits are indexed feature by feature. The last candidate sends every row left and represents no split. A
level is an array with the split index of each of its nodes, and node ``n`` has the children ``2n`` and ``2n + 1``.

If ``sides`` is given, only one child of each node in the last level is aggregated: left for 0, right for 1.
"""

import math
import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate, pairwise
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_ROWS = 2**17
MAX_BUNDLE_CODES = 256
MAX_CACHED_MASKS = 256

# The probability of a bootstrap count above ``MAX_BOOTSTRAP_COUNT`` is less than 1 / ``RANDOM_UPPER_BOUND``.
RANDOM_UPPER_BOUND = 2**32
MAX_BOOTSTRAP_COUNT = 12

# Residuals are rounded to multiples of this so that sums are exact and trees do not depend on task completion order.
RESIDUAL_UNIT = 2.0**-22

# A block of binned rows. Executors cache blocks with plain pickle, which cannot resolve this package's classes there.
Block = SimpleNamespace


class _BinnedBatch(NamedTuple):
    """A batch's labels and, for each feature that has thresholds, the row indices and bins of its stored values."""

    labels: np.ndarray
    features: Sequence[tuple[np.ndarray, np.ndarray]]


def iter_feature_columns(
    vectors: pa.StructArray,
    finite_only: bool = True,
    wanted: Iterable[int] | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and stored values of each feature in unwrapped MLlib vectors. Omitted entries are 0.

    ``wanted`` selects the feature indices to yield and defaults to all features.
    """
    value_lists = vectors.field("values")
    is_sparse = vectors.field("type").to_numpy() == 0
    rows = value_lists.value_parent_indices().to_numpy()
    values = value_lists.flatten().to_numpy()
    if finite_only and not np.isfinite(values).all():
        raise ValueError("Feature values must be neither NaN nor infinite.")
    size = vectors.field("size")[0].as_py() if is_sparse[0] else len(value_lists[0])
    features = (np.arange(len(rows)) - value_lists.offsets.to_numpy()[rows]).astype(
        np.min_scalar_type(size)
    )
    features[is_sparse[rows]] = vectors.field("indices").flatten().to_numpy()
    order = np.argsort(features, kind="stable")
    offsets = np.append(0, np.bincount(features, minlength=size).cumsum())
    for feature in range(size) if wanted is None else wanted:
        indices = order[offsets[feature] : offsets[feature + 1]]
        yield rows[indices], values[indices]


def pack(
    batches: Iterable[pa.RecordBatch], thresholds: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Convert batches of ``vector`` and ``label`` into pickled blocks of about ``BLOCK_ROWS`` rows.

    Each batch is binned as it arrives, so a task never holds or sorts the vectors of a whole block.
    """
    split_thresholds = {
        feature: edges for feature, edges in enumerate(thresholds) if len(edges)
    }
    binned = (_bin_batch(batch, split_thresholds) for batch in batches if len(batch))
    for first_batch in binned:
        buffered = [first_batch]
        n_rows = len(first_batch.labels)
        while n_rows < BLOCK_ROWS and (batch := next(binned, None)) is not None:
            buffered.append(batch)
            n_rows += len(batch.labels)
        yield pa.record_batch(
            {"block": [pickle.dumps(_build_block(buffered, split_thresholds.values()))]}
        )


def unpack(partition: int, rows: Iterable[tuple[bytes]]) -> Iterator[Block]:
    """Deserialize blocks, adding a ``place`` ID that keeps sampling deterministic across passes and recomputation."""
    for block_index, (serialized,) in enumerate(rows):
        yield Block(**vars(pickle.loads(serialized)), place=(partition, block_index))


def draw_bootstrap_counts(
    seed: Sequence[int],
    n_rows: int,
    share: float,
    rows: np.ndarray | slice = slice(None),
) -> np.ndarray:
    """Draw a Poisson bootstrap count for each of ``rows``. The mean is ``share``, which must be at most 1."""
    draws = _draw_uniform(seed, n_rows)[rows]
    counts = np.zeros(len(draws), np.uint8)
    max_draw = int(draws.max(initial=0))
    for cdf in accumulate(
        math.exp(-share) * share**count / math.factorial(count)
        for count in range(MAX_BOOTSTRAP_COUNT)
    ):
        if (cutoff := round(cdf * RANDOM_UPPER_BOUND)) > max_draw:
            break
        counts += (draws >= cutoff).view(np.uint8)
    return counts


def class_totals(
    block: Block,
    seed: tuple,
    levels: Sequence[np.ndarray],
    share: float,
    n_classes: int,
    sides: np.ndarray | None = None,
) -> np.ndarray:
    """Count the rows of a bootstrap sample by class, node and candidate split."""
    nodes, n_nodes, is_included = _assign_node_slots(block, levels, sides)
    rows = np.flatnonzero(is_included)
    counts = draw_bootstrap_counts([*seed, *block.place], len(nodes), share, rows)
    sampled = np.flatnonzero(counts > 0)
    rows = rows.take(sampled)
    counts = counts.take(sampled).astype(float)
    slots = block.labels.take(rows).astype(np.uint32) * n_nodes + nodes.take(rows)
    return _compute_left_totals(
        block, rows, slots, n_classes * n_nodes, [counts]
    ).reshape(n_classes, n_nodes, -1)


def residual_totals(
    block: Block,
    seed: tuple,
    levels: Sequence[np.ndarray],
    share: float,
    added: list,
    sides: np.ndarray | None = None,
) -> np.ndarray:
    """Count the sampled rows and sum their log-loss residuals by node and candidate split.

    As in MLlib, the first tree is fitted directly to the labels, encoded as -1 and 1.
    """
    nodes, n_nodes, is_included = _assign_node_slots(block, levels, sides)
    rows = np.flatnonzero(
        is_included
        & (
            _draw_uniform([*seed, *block.place], len(nodes))
            < round(share * RANDOM_UPPER_BOUND)
        )
    )
    residuals = signs = 2 * block.labels.take(rows).astype(np.float32) - 1
    if (margins := with_trees(block, added).margins) is not None:
        odds = np.exp(2 * signs * margins.take(rows).astype(np.float32))
        residuals = np.rint(4 / RESIDUAL_UNIT * signs / (1 + odds)) * RESIDUAL_UNIT
    return _compute_left_totals(
        block, rows, nodes.take(rows), n_nodes, [None, residuals.astype(float)]
    )


def narrowed(totals: np.ndarray) -> np.ndarray:
    """Downcast the totals to float32 if the conversion is lossless."""
    return (
        downcast
        if np.array_equal(downcast := totals.astype(np.float32), totals)
        else totals
    )


def with_trees(
    block: Block, added: Iterable[tuple[Sequence[np.ndarray], np.ndarray]]
) -> Block:
    """Add the predictions of boosted trees, given as (levels, leaf values) pairs, to each row's ``margins``."""
    margins = block.margins
    for levels, leaf_values in added:
        update = leaf_values.take(_route_rows(block, levels)[0])
        margins = update if margins is None else np.add(margins, update, out=update)
    return Block(**vars(block) | {"margins": margins, "masks": {}})


def _draw_uniform(seed: Sequence[int], n_rows: int) -> np.ndarray:
    """Draw a uniform random integer below ``RANDOM_UPPER_BOUND`` for each row."""
    return np.random.PCG64(seed).random_raw((n_rows + 1) // 2).view(np.uint32)[:n_rows]


def _bin_batch(
    rows: pa.RecordBatch, thresholds: Mapping[int, np.ndarray]
) -> _BinnedBatch:
    columns = iter_feature_columns(rows["vector"], wanted=thresholds)
    features = []
    for (row_indices, values), edges in zip(columns, thresholds.values()):
        bins = np.searchsorted(edges, values).astype(np.min_scalar_type(len(edges)))
        features.append((row_indices.astype(np.min_scalar_type(len(rows))), bins))
    labels = rows["label"].to_numpy()
    return _BinnedBatch(labels.astype(np.min_scalar_type(int(labels.max()))), features)


def _build_block(
    batches: Sequence[_BinnedBatch], thresholds: Iterable[np.ndarray]
) -> Block:
    """Build a block, bundling adjacent features into one byte per row, up to ``MAX_BUNDLE_CODES`` bin combinations.

    A single histogram then covers every feature in a bundle, such as the one-hot indicators of a few categories.
    """
    labels = np.concatenate([batch.labels for batch in batches])
    offsets = [0, *accumulate(len(batch.labels) for batch in batches)]
    codes = [np.zeros(len(labels), np.uint8)]
    lookups = [np.empty((0, 1), bool)]
    for edges, *chunks in zip(thresholds, *(batch.features for batch in batches)):
        n_bins = len(edges) + 1
        bins = np.full(len(labels), np.searchsorted(edges, 0.0))
        for offset, (row_indices, chunk_bins) in zip(offsets, chunks):
            bins[offset:][row_indices] = chunk_bins
        joint_codes = codes[-1].astype(np.intp) * n_bins + bins
        if (is_present := np.bincount(joint_codes) > 0).sum() > MAX_BUNDLE_CODES:
            joint_codes = bins
            is_present = np.bincount(bins) > 0
            codes.append(None)
            lookups.append(np.empty((0, 1), bool))
        previous_codes, feature_bins = np.divmod(np.flatnonzero(is_present), n_bins)
        codes[-1] = (is_present.cumsum() - 1).astype(np.uint8).take(joint_codes)
        lookups[-1] = np.vstack(
            [
                lookups[-1][:, previous_codes],
                feature_bins <= np.arange(len(edges))[:, None],
            ]
        )
    goes_left = np.vstack(
        [
            *(
                np.pad(lookup, [(0, 0), (0, MAX_BUNDLE_CODES - lookup.shape[1])])
                for lookup in lookups
            ),
            [True] * MAX_BUNDLE_CODES,
        ]
    )
    bundles = np.append(
        np.repeat(np.arange(len(lookups)), list(map(len, lookups))), len(lookups) - 1
    )
    return Block(
        codes=np.stack(codes),
        goes_left=goes_left,
        bundles=bundles,
        labels=labels,
        margins=None,
        masks={},
    )


def _assign_node_slots(
    block: Block, levels: Sequence[np.ndarray], sides: np.ndarray | None
) -> tuple[np.ndarray, int, np.ndarray]:
    """Return each row's slot among the nodes to aggregate, the node count, and a mask of the rows in those nodes."""
    if sides is None:
        return (
            _route_rows(block, levels)[0],
            2 ** len(levels),
            np.ones(len(block.labels), bool),
        )
    parents, node_masks = _route_rows(block, levels[:-1])
    included_mask = np.zeros_like(node_masks[0])
    for node_mask, split, side in zip(node_masks, levels[-1].tolist(), sides.tolist()):
        left_mask = node_mask & _get_left_mask(block, split)
        included_mask |= node_mask ^ left_mask if side else left_mask
    return (
        parents,
        len(sides),
        np.unpackbits(included_mask, count=len(parents)).view(bool),
    )


def _route_rows(
    block: Block, levels: Sequence[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Route rows through ``levels``, returning each row's node index and a bitmask of the rows in each node."""
    nodes = np.zeros(len(block.labels), np.min_scalar_type(2 ** len(levels) - 1))
    node_masks = [np.packbits(nodes == 0)]
    for splits in levels:
        parent_masks, node_masks, right_mask = (
            node_masks,
            [],
            np.zeros_like(node_masks[0]),
        )
        for parent_mask, split in zip(parent_masks, splits.tolist()):
            left_mask = parent_mask & _get_left_mask(block, split)
            node_masks += [left_mask, parent_mask ^ left_mask]
            right_mask |= node_masks[-1]
        nodes += nodes
        nodes += np.unpackbits(right_mask, count=len(nodes))
    return nodes, node_masks


def _get_left_mask(block: Block, split: int) -> np.ndarray:
    """Return a bitmask of the rows a split sends left. Masks are cached because trees in a pass often reuse them."""
    if (mask := block.masks.get(split)) is None:
        goes_left = (
            block.codes[block.bundles[split]]
            .tobytes()
            .translate(block.goes_left[split].tobytes())
        )
        mask = np.packbits(np.frombuffer(goes_left, bool))
        if len(block.masks) < MAX_CACHED_MASKS:
            block.masks[split] = mask
    return mask


def _compute_left_totals(
    block: Block,
    rows: np.ndarray,
    slots: np.ndarray,
    n_slots: int,
    measures: Sequence[np.ndarray | None],
) -> np.ndarray:
    """Sum each measure over the ``rows`` that go left, by slot and candidate split. A None measure counts rows."""
    totals = np.empty((len(measures), n_slots, len(block.bundles)))
    slots = slots.astype(np.min_scalar_type(n_slots * MAX_BUNDLE_CODES))
    for codes, bounds in zip(
        block.codes,
        pairwise(np.searchsorted(block.bundles, range(len(block.codes) + 1))),
    ):
        splits = slice(*bounds)
        n_codes = int(codes.max()) + 1
        cells = (codes.take(rows).astype(slots.dtype) * n_slots + slots).astype(np.intp)
        goes_left = block.goes_left[splits, :n_codes].astype(float)
        for total, measure in zip(totals, measures):
            total[:, splits] = (
                goes_left
                @ np.bincount(cells, measure, n_codes * n_slots).reshape(n_codes, -1)
            ).T
    return totals
