"""NumPy helpers for runs, ranges and spans. All spans are half-open: ``[start, stop)``."""

from collections.abc import Iterable, Iterator

import numpy as np


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_sizes,
                    cumulative_sizes[start] - sizes[start] + limit,
                    side="right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Return the start offsets of consecutive items, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Expand ranges into a single concatenated array of indices."""
    offsets = sizes_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative 64-bit keys; several times faster if key and index fit in 63 bits."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1)


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them sorted by start position."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_stops[:-1]
    return starts[is_new_span], max_stops[np.roll(is_new_span, -1)]


def remove_spans(content: bytes, starts: Iterable[int], stops: Iterable[int]) -> bytes:
    """Return ``content`` with the given spans removed. Spans must be sorted and disjoint."""
    return b"".join(
        content[start:stop] for start, stop in zip([0, *stops], [*starts, len(content)])
    )
