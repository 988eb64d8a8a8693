"""Suffix arrays and longest common prefixes (LCP) of integer sequences."""

import numpy as np

from cohortvalue.llm.kernels.arrays import run_start_mask, stable_argsort

COMPARISON_BATCH_SIZE = 2**20


def build_suffix_array(
    symbols: np.ndarray, lengths: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and 1-based suffix ranks of non-negative symbols by prefix doubling.

    By default, each suffix extends to the end of ``symbols``. For concatenated strings, ``lengths`` gives the distance
    from each position to the end of its string. Equal suffixes share a rank. Each pass sorts only the suffixes that
    are still tied (Larsson and Sadakane 2007).
    """
    size = len(symbols)
    lengths = np.arange(size, 0, -1) if lengths is None else lengths
    keys, depth = _pack_prefixes(symbols, lengths)
    suffix_array = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        key_order = stable_argsort(keys)
        suffixes = suffixes[key_order]
        is_run_start = run_start_mask(keys[key_order])
        suffix_array[rows] = suffixes
        rank[suffixes] = np.maximum.accumulate(rows * is_run_start) + 1
        tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        tied = tied[lengths[suffixes[tied]] >= depth]
        rows, suffixes = rows[tied], suffixes[tied]
        keys = rank[suffixes] << size.bit_length() | rank[suffixes + depth] * (
            lengths[suffixes] > depth
        )
        depth *= 2
    return suffix_array, rank[:size]


def common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each suffix in ``left`` and the corresponding suffix in ``right``.

    Advancing a pair past one matching symbol reduces its LCP by one, so only irreducible pairs are compared directly.
    For adjacent suffix-array entries, this takes O(n log n) steps in total (Kärkkäinen, Manzini and Puglisi 2009).
    """
    text_order = stable_argsort(left)
    left, right = left[text_order], right[text_order]
    is_irreducible = np.ones(len(left), bool)
    is_irreducible[1:] = (
        (np.diff(left) != 1)
        | (np.diff(right) != 1)
        | (symbols[left[:-1]] != symbols[right[:-1]])
    )
    mismatch_positions = left[is_irreducible] + _compare_prefixes(
        symbols, left[is_irreducible], right[is_irreducible]
    )
    lcp = np.empty(len(left), np.int64)
    lcp[text_order] = mismatch_positions[np.cumsum(is_irreducible) - 1] - left
    return lcp


def _pack_prefixes(symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, int]:
    """Pack as many leading symbols of each suffix as fit into a sort key. Return the keys and the symbols per key."""
    size = len(symbols)
    bits_per_symbol = (int(symbols.max(initial=0)) + 1).bit_length()
    depth = max(1, (63 - size.bit_length()) // bits_per_symbol)
    padded = np.pad(symbols.astype(np.int64) + 1, (0, depth))
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys <<= bits_per_symbol
        keys |= padded[offset : offset + size]
    excess_bits = np.maximum(depth - lengths, 0) * bits_per_symbol
    return keys >> excess_bits << excess_bits, depth


def _compare_prefixes(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute LCP lengths by direct comparison, doubling the window size up to the batch limit."""
    max_lengths = len(symbols) - np.maximum(left, right)
    lcp = (symbols[left] == symbols[right]).astype(np.int64)
    pending, window_size = np.flatnonzero(lcp), 1
    while len(pending):
        offsets = lcp[pending, None] + np.arange(window_size)
        left_window, right_window = (
            symbols.take(starts[pending, None] + offsets, mode="clip")
            for starts in (left, right)
        )
        matches = (left_window == right_window) & (offsets < max_lengths[pending, None])
        all_match = matches.all(axis=1)
        lcp[pending] += np.where(all_match, window_size, matches.argmin(axis=1))
        pending = pending[all_match]
        window_size = max(
            1, min(2 * window_size, COMPARISON_BATCH_SIZE // (len(pending) + 1))
        )
    return lcp
