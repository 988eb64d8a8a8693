"""FM-index over integer symbols (Ferragina and Manzini 2000) with vectorized batch queries."""

import numpy as np

from cohortvalue.llm.kernels.arrays import sizes_to_offsets, run_start_mask
from cohortvalue.llm.kernels.suffixes import build_suffix_array

NO_SYMBOL = -1


class BitVector:
    """Packed bit vector with a cumulative popcount per 64-bit word for constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self.words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self.ones_before = sizes_to_offsets(np.bitwise_count(self.words))
        self.zeros = len(bits) - int(self.ones_before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at ``positions``."""
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self.ones_before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & low_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next wavelet level, where zeros precede ones. ``bits`` selects the branch to follow."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletTree:
    """Balanced wavelet tree stored as a wavelet matrix, with one bit vector per level (Claude and Navarro 2012)."""

    def __init__(self, symbols: np.ndarray) -> None:
        max_symbol = int(symbols.max())
        self.levels: list[tuple[int, BitVector]] = []
        for shift in reversed(range(max_symbol.bit_length())):
            bits = symbols & (1 << shift) != 0
            self.levels.append((shift, BitVector(bits)))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        run_starts = np.flatnonzero(run_start_mask(symbols))
        self.leaf_starts = np.zeros(max_symbol + 1, np.int64)
        self.leaf_starts[symbols[run_starts]] = run_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its position. Every symbol must be present in the tree."""
        for shift, level in self.levels:
            positions = level.descend(positions, symbols >> shift & 1)
        return positions - self.leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for _, level in self.levels:
            bits = level.get(positions)
            symbols = symbols << 1 | bits
            positions = level.descend(positions, bits)
        return symbols, positions - self.leaf_starts[symbols]


class FMIndex:
    """Burrows-Wheeler transform of positive symbols, with a suffix array sampled every ``sample_rate`` text positions."""

    def __init__(self, symbols: np.ndarray, sample_rate: int) -> None:
        terminated = np.append(symbols, 0).astype(np.int32)
        suffix_array, _ = build_suffix_array(terminated)
        self.transform = WaveletTree(terminated[suffix_array - 1])
        self.smaller = sizes_to_offsets(np.bincount(terminated))
        is_sampled = suffix_array % sample_rate == 0
        self.sampled = BitVector(is_sampled)
        self.samples = suffix_array[is_sampled]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each pattern's first suffix-array row and occurrence count, using backward search.

        ``patterns`` has one pattern per row, padded with ``NO_SYMBOL``. All other symbols must occur in the text.
        """
        bounds = np.repeat([[0], [self.smaller[-1]]], len(patterns), axis=1)
        for column in patterns.T[::-1]:
            active = np.flatnonzero((bounds[0] < bounds[1]) & (column != NO_SYMBOL))
            symbols = column[active]
            bounds[:, active] = self.smaller[symbols] + self.transform.rank(
                symbols, bounds[:, active]
            )
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix-array rows to text positions by following the LF mapping back to a sampled suffix."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        while len(pending):
            is_sampled = self.sampled.get(rows)
            positions[pending[is_sampled]] += self.samples[
                self.sampled.rank(rows[is_sampled])
            ]
            pending = pending[~is_sampled]
            positions[pending] += 1
            symbols, ranks = self.transform.symbol_and_rank(rows[~is_sampled])
            rows = self.smaller[symbols] + ranks
        return positions
