"""Word shingle sets as sorted 64-bit hashes, with hash partitioning and blocking keys for similarity joins."""

from fractions import Fraction

import numpy as np

from cohortvalue.llm.kernels.arrays import run_start_mask
from cohortvalue.llm.kernels.words import word_hashes

# Extra groups beyond the number in which two similar sets can differ, so that a set can skip its smallest groups.
SPARE_GROUP_RATIO = Fraction(1, 4)


def shingle_set(content: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct shingle hashes of a text after lowercasing ASCII letters.

    A text with fewer than ``shingle_words`` words produces one shingle, and a text with no words produces none.
    """
    words = word_hashes(content.lower())
    width = min(shingle_words, len(words))
    shingles = words
    for offset in range(1, width):
        shingles = _mix_hashes(shingles[:-1]) + words[offset:]
    shingles = np.sort(shingles)
    return shingles[run_start_mask(shingles)]


def group_counts(shingles: np.ndarray, n_bits: int) -> np.ndarray:
    """Count the shingles in each of ``2 ** n_bits`` groups, partitioned by leading hash bits."""
    return np.bincount(
        (shingles >> np.uint64(64 - n_bits)).astype(np.intp), minlength=2**n_bits
    )


def blocking_keys(shingles: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return group digests as blocking keys. Any two sets with similarity of at least ``threshold`` share a key.

    Sets that differ in at most d shingles differ in at most d groups. With groups sorted by descending size, the first
    identical group is therefore among the first d + 1. The group count is determined by the smaller set of a pair,
    so a set near a size class boundary also emits keys for the class below.
    """
    if not len(shingles):
        return np.zeros(0, np.int64)
    min_match_size = -(-len(shingles) * threshold.numerator // threshold.denominator)
    prefix_sums = np.append(np.uint64(0), _mix_hashes(shingles).cumsum())
    keys = []
    for n_bits in range(
        _group_bits(min_match_size, threshold),
        _group_bits(len(shingles), threshold) + 1,
    ):
        counts = group_counts(shingles, n_bits)
        top_groups = np.argsort(-counts, kind="stable")[
            : _max_differences(len(shingles), threshold) + 1
        ]
        stops = counts.cumsum()[top_groups]
        keys.append(
            prefix_sums[stops]
            - prefix_sums[stops - counts[top_groups]]
            + (top_groups + 2**n_bits).astype(np.uint64)
        )
    return np.concatenate(keys).view(np.int64)


def _max_differences(size: int, threshold: Fraction) -> int:
    return size * (threshold.denominator - threshold.numerator) // threshold.numerator


def _group_bits(size: int, threshold: Fraction) -> int:
    min_groups = _max_differences(size, threshold) + 1
    return (
        min_groups
        + min_groups * SPARE_GROUP_RATIO.numerator // SPARE_GROUP_RATIO.denominator
    ).bit_length()


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    hashes = (hashes ^ hashes >> 30) * 0xBF58476D1CE4E5B9
    hashes = (hashes ^ hashes >> 27) * 0x94D049BB133111EB
    return hashes ^ hashes >> 31
