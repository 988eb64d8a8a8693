"""Suffix sorting of repetitive text by prefix-free parsing (Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun 2019)."""

from typing import NamedTuple

import numpy as np

from cohortvalue.llm.kernels.arrays import sizes_to_offsets, stable_argsort
from cohortvalue.llm.kernels.suffixes import common_prefix_lengths, build_suffix_array

HASH_BASE = 0x9E3779B97F4A7C15
INVERSE_BASE = pow(HASH_BASE, -1, 2**64)

# Raw bytes, or an array of wider unsigned symbols such as word IDs.
Text = bytes | np.ndarray


class Parse(NamedTuple):
    """Text parsed into phrases. Phrase ``k`` starts at ``begins[k]`` and has the bytes ``dictionary[phrases[k]]``."""

    dictionary: list[bytes]
    phrases: np.ndarray
    begins: np.ndarray
    symbol_type: np.dtype


class CorpusOrder(NamedTuple):
    """Sorted suffixes with the rank and length of each head, the part of a suffix within its first phrase."""

    suffixes: np.ndarray
    head_ranks: np.ndarray
    head_lengths: np.ndarray


def rolling_hashes(content: Text, window_size: int) -> np.ndarray:
    """Compute the Karp-Rabin hash, modulo 2**64, of every substring of ``window_size`` symbols."""
    prefix_sums = np.zeros(len(content) + 1, np.uint64)
    powers = np.full(len(content), HASH_BASE, np.uint64).cumprod()
    np.cumsum(powers * _as_symbol_array(content), out=prefix_sums[1:])
    hashes = prefix_sums[window_size:] - prefix_sums[:-window_size]
    hashes[1:] *= np.full_like(hashes[1:], INVERSE_BASE).cumprod()
    return hashes


def prefix_free_parse(content: Text, trigger_length: int, modulus: int) -> Parse:
    """Split text into phrases at triggers: substrings of ``trigger_length`` whose hash is divisible by ``modulus``.

    A phrase runs from the start of one trigger to the end of the next. Triggers occur only at phrase boundaries, so no
    phrase suffix longer than a trigger can be a proper prefix of another.
    """
    starts = np.union1d(
        [0],
        np.flatnonzero((rolling_hashes(content, trigger_length) >> 32) % modulus == 0),
    )
    ends = [*(starts[1:] + trigger_length).tolist(), len(content)]
    phrase_ids: dict[bytes, int] = {}
    view = memoryview(content)
    phrases = [
        phrase_ids.setdefault(bytes(view[start:end]), len(phrase_ids))
        for start, end in zip(starts.tolist(), ends)
    ]
    return Parse(
        list(phrase_ids), np.array(phrases), starts, _as_symbol_array(content).dtype
    )


def sort_corpus_suffixes(parsed: Parse, suffixes: np.ndarray) -> CorpusOrder:
    """Sort suffixes of a parsed text using the suffix arrays of its dictionary and its parse.

    Heads are prefix-free, so suffixes with different heads are ordered by dictionary rank. Suffixes with the same
    head continue at phrase boundaries, so ties are broken by suffix rank in the parse.
    """
    sizes = (
        np.array([len(phrase) for phrase in parsed.dictionary])
        // parsed.symbol_type.itemsize
    )
    offsets = sizes_to_offsets(sizes)
    suffix_lengths = np.repeat(offsets[1:], sizes) - np.arange(offsets[-1])
    _, dictionary_rank = build_suffix_array(
        np.frombuffer(b"".join(parsed.dictionary), parsed.symbol_type), suffix_lengths
    )
    phrase_offsets = offsets[parsed.phrases]
    _, parse_rank = build_suffix_array(dictionary_rank[phrase_offsets])

    phrase_indices = np.searchsorted(parsed.begins, suffixes, side="right") - 1
    head_offsets = suffixes + (phrase_offsets - parsed.begins)[phrase_indices]
    tail_ranks = np.append(parse_rank[1:], 0)[phrase_indices]
    order = stable_argsort(
        dictionary_rank[head_offsets] * (len(phrase_offsets) + 1) + tail_ranks
    )
    return CorpusOrder(
        suffixes[order],
        dictionary_rank[head_offsets[order]],
        suffix_lengths[head_offsets[order]],
    )


def find_repeated_suffixes(
    content: Text, order: CorpusOrder, min_length: int
) -> np.ndarray:
    """Return the suffixes in ``order`` that share their first ``min_length`` symbols with another, in text order."""
    has_long_head = order.head_lengths >= min_length
    candidate_pairs = np.flatnonzero(
        (np.diff(order.head_ranks) == 0) | (has_long_head[1:] & has_long_head[:-1])
    )
    left = order.suffixes[candidate_pairs]
    right = order.suffixes[candidate_pairs + 1]
    is_match = (
        common_prefix_lengths(_as_symbol_array(content), left, right) >= min_length
    )
    is_repeated = np.zeros(len(content), bool)
    is_repeated[left[is_match]] = is_repeated[right[is_match]] = True
    return np.flatnonzero(is_repeated)


def _as_symbol_array(content: Text) -> np.ndarray:
    return np.asarray(memoryview(content))
