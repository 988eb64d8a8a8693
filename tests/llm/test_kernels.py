"""Test the string indexes and byte-level neural network against their definitions using generated input."""

import os.path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortvalue.llm.kernels import prefix_free
from cohortvalue.llm.kernels.arrays import bounded_slices, expand_ranges, merge_spans
from cohortvalue.llm.kernels.byte_network import ByteNetwork, pad_windows
from cohortvalue.llm.kernels.fm_index import NO_SYMBOL, FMIndex
from cohortvalue.llm.kernels.suffixes import common_prefix_lengths, build_suffix_array
from cohortvalue.llm.kernels.words import WHITE_SPACE, split_words
from tests.llm.brute_force import windows

property_test_settings = settings(deadline=None, database=None, derandomize=True)
sequences = st.lists(st.integers(1, 3), max_size=150)
pieces = st.sampled_from([b"a", b"ab" * 9, b"\0", b"cabbage", b"a" * 25, b"bac"])
repetitive_bytes = st.lists(pieces, min_size=1).map(b"".join)


@property_test_settings
@given(sequences, st.sampled_from([1, 2**40, 2**60]))
def test_suffix_array_and_lcp_match_brute_force(values, scale):
    symbols = np.array(values, np.int64) * scale
    order, _ = build_suffix_array(symbols)
    assert order.tolist() == sorted(
        range(len(values)), key=lambda start: values[start:]
    )
    expected = [
        len(os.path.commonprefix([values[left:], values[right:]]))
        for left, right in zip(order[1:], order)
    ]
    assert common_prefix_lengths(symbols, order[1:], order[:-1]).tolist() == expected


@property_test_settings
@given(st.lists(repetitive_bytes, min_size=1, max_size=4))
def test_equal_suffixes_share_rank_across_strings(strings):
    suffixes = [string[start:] for string in strings for start in range(len(string))]
    _, rank = build_suffix_array(
        np.frombuffer(b"".join(strings), np.uint8),
        np.array([len(suffix) for suffix in suffixes]),
    )
    sorted_suffixes = sorted(suffixes)
    assert rank.tolist() == [sorted_suffixes.index(suffix) + 1 for suffix in suffixes]


@property_test_settings
@given(
    repetitive_bytes,
    st.integers(1, 4),
    st.sampled_from([1, 2, 5, 1000]),
    st.integers(1, 30),
)
def test_prefix_free_parse_yields_correct_suffix_order_and_repeats(
    text, trigger_bytes, modulus, length
):
    parsed = prefix_free.prefix_free_parse(text, trigger_bytes, modulus)
    order = prefix_free.sort_corpus_suffixes(parsed, np.arange(len(text)))
    assert order.suffixes.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )

    ngrams = windows(text, length)
    repeated = prefix_free.find_repeated_suffixes(
        text, prefix_free.sort_corpus_suffixes(parsed, np.arange(len(ngrams))), length
    )
    assert repeated.tolist() == [
        start for start, ngram in enumerate(ngrams) if ngrams.count(ngram) > 1
    ]


def test_repetitive_text_has_a_small_dictionary():
    passage = np.random.default_rng(0).bytes(2000)
    assert sum(
        map(len, prefix_free.prefix_free_parse(passage * 100, 10, 48).dictionary)
    ) < 2 * len(passage)


@property_test_settings
@given(
    sequences, st.lists(st.integers(1, 3), min_size=1, max_size=4), st.integers(1, 9)
)
def test_fm_index_locates_every_occurrence(values, pattern, sample_rate):
    text = [1, 2, 3, *values]
    index = FMIndex(np.array(text), sample_rate)
    positions = index.locate(
        expand_ranges(*index.search(np.array([[*pattern, NO_SYMBOL]])))
    )
    assert sorted(positions) == [
        start
        for start, window in enumerate(windows(text, len(pattern)))
        if window == pattern
    ]


@property_test_settings
@given(st.lists(st.text("ab \n\té", max_size=12).map(str.encode), max_size=5))
def test_split_words_records_text_index_and_byte_offsets(texts):
    words = split_words(texts, WHITE_SPACE)
    expected = [word for text in texts for word in text.split()]
    assert words.vocabulary.take(words.ids).to_pylist() == expected
    locations = zip(words.text_index, words.first_bytes, words.byte_lengths)
    assert [
        texts[text_index][start : start + length]
        for text_index, start, length in locations
    ] == expected


def test_adjacent_spans_merge_and_oversized_item_gets_own_slice():
    starts, stops = merge_spans(np.array([7, 0, 3, 1]), np.array([9, 3, 5, 2]))
    assert (starts.tolist(), stops.tolist()) == ([0, 7], [5, 9])
    assert list(bounded_slices(np.array([2, 3, 9, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
    ]


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteNetwork(3, (1, 3), 4, 5, rng)
    for name in ("embeddings", "filters", "filter_bias", "output", "output_bias"):
        setattr(network, name, getattr(network, name).astype(float))
    network.filter_bias += 0.01
    batch = pad_windows([b"made up", b"text"], 8)
    labels = np.array([2, 0])

    def compute_loss():
        return -np.log(network.probabilities(batch)[[0, 1], labels]).mean()

    for weights, gradient in zip(network.weights, network.gradients(batch, labels)):
        step = 1e-7 * rng.normal(size=weights.shape) * (gradient != 0)
        baseline_loss = compute_loss()
        weights += step
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=0
        )
        weights -= step
