"""Quality rules that flag documents that are too short or too repetitive."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, try_divide

from cohortvalue.llm.frames import utf8_bytes, with_struct_fields
from cohortvalue.llm.kernels.arrays import expand_ranges, merge_spans, sizes_to_offsets
from cohortvalue.llm.kernels.suffixes import common_prefix_lengths, build_suffix_array
from cohortvalue.llm.kernels.words import WHITE_SPACE, Words, split_words
from cohortvalue.llm.tasks import make_batch_udf

SYMBOLS = b"#*$%&|<>"
METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "covered_chars long, longest_repeat long"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must satisfy.

    The base rules require at least ``min_words`` words, with at most ``max_window_percent`` percent of them in repeated
    n-grams of length ``window_words``. The repetition rules apply to maximal repeats of at least ``min_repeat_words``:
    together they may cover at most ``max_covered_fraction`` of the word characters, and none may be longer than
    ``max_repeat_words``.
    """

    min_words: int = 20
    window_words: int = 8
    max_window_percent: int = 30
    min_repeat_words: int = 5
    max_covered_fraction: float = 0.3
    max_repeat_words: int = 250


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Add quality metrics and pass/fail flags for each full text, using a word-level suffix array and no shuffle.

    Words are split on ASCII whitespace and compared exactly. Repeats may overlap and include their first occurrence.

    - ``n_words``, ``word_chars``: the word count and the total code points in those words.
    - ``n_symbols``: the number of ``#*$%&|<>`` characters.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words in n-grams that occur more than once.
    - ``covered_chars``, ``covered_fraction``: the count and fraction of word characters inside maximal repeats.
    - ``longest_repeat``: the length in words of the longest repeated sequence.
    - ``base_failed``, ``kept``: whether any base rule fails, and whether all rules pass.

    Null or empty text scores zero on every metric and therefore fails. Rows are evaluated independently, so duplicates
    get the same result, and empty input gives empty output. A task holds 1 MB of text at a time, or a single larger
    document.
    """
    metrics_df = with_struct_fields(
        documents,
        make_batch_udf(partial(_compute_metrics, rules=rules), METRICS_SCHEMA)(
            utf8_bytes(text)
        ),
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_window_percent * n_words
    )
    covered_fraction = coalesce(try_divide("covered_chars", "word_chars"), lit(0.0))
    is_repetitive = (covered_fraction > rules.max_covered_fraction) | (
        col("longest_repeat") > rules.max_repeat_words
    )
    return metrics_df.withColumns(
        {
            "covered_fraction": covered_fraction,
            "base_failed": base_failed,
            "kept": ~base_failed & ~is_repetitive,
        }
    )


def _compute_metrics(texts: Sequence[bytes], rules: QualityRules) -> list[tuple]:
    words = split_words(texts, WHITE_SPACE)
    word_lengths = pc.utf8_length(words.vocabulary.view(pa.large_string())).to_numpy()[
        words.ids
    ]
    repeat_starts, repeat_lengths = _find_maximal_repeats(words)

    def sum_per_text(values: np.ndarray) -> list[int]:
        return np.diff(sizes_to_offsets(values)[words.offsets]).tolist()

    def build_repeat_mask(min_length: int) -> np.ndarray:
        is_long_enough = repeat_lengths >= min_length
        span_starts, span_stops = merge_spans(
            repeat_starts[is_long_enough],
            (repeat_starts + repeat_lengths)[is_long_enough],
        )
        mask = np.zeros(len(words.ids), bool)
        mask[expand_ranges(span_starts, span_stops - span_starts)] = True
        return mask

    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, words.text_index[repeat_starts], repeat_lengths)
    columns = (
        np.diff(words.offsets).tolist(),
        sum_per_text(word_lengths),
        [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        map(_count_duplicate_lines, texts),
        sum_per_text(build_repeat_mask(rules.window_words)),
        sum_per_text(word_lengths * build_repeat_mask(rules.min_repeat_words)),
        longest_repeat.tolist(),
    )
    return list(zip(*columns))


def _find_maximal_repeats(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length, in words, of each maximal repeat occurrence not contained in another.

    The depth of a suffix's innermost LCP interval is the larger of its two adjacent LCP values, and equals the length
    of the longest repeat starting there. That repeat is maximal unless it is a suffix of the one starting a word
    earlier.
    """
    # Give each text a disjoint symbol range so that one suffix array covers the batch without matches across texts.
    symbols = words.text_index * len(words.vocabulary) + words.ids
    suffix_array, _ = build_suffix_array(symbols)
    lcp = np.zeros(len(suffix_array) + 1, np.int64)
    lcp[1:-1] = common_prefix_lengths(symbols, suffix_array[1:], suffix_array[:-1])
    repeat_lengths = np.empty(len(suffix_array), np.int64)
    repeat_lengths[suffix_array] = np.maximum(lcp[1:], lcp[:-1])
    repeat_starts = np.flatnonzero(
        (repeat_lengths > 0) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )
    return repeat_starts, repeat_lengths[repeat_starts]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
