"""Tests for the quality rules, compared with brute-force n-gram counting."""

import re
from itertools import count

import pytest

from cohortvalue.llm.quality import assess_quality
from cohortvalue.llm.queries import repetition_quality
from tests.llm import brute_force
from tests.llm.support import (
    assert_extra_columns_preserved,
    add_conflicting_columns,
    make_corpus,
    generate_text,
    read_rows,
)
from tests.support import assert_rows, get_physical_plan

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_metrics(text):
    words = brute_force.words(text)
    n_repeated = len(brute_force.find_repeated_word_positions(text, 8))
    lines = [line for line in (text or "").split("\n") if brute_force.words(line)]
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_sample_corpus_metrics_match_brute_force_without_shuffle(spark, data_dir):
    result = repetition_quality(spark, data_dir)
    expected = [
        (row["doc_id"], *compute_base_metrics(row["text"]))
        for row in read_rows(data_dir, "documents")
    ]
    assert_rows(result.select("doc_id", *BASE_METRIC_COLUMNS), expected)
    assert "Exchange" not in get_physical_plan(result)

    high_quality_ids = {
        row["doc_id"] for row in read_rows(data_dir, "labels") if row["quality"] == 1
    }
    assert all(
        row.kept != row.base_failed
        for row in result.collect()
        if row.base_failed or row.doc_id in high_quality_ids
    )


def test_very_long_text_is_assessed_without_truncation(spark):
    text = (
        f"{generate_text(300, 1)} {generate_text(300_000, 2)} {generate_text(300, 1)}"
    )
    result = assess_quality(make_corpus(spark, [text]))
    assert_rows(
        result.select(*BASE_METRIC_COLUMNS, "longest_repeat", "kept"),
        [(*compute_base_metrics(text), 300, False)],
    )


def test_metrics_match_brute_force_on_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \n\n \n",
        "a",
        "a " * 9,
        "é é 漢\x1c\0 <#>\r\nx\nx\nx \n\n\nx",
        "A a " * 7,
    ]
    texts += [
        generate_text(120, seed, vocabulary=size)
        for seed, size in enumerate((2, 3, 4, 30))
    ] * 2
    expected = []
    for doc_id, text in enumerate(texts):
        words = brute_force.words(text)
        covered_chars = sum(
            len(words[position])
            for position in brute_force.find_repeated_word_positions(text, 5)
        )
        longest_repeat = next(
            length
            for length in count()
            if not brute_force.find_repeated_word_positions(text, length + 1)
        )
        expected.append(
            (doc_id, *compute_base_metrics(text), covered_chars, longest_repeat)
        )
    result = assess_quality(
        add_conflicting_columns(
            make_corpus(spark, texts).coalesce(1), "N_WORDS", "kept"
        )
    )
    assert_rows(
        result.select(
            "doc_id", *BASE_METRIC_COLUMNS, "covered_chars", "longest_repeat"
        ),
        expected,
    )
    assert_extra_columns_preserved(result)
    assert assess_quality(make_corpus(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("text", "base_failed", "kept"),
    [
        (generate_text(19, 1), True, False),
        (generate_text(20, 1), False, True),
        (
            f"{generate_text(15, 1)} {generate_text(70, 2, 10**9)} {generate_text(15, 1)}",
            False,
            True,
        ),
        (
            f"{generate_text(15, 1)} {generate_text(69, 2, 10**9)} {generate_text(15, 1)}",
            True,
            False,
        ),
        (
            " ".join(
                f"buy these cheap watches today {generate_text(4, seed)}"
                for seed in range(9)
            ),
            False,
            False,
        ),
        (
            f"{generate_text(251, 1)} {generate_text(3000, 2)} {generate_text(251, 1)}",
            False,
            False,
        ),
        (generate_text(400_000, 1), False, True),
        ("again " * 400_000, True, False),
    ],
    ids=[
        "short",
        "just long",
        "on the limit",
        "over it",
        "refrain",
        "long repeat",
        "very long",
        "one word",
    ],
)
def test_quality_flags_respect_thresholds(spark, text, base_failed, kept):
    assert_rows(
        assess_quality(make_corpus(spark, [text])).select("base_failed", "kept"),
        [(base_failed, kept)],
    )
