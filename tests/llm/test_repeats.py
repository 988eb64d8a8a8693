"""Tests for repeated substring removal, compared with brute-force counting of every sliding window."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cohortvalue.llm import repeats
from cohortvalue.llm.queries import repeat_removal
from cohortvalue.llm.repeats import RepeatSettings, remove_repeats
from tests.llm import brute_force
from tests.llm.support import (
    assert_extra_columns_preserved,
    add_conflicting_columns,
    make_corpus,
    generate_text,
    read_rows,
)
from tests.support import assert_rows, recorded_plans


def assert_matches_brute_force(result, texts, min_bytes):
    actual = [
        ([tuple(span) for span in row.spans], row.kept_bytes)
        for row in sorted(result.collect())
    ]
    assert actual == brute_force.repeat_removal(texts, min_bytes)


def test_repeat_removal_matches_brute_force_on_sample_corpus(spark, data_dir):
    documents = read_rows(data_dir, "documents")
    texts = [row["text"] for row in documents]
    expected = []
    reference = zip(
        documents,
        brute_force.repeat_removal(texts, 400),
        brute_force.count_repeated_passage_words(texts, 51),
    )
    for row, (spans, kept_bytes), n_words in reference:
        n_bytes = len(row["text"].encode())
        removal_stats = (
            row["doc_id"],
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        expected.append(
            (
                *removal_stats,
                n_words,
                bool(spans or n_words),
                kept_bytes.decode(errors="replace"),
            )
        )
    assert_rows(repeat_removal(spark, data_dir), expected)


def test_repeat_removal_handles_boundaries_overlaps_and_edge_case_texts(spark):
    at_threshold = generate_text(99, 1)[:400]
    too_short = generate_text(99, 2)[:399]
    split_text = generate_text(120, 3)[:600]
    texts = [
        None,
        "",
        "short",
        "short",
        at_threshold,
        f"<{at_threshold}>",
        f"[{too_short}]",
        f"({too_short})",
    ]
    texts += [
        split_text[:300],
        split_text[300:],
        split_text,
        "x" * 400,
        "y" * 401,
        "\0z" * 3000,
    ]
    texts += [f"ä{generate_text(90, 4)}é", f"Ĥ{generate_text(90, 4)}è"]
    texts += [
        f"{generate_text(100, 5)} {generate_text(60_000, 6)} {generate_text(100, 5)}",
        generate_text(60_000, 6)[131_000:131_500],
    ]
    result = remove_repeats(
        add_conflicting_columns(make_corpus(spark, texts), "spans", "n_bytes")
    ).cache()
    assert_matches_brute_force(
        result.select("doc_id", "spans", "kept_bytes"), texts, 400
    )
    assert_extra_columns_preserved(result)


def test_repeated_passages_below_byte_threshold_are_reported_but_not_removed(spark):
    passage = generate_text(51, 1, vocabulary=90)
    short_passage = generate_text(50, 2, vocabulary=90)
    texts = [
        None,
        "",
        f"a {short_passage} b",
        f"c {short_passage} d",
        passage.replace(" ", "\n"),
        "e " * 52,
        "f " * 51,
    ]
    texts += [
        f"{generate_text(30, seed)} {passage} {generate_text(30, -seed)}x"
        for seed in range(3, 40)
    ]
    result = remove_repeats(
        make_corpus(spark, texts), RepeatSettings(min_words=51, max_excerpts=8)
    )
    expected = brute_force.count_repeated_passage_words(texts, 51)
    assert expected[:8] == [0, 0, 0, 0, 51, 52, 0, 51]
    assert_rows(
        result.select("doc_id", "n_removed", "n_passage_words"),
        [(doc_id, 0, n) for doc_id, n in enumerate(expected)],
    )


def test_skewed_anchors_are_split_down_to_full_windows(spark, monkeypatch):
    rng = random.Random(0)
    max_bucket_sizes = []
    original_sort_buckets = repeats._sort_buckets

    def sort_buckets_spy(excerpts, settings):
        max_bucket_sizes.append(
            excerpts.groupBy("anchor").count().agg(F.max("count")).first()[0] or 0
        )
        return original_sort_buckets(excerpts, settings)

    def generate_noise():
        return "".join(rng.choices("abcdef", k=rng.randrange(40)))

    monkeypatch.setattr(repeats, "_sort_buckets", sort_buckets_spy)
    texts = [
        generate_noise() + generate_text(rng.choice([2, 9]), 1) + generate_noise()
        for _ in range(150)
    ]
    settings = RepeatSettings(20, trigger_bytes=3, trigger_modulus=4, max_excerpts=3)
    result = remove_repeats(make_corpus(spark, texts), settings)
    assert_matches_brute_force(
        result.select("doc_id", "spans", "kept_bytes"), texts, 20
    )
    assert len(max_bucket_sizes) == 3 and max(max_bucket_sizes) <= 3


def test_single_skewed_anchor_does_not_trigger_outer_join_on_all_excerpts(spark):
    texts = [
        f"{generate_text(2, seed)} refrain {generate_text(2, -seed - 50)}"
        for seed in range(30)
    ] + [generate_text(9, 99)] * 2
    with recorded_plans(spark) as plans:
        result = remove_repeats(
            make_corpus(spark, texts),
            RepeatSettings(8, 3, trigger_modulus=4, max_excerpts=3),
        )
    assert_matches_brute_force(result.select("doc_id", "spans", "kept_bytes"), texts, 8)
    assert not [
        plan
        for plan in plans
        if re.search(r"Join \[anchor#\w+\], \[anchor#\w+\], LeftOuter", plan)
    ]


@pytest.mark.parametrize(
    "texts",
    [[], [generate_text(90, 1), generate_text(90, 1), generate_text(90, 2)]],
    ids=["empty", "repeated rows"],
)
def test_repeat_removal_handles_null_ids_and_duplicate_rows(spark, texts):
    result = remove_repeats(
        make_corpus(spark, texts).withColumn("doc_id", lit(None).cast("long"))
    )
    assert_rows(
        result.select("kept_bytes"),
        [(kept_bytes,) for _, kept_bytes in brute_force.repeat_removal(texts, 400)],
    )
