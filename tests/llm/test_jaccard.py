"""Test the Jaccard similarity join against brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, strategies
from pyspark.sql.functions import lit

from cohortvalue.errors import InputError
from cohortvalue.llm.jaccard import JaccardJoin, JoinSettings
from cohortvalue.llm.kernels.count_tree import CountTree
from cohortvalue.llm.kernels.shingles import group_counts, blocking_keys, shingle_set
from tests.llm import brute_force
from tests.llm.support import (
    assert_extra_columns_preserved,
    add_conflicting_columns,
    make_corpus,
    generate_text,
)
from tests.support import assert_rows

WORD_SETS = strategies.sets(strategies.integers(0, 60), min_size=1)


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def compute_expected_groups(texts, shingle_words, min_percent):
    sets = [brute_force.shingles(text, shingle_words) for text in texts]
    components = brute_force.find_connected_components(
        range(len(texts)), brute_force.find_jaccard_pairs(sets, min_percent)
    )
    return [
        (doc_id, len(shingles), components[doc_id])
        for doc_id, shingles in enumerate(sets)
    ]


@given(WORD_SETS, WORD_SETS, strategies.integers(0, 400))
def test_sets_share_blocking_key_when_threshold_equals_similarity(
    left, right, n_common
):
    left, right = (words | set(range(100, 101 + n_common)) for words in (left, right))
    similarity = Fraction(len(left & right), len(left | right))
    keys = (
        blocking_keys(shingle_set(" ".join(map(str, words)).encode(), 1), similarity)
        for words in (left, right)
    )
    assert len(np.intersect1d(*keys))


def test_count_tree_returns_exactly_the_candidates_allowed_by_jaccard_upper_bound():
    texts = [
        apply_random_edits(generate_text(40 + 9 * (seed % 7), seed % 7), seed % 5, seed)
        for seed in range(300)
    ]
    sets = [shingle_set(text.encode(), 2) for text in texts]
    threshold = Fraction(4, 5)
    tree = CountTree(sets)
    vectors = np.stack([group_counts(shingles, tree.bits) for shingles in sets])
    assert len(tree.levels) == 3
    for tokens, vector in zip(sets[:40], vectors):
        is_candidate = 5 * np.minimum(vectors, vector).sum(axis=1) >= 4 * np.maximum(
            vectors, vector
        ).sum(axis=1)
        is_similar = [
            5 * len(np.intersect1d(tokens, other)) >= 4 * len(np.union1d(tokens, other))
            for other in sets
        ]
        candidates = np.sort(tree.candidates(tokens, threshold))
        assert (
            candidates.tolist() == np.flatnonzero(is_candidate).tolist()
            and len(candidates) < len(sets) / 6
        )
        assert (
            tree.verify(tokens, candidates, threshold)[0].tolist()
            == np.flatnonzero(is_similar).tolist()
        )


def test_handles_edge_case_texts_and_pairs_at_threshold(spark):
    words = generate_text(22, 1).split()
    long_text = generate_text(200_000, 2)
    texts = [
        None,
        None,
        "",
        " \n",
        "One",
        "one",
        "one two",
        "ONE\ttwo",
        "É",
        "é",
        "ho ho ho",
        "ho ho ho ho ho",
    ]
    texts += [" ".join(words[:n_words]) for n_words in (22, 20, 17)]
    texts += [
        long_text,
        apply_random_edits(long_text, 3000, 3),
        apply_random_edits(long_text, 9000, 4),
    ]
    documents = add_conflicting_columns(
        make_corpus(spark, texts), "component_id", "node", "keys"
    )
    result = JaccardJoin.of(documents, JoinSettings(3, 0.9)).groups()
    expected = compute_expected_groups(texts, 3, 90)
    assert [root for *_, root in expected] == [
        0,
        1,
        2,
        3,
        4,
        4,
        6,
        6,
        8,
        9,
        10,
        10,
        12,
        12,
        14,
        15,
        15,
        17,
    ]
    assert_rows(result.select("doc_id", "n_shingles", "component_id"), expected)
    assert_extra_columns_preserved(result)


def test_small_cells_preserve_all_links_for_clusters_chains_and_outliers(spark):
    chain_words = generate_text(260, 5).split()
    texts = [
        apply_random_edits(generate_text(100, 6), 1 + seed % 3, seed)
        for seed in range(90)
    ]
    texts += [
        " ".join(chain_words[start : start + 100]) for start in range(0, 160, 8)
    ] + [generate_text(100, 7)] * 30
    join = JaccardJoin.of(
        make_corpus(spark, texts), JoinSettings(cell_sets=8, trial_sets=2)
    )
    assert_rows(
        join.groups().select("doc_id", "n_shingles", "component_id"),
        compute_expected_groups(texts, 5, 80),
    )

    links = brute_force.find_jaccard_pairs(
        [brute_force.shingles(text, 5) for text in texts[:111]], 80
    )
    assert_rows(
        join.links(), [(*pair, similarity) for pair, similarity in links.items()]
    )
    expected_members = [
        (doc_id, min(doc_id, 110), 1 if doc_id < 110 else 30)
        for doc_id in range(len(texts))
    ]
    assert_rows(
        join.members().select("doc_id", "class_id", "n_copies"), expected_members
    )


def test_link_counts_include_exact_and_near_duplicates(spark):
    texts = [
        apply_random_edits(generate_text(100, 8), seed % 4, seed)
        for seed in range(12)
        for _ in range(1 + seed % 3)
    ]
    texts += [generate_text(100, 8)] * 300 + [generate_text(100, 9), None, None, ""]
    links = brute_force.find_jaccard_pairs(
        [brute_force.shingles(text, 5) for text in texts], 80
    )
    degrees = Counter(doc_id for pair in links for doc_id in pair)
    result = JaccardJoin.of(
        add_conflicting_columns(make_corpus(spark, texts), "n_links", "other")
    ).link_counts()
    assert_rows(
        result.select("doc_id", "n_links"),
        [(doc_id, degrees[doc_id]) for doc_id in range(len(texts))],
    )
    assert_extra_columns_preserved(result)


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    row_counts = []
    original_search = JaccardJoin._search

    def spy_search(join, df):
        row_counts.append(df.count())
        return original_search(join, df)

    monkeypatch.setattr(JaccardJoin, "_search", spy_search)
    texts = [apply_random_edits(generate_text(200, 1), 1, seed) for seed in range(2000)]
    assert_rows(
        JaccardJoin.of(make_corpus(spark, texts))
        .groups()
        .select("component_id")
        .distinct(),
        [(0,)],
    )
    assert sum(row_counts) < 12 * len(texts)


@pytest.mark.parametrize(
    "texts", [[], ["a b", "a b", None]], ids=["empty", "repeated rows"]
)
def test_handles_null_ids_and_duplicate_rows(spark, texts):
    join = JaccardJoin.of(
        make_corpus(spark, texts).withColumn("doc_id", lit(None).cast("long"))
    )
    assert_rows(
        join.groups().select("n_shingles", "component_id"),
        [(int(bool(text)), None) for text in texts],
    )
    assert join.links().isEmpty()
    assert_rows(
        join.link_counts().select("n_links"), [(int(bool(text)),) for text in texts]
    )


def test_rejects_zero_similarity_threshold():
    with pytest.raises(InputError):
        JoinSettings(min_similarity=0)
