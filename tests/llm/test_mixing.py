"""Tests for source mixing: per-source targets against a brute-force reference, and token block invariants."""

from collections import Counter
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if, lit, split

from cohortvalue.llm.frames import word_count
from cohortvalue.llm.mixing import (
    MixSettings,
    cycling_weights,
    mix_sources,
    permute_index,
)
from cohortvalue.llm.queries import SOURCE_WEIGHTS, TRAINING_MIX, source_mix
from tests.llm import brute_force
from tests.llm.support import (
    assert_extra_columns_preserved,
    add_conflicting_columns,
    make_corpus,
    read_rows,
)
from tests.support import assert_rows, recorded_plans


def assert_meets_targets(rows, budget=1.5):
    sizes, sampled_tokens = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_tokens[row.source] += row.taken
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((3, 1, 2))
        )
    )
    targets = brute_force.compute_capped_targets(sizes, weights, budget, 2)
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            abs(sampled_tokens[row.source] - row.target) <= 0.5
            and 0 <= row.taken <= 2 * row.size
        )


def test_sample_corpus_mix_meets_targets_without_python_udfs(spark, data_dir):
    with recorded_plans(spark) as plans:
        rows = source_mix(spark, data_dir).collect()
    sizes = [
        (row["doc_id"], len(brute_force.words(row["text"])))
        for row in read_rows(data_dir, "documents")
    ]
    assert_rows([(row.doc_id, row.size) for row in rows], sizes)
    assert_meets_targets(rows)
    assert not any(
        node in plan
        for plan in plans
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )


def test_blocks_match_usage_and_excerpts_and_are_independent_of_partitioning(spark):
    sources = ["big"] * 40 + ["Small", "é", "é", None, None, "wordless", "wordless"]
    texts = [
        " ".join(f"{doc}:{word}" for word in range(7 * doc % 61 + 1))
        for doc in range(45)
    ] + [None, " "]
    documents = make_corpus(spark, texts, sources)
    settings = MixSettings(1.5, block_tokens=16, blocks_per_shard=10)
    mixture = mix_sources(
        add_conflicting_columns(documents, "size", "taken"),
        word_count("text"),
        SOURCE_WEIGHTS,
        settings,
    )
    usage = mixture.usage().cache()
    assert_meets_targets(usage.collect())
    assert_extra_columns_preserved(usage)

    blocks = sorted(mixture.blocks(lambda row: split(row["text"], " ")).collect())
    assert [block[:2] for block in blocks] == [
        divmod(index, 10) for index in range(len(blocks))
    ]
    assert (
        max(
            Counter(
                block.source for block in blocks if len(block.tokens) != 16
            ).values()
        )
        <= 2
    )
    token_counts = Counter(token for block in blocks for token in block.tokens)
    assert set(token_counts.values()) == {1, 2}
    tokens_per_doc = Counter(
        int(token.split(":")[0]) for token in token_counts.elements()
    )
    assert_rows(
        usage.where("taken > 0").select("doc_id", "taken"), tokens_per_doc.items()
    )
    assert (
        Counter(
            word for row in mixture.excerpts().collect() for word in row.text.split()
        )
        == token_counts
    )

    repartitioned_mixture = mix_sources(
        documents.repartition(5), word_count("text"), SOURCE_WEIGHTS, settings
    )
    assert (
        sorted(
            repartitioned_mixture.blocks(lambda row: split(row["text"], " ")).collect()
        )
        == blocks
    )


def test_source_counts_per_shard_have_multinomial_mean_and_variance(spark):
    documents = make_corpus(spark, ["", ""], ["a", "b"])
    settings = MixSettings(block_tokens=1, blocks_per_shard=40)
    slots = mix_sources(documents, lit(8000), cycling_weights((3, 1)), settings).slots
    counts = [
        row[1]
        for row in slots.groupBy("shard").agg(count_if(col("source") == "a")).collect()
    ]
    assert np.mean(counts) == 30 and np.var(counts) == pytest.approx(
        40 * 0.75 * 0.25, rel=0.2
    )


def test_permute_index_yields_a_permutation_for_each_size_and_key(spark):
    indices = spark.range(1, 70).selectExpr(
        "id AS size", "explode(sequence(0, id - 1)) AS index"
    )
    rows = indices.select(
        "*", *(permute_index(col("index"), col("size"), lit(key)) for key in "ab")
    ).collect()
    for column in (2, 3):
        assert sorted((row.size, row[column]) for row in rows) == sorted(
            row[:2] for row in rows
        )
    assert np.mean([len({*row[1:]}) == 3 for row in rows]) > 0.85


def test_mix_handles_duplicate_rows_null_ids_and_budget_exceeding_caps(spark):
    documents = make_corpus(spark, ["a b c"] * 3).withColumn(
        "doc_id", lit(None).cast("long")
    )
    usage = mix_sources(
        documents, word_count("text"), SOURCE_WEIGHTS, MixSettings(budget=5)
    ).usage()
    assert_rows(usage.select("size", "target", "taken"), [(3, 18, 6)] * 3)
    assert (
        mix_sources(make_corpus(spark, []), word_count("text"), SOURCE_WEIGHTS)
        .usage()
        .isEmpty()
    )


def test_mix_meets_targets_with_very_long_document(spark):
    documents = make_corpus(spark, ["word " * 400_000, "a short one"], ["books", "web"])
    assert_meets_targets(
        mix_sources(documents, word_count("text"), SOURCE_WEIGHTS, TRAINING_MIX)
        .usage()
        .collect()
    )
