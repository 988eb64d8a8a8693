"""Test benchmark decontamination against brute-force n-gram lookup."""

import hashlib

import pytest

from cohortvalue.llm import decontamination
from cohortvalue.llm.decontamination import SearchSettings, decontaminate
from cohortvalue.llm.kernels.fm_index import FMIndex
from cohortvalue.llm.queries import benchmark_contamination, read_table
from cohortvalue.llm.tasks import read_distributed_batches
from tests.llm import brute_force
from tests.llm.support import (
    assert_extra_columns_preserved,
    benchmark,
    add_conflicting_columns,
    make_corpus,
    generate_text,
    read_rows,
)
from tests.support import assert_rows, get_physical_plan, recorded_plans


def test_sample_contamination_matches_brute_force_without_shuffle(spark, data_dir):
    documents = read_rows(data_dir, "documents")
    items = read_rows(data_dir, "benchmark")
    reference = brute_force.measure_contamination(
        [row["text"] for row in documents], [row.values() for row in items], 10
    )
    expected = [
        (
            row["doc_id"],
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for row, (n_words, n_hit, ids) in zip(documents, reference)
    ]
    result = benchmark_contamination(spark, data_dir)
    assert any(row[-1] for row in expected) and "Exchange" not in get_physical_plan(
        result
    )
    assert_rows(result, expected)


@pytest.mark.parametrize(
    "settings",
    [
        SearchSettings(4),
        SearchSettings(4, shard_bytes=300, sample_rate=3, block_bytes=150),
    ],
    ids=["one shard", "many shards and blocks"],
)
def test_handles_edge_case_texts_and_benchmark_items(spark, settings):
    items = [
        (2, "One, two"),
        (10, "one two"),
        (10, "one two"),
        (3, None),
        (4, "?!"),
        (None, "Émile"),
        (5, "a b c d e"),
    ]
    items += [(seed, generate_text(9, seed, vocabulary=3)) for seed in range(20, 24)]
    texts = [
        None,
        "",
        "...",
        "ONE-two_one",
        "ends with one",
        "two starts",
        "émile Émile",
        "a b c",
        "b c d e a b c d",
    ]
    texts += [generate_text(60, seed, vocabulary=3) for seed in range(6)] * 2 + [
        generate_text(400_000, 9) + " one two"
    ]
    result = decontaminate(
        make_corpus(spark, texts).coalesce(2), benchmark(spark, items), settings
    )
    actual = sorted(
        result.select("doc_id", "n_words", "n_hit", "item_ids", "clean_text").collect()
    )
    assert [row[1:4] for row in actual] == brute_force.measure_contamination(
        texts, items, 4
    )
    assert all(
        len(brute_force.tokenize_for_search(row.clean_text)) == row.n_words - row.n_hit
        for row in actual
    )


def test_multi_block_benchmark_uses_one_scan_and_one_index_per_shard(
    spark, data_dir, monkeypatch
):
    documents, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    settings = SearchSettings(block_bytes=500)
    index_calls = []
    with recorded_plans(spark) as plans:
        actual = decontaminate(documents, items, settings).collect()
    assert sum(plan.count("FileScan parquet [doc_id") for plan in plans) == 1
    assert_rows(actual, decontaminate(documents, items).collect())

    files = decontamination._distribute_benchmark(items, settings)
    monkeypatch.setattr(
        decontamination,
        "FMIndex",
        lambda *args: index_calls.append(args) or FMIndex(*args),
    )
    decontamination._search_shard([b"one shard"], files, settings)
    assert len(index_calls) == 1 and len(list(read_distributed_batches(files, 1))) > 10


def test_merges_and_removes_contaminated_spans(spark):
    documents = add_conflicting_columns(
        make_corpus(spark, ["é: Red fox, blue sky! Then red fox.", "no fox", None]),
        "spans",
        "n_hit",
    )
    result = decontaminate(
        documents, benchmark(spark, [(1, "red fox"), (2, "blue sky")])
    )
    actual = [
        ([tuple(span) for span in row.spans], row.clean_text)
        for row in sorted(result.collect())
    ]
    assert actual == [
        ([(1, 5, 4, 21), (6, 8, 28, 35)], "é: ! Then ."),
        ([], "no fox"),
        ([], None),
    ]
    assert_extra_columns_preserved(result)


def test_handles_empty_benchmark_and_empty_corpus(spark):
    result = decontaminate(make_corpus(spark, ["some text"]), benchmark(spark, []))
    assert_rows(
        result.select("n_words", "contaminated", "clean_text"),
        [(2, False, "some text")],
    )
    assert decontaminate(
        make_corpus(spark, []), benchmark(spark, [(1, "some text")])
    ).isEmpty()
