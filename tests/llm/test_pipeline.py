"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter
from itertools import pairwise

import pytest

import corpus_pipeline
from cohortvalue.llm.frames import materialize_to_storage
from tests.llm.support import (
    assert_extra_columns_preserved,
    benchmark,
    get_broadcast_subplans,
    add_conflicting_columns,
    make_corpus,
    generate_text,
)
from tests.support import assert_rows, recorded_plans

QUESTION = generate_text(30, 100)
OTHER_QUESTION = generate_text(12, 101)
LONG_TEXT = generate_text(5000, 102)
CLEAN_TEXTS = [generate_text(300, seed) for seed in range(12)]
INJECTED_TEXTS = {
    "short": "too short",
    "null": None,
    "refrain": "one more time " * 40,
    "original": LONG_TEXT,
    "copy": LONG_TEXT,
    "near copy": LONG_TEXT + " postscript",
    "leak": f"{generate_text(50, 103)} {QUESTION.upper()} {generate_text(50, 104)}",
    "only a leak": QUESTION,
    "nested leak": " ".join(
        [
            generate_text(50, 105),
            *OTHER_QUESTION.split()[:6],
            QUESTION,
            *OTHER_QUESTION.split()[6:],
        ]
    ),
}


@pytest.fixture(scope="module")
def documents(spark):
    texts = [*CLEAN_TEXTS, *INJECTED_TEXTS.values()]
    return make_corpus(
        spark, texts, [("books", "web", None)[i % 3] for i in range(len(texts))]
    )


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    documents.write.parquet(str(path / "documents.parquet"))
    benchmark(spark, enumerate([QUESTION, OTHER_QUESTION])).write.parquet(
        str(path / "benchmark.parquet")
    )
    return str(path)


@pytest.fixture(scope="module")
def after(spark, documents, folder):
    """Return each stage's output for input with a duplicate row and columns that conflict with operator outputs."""
    conflicting_columns = (
        "kept",
        "fingerprint",
        "contaminated",
        "size",
        "epoch",
        "hops",
    )
    docs = add_conflicting_columns(
        documents.union(documents.limit(1)), *conflicting_columns
    )
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize_to_storage(stage(spark, docs, folder))
    return results


def count_texts(df):
    return Counter(row.text for row in df.collect())


def test_quality_rules_drop_only_low_quality_documents(after):
    dropped = count_texts(after["input"]) - count_texts(after["quality_rules"])
    assert dropped == Counter(
        INJECTED_TEXTS[name] for name in ("short", "null", "refrain")
    )


def test_near_dedup_keeps_one_document_per_duplicate_group(after):
    dropped = count_texts(after["quality_rules"]) - count_texts(
        after["simhash_near_dedup"]
    )
    assert dropped == Counter(
        [CLEAN_TEXTS[0], INJECTED_TEXTS["copy"], INJECTED_TEXTS["near copy"]]
    )


def test_decontamination_removes_benchmark_passages_and_preserves_clean_documents(
    after,
):
    decontaminated_text = INJECTED_TEXTS["leak"].replace(QUESTION.upper(), "")
    assert count_texts(after["benchmark_decontamination"]) == Counter(
        [*CLEAN_TEXTS, LONG_TEXT, decontaminated_text]
    )


def test_mixing_meets_word_budget_and_uses_each_word_at_most_twice(after):
    input_counts, mixed_counts = (
        Counter(
            (row.doc_id, word)
            for row in after[name].collect()
            for word in row.text.split()
        )
        for name in ("benchmark_decontamination", "source_mixing")
    )
    assert (
        mixed_counts.total() == pytest.approx(1.5 * input_counts.total(), abs=1.5)
        and mixed_counts <= input_counts + input_counts
    )


def test_sharding_assigns_every_row_and_matches_end_to_end_run(spark, after, folder):
    assert_rows(
        after["sharding"].drop("shard", "slot"), after["source_mixing"].collect()
    )
    result = corpus_pipeline.run(spark, folder)
    assert_rows(result, after["sharding"].select(*result.columns).collect())
    shard_sizes = Counter(row.shard for row in result.collect())
    assert (
        len(shard_sizes) == 16
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_duplicate_rows_are_rarely_adjacent_after_sharding(spark, folder):
    docs = make_corpus(spark, [generate_text(5, seed) for seed in range(400)])
    rows = corpus_pipeline.assign_training_shards(
        spark, docs.union(docs), folder
    ).collect()
    assignments = sorted((row.shard, row.slot, row.doc_id) for row in rows)
    assert [entry[:2] for entry in assignments] == [
        (shard, slot) for shard in range(16) for slot in range(50)
    ]
    assert sum(first[2] == second[2] for first, second in pairwise(assignments)) < 8


@pytest.mark.parametrize(
    ("stage", "n_left"),
    list(zip(dict(corpus_pipeline.STAGES).values(), (2, 2, 4, None, 4))),
)
def test_stages_handle_duplicate_rows_with_empty_and_very_long_texts(
    spark, folder, stage, n_left
):
    long_text = generate_text(250_000, 106)
    docs = make_corpus(spark, ["", long_text])
    output_texts = [
        row.text for row in stage(spark, docs.union(docs), folder).collect()
    ]
    if n_left is None:
        assert sum(len(text.split()) for text in output_texts) == 750_000
    else:
        assert (
            len(output_texts) == n_left
            and long_text in output_texts
            and set(output_texts) <= {"", long_text}
        )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_preserve_input_schema(after, name):
    assert after[name].dtypes == after["input"].dtypes
    assert after[name].filter("n_chars != length(text)").isEmpty()
    assert_extra_columns_preserved(after[name])


@pytest.mark.parametrize(
    ("stage", "n_left"),
    list(zip(dict(corpus_pipeline.STAGES).values(), (0, 1, 2, 0, 2))),
)
def test_stages_handle_all_null_rows_and_empty_input(
    spark, documents, folder, stage, n_left
):
    null_docs = documents.limit(2).selectExpr(
        *(f"cast(NULL AS {dtype}) AS {name}" for name, dtype in documents.dtypes)
    )
    assert len(stage(spark, null_docs, folder).collect()) == n_left
    assert stage(spark, documents.limit(0), folder).isEmpty()


def test_near_dedup_does_not_broadcast_documents_or_signatures(spark, folder):
    with recorded_plans(spark) as plans:
        rows = corpus_pipeline.drop_near_duplicates(
            spark, make_corpus(spark, CLEAN_TEXTS * 2), folder
        ).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(CLEAN_TEXTS)))
    broadcasts = [subplan for plan in plans for subplan in get_broadcast_subplans(plan)]
    assert broadcasts and not [
        subplan
        for subplan in broadcasts
        if "Generate" in subplan or "FileScan" in subplan
    ]
