"""Tests for ranked lexical search, compared with brute-force scoring of every document."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from cohortvalue.errors import InputError
from cohortvalue.llm.kernels.presence_masks import MaskSearch, Saturation, index_texts
from cohortvalue.llm.lexical_search import LexicalIndex
from tests.llm import brute_force
from tests.llm.support import (
    benchmark,
    add_conflicting_columns,
    make_corpus,
    generate_text,
)
from tests.support import assert_rows


@pytest.mark.parametrize(
    ("shard_bytes", "block_queries"),
    [(2**23, 1024), (700, 3)],
    ids=["one shard", "many shards"],
)
def test_search_handles_edge_case_texts_ties_and_long_queries(
    spark, shard_bytes, block_queries
):
    texts = [
        None,
        "",
        "?!",
        "Émile_ZOLA, zola",
        "émile",
        generate_text(200_000, 1),
        *["tie break"] * 25,
    ]
    texts += [generate_text(5 + seed % 40, seed, vocabulary=30) for seed in range(150)]
    items = [
        (1, None),
        (2, ""),
        (3, "unheard"),
        (4, "Tie"),
        (4, "Tie"),
        (4, "Émile"),
        (None, "zola ZOLA w1"),
    ]
    items += [
        (5, generate_text(3000, 2)),
        *((seed, generate_text(6, seed, vocabulary=40)) for seed in range(10, 20)),
    ]
    documents = add_conflicting_columns(
        make_corpus(spark, texts), "score", "rank"
    ).repartition(3)
    index = LexicalIndex.build(documents, shard_bytes=shard_bytes)
    result = index.search(
        add_conflicting_columns(benchmark(spark, items), "query", "terms"),
        block_queries=block_queries,
    )
    assert_rows(result, brute_force.rank_documents(list(enumerate(texts)), items, 10))


def test_persisted_indexes_can_be_merged_and_searched_with_custom_settings(
    spark, tmp_path
):
    texts = [generate_text(30, seed, vocabulary=50) for seed in range(40)]
    items = [(1, generate_text(8, 99, vocabulary=50))]
    documents = make_corpus(spark, texts)
    for predicate in ("doc_id < 20", "doc_id >= 20"):
        LexicalIndex.build(documents.filter(predicate)).shards.write.parquet(
            str(tmp_path), "append"
        )
    result = LexicalIndex.of(spark.read.parquet(str(tmp_path))).search(
        benchmark(spark, items), 3, 12, 40
    )
    assert_rows(
        result,
        brute_force.rank_documents(list(enumerate(texts)), items, 3, k1=12, b=40),
    )


def test_each_shard_is_written_to_its_own_row_group(spark):
    documents = make_corpus(
        spark, [generate_text(30, seed) for seed in range(40)]
    ).coalesce(1)
    (file,) = LexicalIndex.build(documents, shard_bytes=700).shards.inputFiles()
    metadata = pq.read_metadata(file)
    assert metadata.num_row_groups == metadata.num_rows >= 10


def test_mask_search_prunes_most_documents_before_scoring(monkeypatch):
    texts = [
        f"common {generate_text(30, seed)} {'rare words here' * (seed % 100 == 7)}".encode()
        for seed in range(3000)
    ]
    shard = index_texts(texts)
    scored_docs = []
    original_scores = MaskSearch._scores

    def scores_spy(search, rows, weights, documents):
        scored_docs.extend(documents)
        return original_scores(search, rows, weights, documents)

    monkeypatch.setattr(MaskSearch, "_scores", scores_spy)
    terms = pa.array(
        f"rare words here common {generate_text(60, 1)}".encode().split()[:40],
        pa.large_binary(),
    )
    search = MaskSearch(shard, terms, Saturation(3000, int(shard.lengths.sum()), 8, 75))
    weights = np.array([4000] * 3 + [1] + [500] * 36)
    documents, _ = search.best(search.rows, weights, np.zeros(10, np.int64))
    assert np.count_nonzero(documents % 100 == 7) >= 9 and len(scored_docs) < 100


def test_search_handles_duplicate_rows_null_ids_and_empty_input(spark):
    documents = make_corpus(spark, ["a b", "a b", "a b", "c"]).withColumn(
        "doc_id", when(col("doc_id") > 0, 7)
    )
    index = LexicalIndex.build(documents)
    queries = benchmark(spark, [(1, "a")])
    assert_rows(
        index.search(queries).select("rank", "doc_id"), [(1, 7), (2, 7), (3, None)]
    )
    assert index.search(queries.limit(0)).isEmpty()
    for empty_texts in ([], [None, ""]):
        assert (
            LexicalIndex.build(make_corpus(spark, empty_texts))
            .search(queries)
            .isEmpty()
        )
    with pytest.raises(InputError):
        index.search(queries, count=0)


def test_term_present_in_every_document_returns_no_results(spark):
    assert (
        LexicalIndex.build(make_corpus(spark, ["the"] * 600))
        .search(benchmark(spark, [(1, "the")]))
        .isEmpty()
    )
