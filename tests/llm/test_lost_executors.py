"""Tests that operators with a shuffle return the same rows after all executor state is lost."""

import pytest

import corpus_pipeline
from cohortvalue.llm import queries
from tests.support import assert_rows, simulate_executor_loss

SHUFFLE_QUERIES = (
    queries.ring_sharding,
    queries.repeat_removal,
    queries.archive_round_trip,
    queries.source_mix,
    queries.near_duplicate_groups,
    queries.jaccard_groups,
    queries.ranked_search,
    corpus_pipeline.run,
)


@pytest.mark.parametrize("query", SHUFFLE_QUERIES)
def test_results_are_unchanged_after_executor_loss(spark, data_root, query):
    result = query(spark, f"{data_root}/sf0.001")
    expected = result.collect()
    simulate_executor_loss(spark)
    assert_rows(result, expected)
