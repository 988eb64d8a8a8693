"""Tests for SimHash near-duplicate grouping, checked against brute-force pairwise comparison."""

import random
import re
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import count, count_if

from cohortvalue.functions.frames import create_literal_table
from cohortvalue.llm import simhash
from cohortvalue.llm.components import connected_components
from cohortvalue.llm.queries import near_duplicate_groups
from cohortvalue.llm.simhash import (
    group_near_duplicates,
    find_spanning_edges,
    with_fingerprints,
)
from cohortvalue.runtime import checkpoint
from tests.llm import brute_force
from tests.llm.support import (
    assert_extra_columns_preserved,
    get_broadcast_subplans,
    add_conflicting_columns,
    make_corpus,
    generate_text,
    read_rows,
)
from tests.support import assert_rows


def signed(value):
    return value - (value >> 63 << 64)


def flip_random_bits(value, rng, n_bits, bit_positions=range(64)):
    return value ^ sum(1 << bit for bit in rng.sample(bit_positions, n_bits))


def test_groups_match_brute_force_on_sample_corpus(spark, data_dir):
    fingerprints = {
        row["doc_id"]: brute_force.simhash(row["text"])
        for row in read_rows(data_dir, "documents")
    }
    groups = brute_force.group_by_simhash(fingerprints, 4)
    expected = [
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_rows(near_duplicate_groups(spark, data_dir), expected)


def test_fingerprints_match_brute_force_on_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \t",
        "One",
        "one  TWO\nÉé",
        "a b c d",
        "a tie of two shingles",
        "a " * 50,
        generate_text(70_000, 1),
    ]
    rows = with_fingerprints(make_corpus(spark, texts)).orderBy("doc_id").collect()
    assert [row.fingerprint for row in rows] == [
        signed(brute_force.simhash(text)) for text in texts
    ]


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 7])
def test_spanning_edges_yield_same_components_as_brute_force(spark, distance):
    rng = random.Random(distance)
    centers = [rng.getrandbits(64) for _ in range(300)]
    values = {
        *centers,
        *(
            flip_random_bits(center, rng, distance + i % 2)
            for i, center in enumerate(centers)
        ),
    }
    fingerprints = create_literal_table(
        spark, [(signed(value),) for value in values], "fingerprint long"
    )
    edges = [
        (left % 2**64, right % 2**64)
        for left, right in find_spanning_edges(fingerprints, distance).collect()
    ]
    assert brute_force.find_connected_components(
        values, edges
    ) == brute_force.group_by_simhash(dict(zip(values, values)), distance)


def test_dense_cluster_and_chain_are_grouped_without_emitting_all_pairs(spark):
    rng = random.Random(1)
    values = [
        flip_random_bits(2**63 + 5, rng, rng.randrange(5), range(0, 64, 4))
        for _ in range(600)
    ] + [rng.getrandbits(64)]
    for _ in range(40):
        values.append(flip_random_bits(values[-1], rng, 4))
    fingerprints = create_literal_table(
        spark, enumerate(map(signed, values)), "doc_id long, fingerprint long"
    )
    grouped = group_near_duplicates(fingerprints, cell_size=64)
    expected = brute_force.group_by_simhash(dict(enumerate(values)), 4)
    assert_rows(grouped.select("doc_id", "component_id"), expected.items())
    n_pairs = sum(
        (left ^ right).bit_count() <= 4 for left, right in combinations(set(values), 2)
    )
    assert (
        find_spanning_edges(fingerprints.select("fingerprint").distinct(), 4).count()
        < n_pairs / 5
    )


def test_signature_self_join_reuses_shuffle_exchange(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        edges = find_spanning_edges(
            checkpoint(
                spark.range(500).selectExpr("nullif(xxhash64(id), 0) AS fingerprint")
            ),
            4,
        )
        edges.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = (
        edges._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert re.search(r"ReusedExchange \[signature#\w+, (ours|theirs)#\d+L\]", plan)


@pytest.mark.parametrize(
    "summary_bytes", [2**20, 0], ids=["few crowds", "too many crowds to broadcast"]
)
def test_signatures_are_not_broadcast_despite_small_input_size_estimate(
    spark, monkeypatch, summary_bytes
):
    monkeypatch.setattr(simhash, "MAX_SUMMARY_BYTES", summary_bytes)
    rng = random.Random(3)
    values = {flip_random_bits(5, rng, 2, range(20)) for _ in range(60)} | {
        rng.getrandbits(64) for _ in range(60)
    }
    values |= {flip_random_bits(value, rng, 4) for value in values}
    result = find_spanning_edges(
        create_literal_table(
            spark, [(signed(value),) for value in values], "fingerprint long"
        ),
        4,
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not [
        subplan for subplan in get_broadcast_subplans(plan) if "Generate" in subplan
    ]
    edges = [(left % 2**64, right % 2**64) for left, right in result.collect()]
    assert brute_force.find_connected_components(
        values, edges
    ) == brute_force.group_by_simhash(dict(zip(values, values)), 4)


def test_connected_components_handles_paths_stars_self_loops_and_null_endpoints(spark):
    path = random.Random(2).sample(range(100, 130), 30)
    edges = [
        *pairwise(path),
        *((5000, leaf) for leaf in range(1000, 2000)),
        (7, 8),
        (8, 7),
    ]
    roots = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result = connected_components(
        create_literal_table(spark, [*edges, (3, 3), (4, None)], "a long, b long")
    )
    assert_rows(result, [(node, root) for node, root in roots.items() if node != root])


def test_each_group_has_one_representative_with_null_ids_and_duplicate_rows(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (None, "A  B"),
        (9, "a b"),
        (None, "alone"),
        (3, None),
        (2, ""),
    ]
    documents = add_conflicting_columns(
        create_literal_table(spark, rows, "doc_id long, text string"),
        "fingerprint",
        "component_id",
    )
    grouped = group_near_duplicates(with_fingerprints(documents))
    summary = grouped.groupBy("component_id").agg(
        count("*"), count_if("is_representative")
    )
    assert_rows(summary, [(5, 4, 1), (None, 1, 1), (2, 2, 1)])
    assert grouped.filter("is_representative AND NOT doc_id <=> component_id").isEmpty()
    assert_extra_columns_preserved(grouped)
    assert group_near_duplicates(with_fingerprints(make_corpus(spark, []))).isEmpty()
