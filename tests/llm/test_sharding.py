"""Tests for consistent hash ring invariants: balanced load, overflow only past full shards, and low data movement."""

import zlib
from bisect import bisect_left
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, nullif, shiftrightunsigned, xxhash64

from cohortvalue.errors import InputError
from cohortvalue.llm.queries import ring_sharding
from cohortvalue.llm.sharding import ConsistentHashRing, assign_shards, write_shards
from tests.llm.support import (
    assert_extra_columns_preserved,
    add_conflicting_columns,
    make_corpus,
    read_rows,
)
from tests.support import assert_rows


def count_rows_per_shard(rows):
    """Return the row count per shard, asserting that each shard's slots are contiguous from zero."""
    counts = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected
    return counts


def test_sample_corpus_shards_are_balanced_and_colocate_duplicates(spark, data_dir):
    rows = ring_sharding(spark, data_dir).collect()
    contents = {
        row["doc_id"]: row["text"].encode() for row in read_rows(data_dir, "documents")
    }
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content), "rows")
        for doc_id, content in contents.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    counts = count_rows_per_shard(rows)
    assert (
        set(counts) == set(range(16))
        and max(counts.values()) - min(counts.values()) <= 1
    )
    assert (
        len({(contents[row.doc_id], row.shard) for row in rows})
        <= len(set(contents.values())) + 16
    )


def test_shard_assignment_matches_sequential_ring_traversal(spark):
    documents = make_corpus(
        spark, [f"text {i % 70}" for i in range(100)] + ["hot"] * 40
    )
    ring = ConsistentHashRing(6, 3)
    positions = documents.select(
        shiftrightunsigned(xxhash64("text"), 1), "doc_id"
    ).collect()
    pending = sorted(
        (bisect_left(ring.nodes, (pos, 0)) % len(ring.nodes), pos, doc_id)
        for pos, doc_id in positions
    )
    shards = [[] for _ in range(6)]
    capacities = [24, 24, 23, 23, 23, 23]
    expected = {}
    for hops in range(len(ring.nodes)):
        for start_node, _, doc_id in pending:
            _, shard = ring.nodes[(start_node + hops) % len(ring.nodes)]
            if doc_id not in expected and len(shards[shard]) < capacities[shard]:
                expected[doc_id] = (doc_id, shard, len(shards[shard]), hops)
                shards[shard].append(doc_id)
    assert_rows(
        assign_shards(documents, ring).select("doc_id", "shard", "slot", "hops"),
        expected.values(),
    )


@pytest.mark.parametrize("slack", [0.0, 0.25])
def test_hot_key_overflows_clockwise_past_full_shards_only(spark, slack):
    ring = ConsistentHashRing(shards=5, virtual_nodes=8, slack=slack)
    documents = spark.range(3001).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, NULL, string(id)) AS text"
    )
    rows = assign_shards(
        documents.withColumn("place", shiftrightunsigned(xxhash64("text"), 1)), ring
    ).collect()
    counts = count_rows_per_shard(rows)
    capacities = ring.capacities(3001)
    assert len(rows) == 3001 and all(
        counts[shard] <= capacity for shard, capacity in enumerate(capacities)
    )
    for row in rows:
        start_node = bisect_left(ring.nodes, (row.place, 0))
        *skipped_shards, final_shard = (
            ring.nodes[(start_node + hop) % len(ring.nodes)][1]
            for hop in range(row.hops + 1)
        )
        assert final_shard == row.shard and all(
            counts[shard] == capacities[shard] for shard in skipped_shards
        )

    repartitioned = assign_shards(documents.repartition(3), ring)
    assert_rows(
        repartitioned.select("doc_id", "shard", "slot"),
        [(row.doc_id, row.shard, row.slot) for row in rows],
    )


@pytest.mark.parametrize(("slack", "most_moved"), [(0.0, 0.15), (0.5, 0.08)])
def test_adding_a_shard_reassigns_few_rows(spark, slack, most_moved):
    documents = spark.range(8000).selectExpr("id AS doc_id", "string(id) AS text")
    shards_by_doc = defaultdict(set)
    for n_shards in (16, 17):
        for row in assign_shards(
            documents, ConsistentHashRing(n_shards, slack=slack)
        ).collect():
            shards_by_doc[row.doc_id].add(row.shard)
    reassigned = [shards for shards in shards_by_doc.values() if len(shards) == 2]
    assert len(reassigned) < most_moved * len(shards_by_doc)
    assert not slack or all(16 in shards for shards in reassigned)


def test_edge_case_rows_are_sharded_and_written(spark, tmp_path):
    documents = make_corpus(spark, [None, "", "x" * 2_000_000]).withColumn(
        "doc_id", nullif("doc_id", lit(1))
    )
    sharded = assign_shards(
        add_conflicting_columns(documents.union(documents), "shard", "slot")
    )
    assert list(count_rows_per_shard(sharded.collect()).values()) == [1] * 6
    assert_extra_columns_preserved(sharded)
    write_shards(sharded, str(tmp_path / "shards"))
    assert len(list((tmp_path / "shards").glob("shard=*/*.parquet"))) == 6
    assert assign_shards(make_corpus(spark, [])).isEmpty()
    with pytest.raises(InputError):
        ConsistentHashRing(shards=0)
