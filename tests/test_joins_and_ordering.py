"""Skew-safe joins, running totals and row numbering."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import desc, floor, spark_partition_id

from cohortvalue.functions.frames import create_literal_table
from cohortvalue.models.day0_payer import Day0PayerModel
from cohortvalue.operators import joins, ordering
from cohortvalue.operators.cohorts import SegmentRun
from cohortvalue.operators.joins import Lookup, skew_join
from tests.support import (
    DAY,
    assert_rows,
    get_job_count,
    simulate_executor_loss,
    get_physical_plan,
)

LEFT = (
    [("hot", n) for n in range(120)]
    + [(None, n) for n in range(40)]
    + [("cold", 1)]
    + [("lonely", 2)] * 150
)
RIGHT = (
    [("hot", n) for n in range(90)] + [(None, 7)] * 30 + [("cold", 3), ("unwanted", 4)]
)


@pytest.fixture
def sides(spark):
    return create_literal_table(spark, LEFT, "key string, a int"), create_literal_table(
        spark, RIGHT, "key string, b int"
    )


@pytest.fixture
def no_automatic_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("tiled_keys", [1, 10])
def test_skew_join_returns_each_match_once(sides, how, tiled_keys, monkeypatch):
    monkeypatch.setattr(joins, "MAX_TILED_KEYS", tiled_keys)
    expected = [
        (key, a, b) for key, a in LEFT for right_key, b in RIGHT if key == right_key
    ]
    expected += [("lonely", 2, None)] * 150 * (how == "left")
    assert_rows(skew_join(*sides, ["key"], how, pairs_per_tile=100), expected)


@pytest.mark.parametrize(
    "pairs_per_tile", [100, 100_000], ids=["heavy keys", "no heavy keys"]
)
def test_bucketed_join_avoids_shuffle(spark, sides, monkeypatch, pairs_per_tile):
    monkeypatch.setattr(joins, "PAIRS_PER_TILE", pairs_per_tile)
    tables_before = spark.catalog.listTables()
    joined_df = joins.bucketed_join(*sides, ["key"])
    simulate_executor_loss(spark)
    assert_rows(
        joined_df,
        [(key, a, b) for key, a in LEFT for right_key, b in RIGHT if key == right_key],
    )
    assert (
        "Exchange" not in get_physical_plan(joined_df)
        and spark.catalog.listTables() == tables_before
    )
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id()).collect()
    )
    assert (max(partition_sizes.values()) < 0.25 * partition_sizes.total()) == (
        pairs_per_tile == 100
    )
    assert joins.bucketed_join(sides[0], sides[1].limit(0), ["key"]).isEmpty()


def test_lookup_size_includes_nested_fields_and_needs_no_extra_job(spark):
    nested_df = spark.range(2).selectExpr(
        "id", "array(named_struct('text', repeat('x', 100)), NULL) AS items"
    )
    size_bytes = 2 * (16 + 16 + (32 + 100) + 32)
    jobs_before = get_job_count(spark)
    assert [
        Lookup.of(nested_df, limit).is_small for limit in (size_bytes, size_bytes - 1)
    ] == [True, False]
    assert get_job_count(spark) - jobs_before == 2


def test_skew_join_spreads_hot_key_across_partitions(sides, no_automatic_broadcast):
    joined_df = skew_join(*sides, ["key"], pairs_per_tile=100)
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 0.25 * partition_sizes.total()


def test_lookup_is_broadcast_only_within_size_limit(
    spark, sides, no_automatic_broadcast
):
    names_df = create_literal_table(
        spark, [("hot", "x" * 1000), (None, "never")], "key string, name string"
    )
    small_lookup = Lookup.of(names_df)
    large_lookup = Lookup.of(names_df, max_broadcast_bytes=1000)
    assert "BroadcastHashJoin" in get_physical_plan(
        small_lookup.attach(sides[0], ["key"])
    )
    assert "Broadcast" not in get_physical_plan(large_lookup.attach(sides[0], ["key"]))
    expected = [(key, a, "x" * 1000 if key == "hot" else None) for key, a in LEFT]
    for lookup in (small_lookup, large_lookup):
        assert_rows(lookup.attach(sides[0], ["key"]), expected)


def test_lookup_joins_to_its_source_with_aqe_disabled(spark, inputs):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        run = SegmentRun.of(inputs.signups(), "day0_payer", DAY)
        assert (
            Day0PayerModel().fit(run.training[100]).predict(run.cohort).count()
            == run.cohort.count()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_value_bucket_is_monotonic_across_double_range(spark):
    magnitudes = [
        5e-324,
        1e-300,
        1e-9,
        0.999999,
        1.0,
        1.000001,
        2.0,
        1e18,
        1.7e308,
        float("inf"),
    ]
    values = sorted([0.0, *magnitudes, *(-magnitude for magnitude in magnitudes)])
    df = create_literal_table(spark, [(value,) for value in values], "x double")
    buckets = [row[0] for row in df.select(ordering.value_bucket("x")).collect()]
    assert buckets == sorted(buckets)


def test_running_totals_match_cumulative_sum(spark):
    values = np.sort(np.random.default_rng(1).normal(size=300)).tolist()
    rows = [
        (group, value, index + 1)
        for group in ("a", None)
        for index, value in enumerate(values)
    ]
    df = create_literal_table(spark, rows, "group string, x double, n bigint")
    totals_df = ordering.with_running_totals(df, ["group"], floor("x"), ["x"], ["n"])
    assert_rows(
        totals_df,
        [
            (group, value, n, n * (n - 1) // 2, 300 * 301 // 2)
            for group, value, n in rows
        ],
    )


def test_row_numbers_are_consecutive_and_independent_of_partitioning(
    sides, monkeypatch
):
    monkeypatch.setattr(ordering, "REPEATS_PER_CHUNK", 16)
    numbered_rows = ordering.number_rows(sides[0], ["key"], "number").collect()
    assert_rows([row[:2] for row in numbered_rows], LEFT)
    for key, size in Counter(key for key, _ in LEFT).items():
        assert sorted(row.number for row in numbered_rows if row.key == key) == list(
            range(size)
        )
    assert_rows(
        ordering.number_rows(sides[0].repartition(5), ["key"], "number"), numbered_rows
    )


def test_top_rows_are_limited_before_shuffle(sides):
    top_per_key_df = ordering.get_top_rows(sides[0], [desc("a")], 1, by=["key"])
    assert "Partial" in get_physical_plan(top_per_key_df)
    assert_rows(
        top_per_key_df,
        [("hot", 1, 119), (None, 1, 39), ("cold", 1, 1), ("lonely", 1, 2)],
    )
    top_overall_df = ordering.get_top_rows(sides[0], [desc("a")], 2)
    assert "TakeOrderedAndProject" in get_physical_plan(top_overall_df)
    assert_rows(top_overall_df, [(1, "hot", 119), (2, "hot", 118)])


def test_results_are_unchanged_after_executor_loss(
    spark, sides, no_automatic_broadcast
):
    count_lookup = Lookup.of(sides[1].groupBy("key").count())
    joined_df = skew_join(
        count_lookup.attach(sides[0], ["key"]), sides[1], ["key"], pairs_per_tile=100
    )
    numbered_df = ordering.number_rows(joined_df, ["key"], "number")
    expected = numbered_df.collect()
    simulate_executor_loss(spark)
    assert_rows(numbered_df, expected)
