"""Tests that high-volume days are scored across multiple tasks, even when their signups are stored contiguously."""

import re

from pyspark.sql.functions import col, expr, spark_partition_id

from cohortvalue.columns import FORECASTS
from cohortvalue.operators import cohorts
from cohortvalue.plans import backfill, benchmarks, scoring
from cohortvalue.queries import forecasts
from tests.support import DAY, assert_rows, recorded_plans, write_signups


def find_day_filtered_scans(plans):
    """Count file scans under a ``report_date = DAY`` or ``report_date >= DAY`` filter.

    Matches the Filter node because a scan's own filter list is truncated in the plan output.
    """
    return len(
        re.findall(
            rf"Filter .*report_date#\d+ >?= {DAY}.*\n(?:.*ColumnarToRow\n)?.*FileScan",
            "".join(plans),
        )
    )


def assert_repartitioned_only_if_large(monkeypatch, score_fn):
    def collect_with_partition_count():
        rows = score_fn().select(spark_partition_id(), "user_id", *FORECASTS).collect()
        return [row[1:] for row in rows], len({row[0] for row in rows})

    expected, partitions_before = collect_with_partition_count()
    monkeypatch.setattr(cohorts, "MIN_SCORED_ROWS", 1)
    actual, partitions_after = collect_with_partition_count()
    assert partitions_before == 1 < partitions_after
    assert_rows(actual, expected)


def test_backfill_repartitions_high_volume_day(monkeypatch, inputs):
    runs = backfill._Runs.plan(
        inputs.signups("day0_payer"), None, [DAY], backfill.ModelSettings()
    )
    assert_repartitioned_only_if_large(monkeypatch, lambda: runs.score(DAY))


def test_daily_job_repartitions_high_volume_day(monkeypatch, inputs, few_trees):
    is_payer = expr("is_trial_subscription = 0 AND eur_proceeds_d0 > 0")
    signups = inputs.signups().filter(is_payer | (col("report_date") != DAY))
    assert_repartitioned_only_if_large(
        monkeypatch, lambda: scoring.forecast_day(signups, None, DAY, few_trees).result
    )


def test_high_volume_day_is_scanned_once_for_all_segments(
    spark, monkeypatch, tmp_path, few_trees
):
    signups = write_signups(spark, tmp_path)
    monkeypatch.setattr(cohorts, "MIN_SCORED_ROWS", 6)
    with recorded_plans(spark) as plans:
        scored_df = scoring.forecast_day(signups, None, DAY, few_trees).result
    assert find_day_filtered_scans(plans) == 1
    expected = [
        ("trial", 10.0, 10.0),
        ("day0_payer", 10.0, 20.0),
        ("lag_payer", 10.0, 20.0),
    ]
    assert_rows(scored_df.select("user_type", *FORECASTS), expected * 4)


def test_lag_product_probabilities_repartitions_high_volume_day(
    spark, monkeypatch, tmp_path
):
    write_signups(spark, tmp_path)
    monkeypatch.setattr(cohorts, "MIN_SCORED_ROWS", 2)
    rows = (
        forecasts.lag_product_probabilities(spark, str(tmp_path))
        .select(spark_partition_id(), "*")
        .collect()
    )
    assert len({row[0] for row in rows}) == 2
    assert_rows(
        [row[1:] for row in rows],
        [("u", 8, "yearly", 1.0), ("u", 100, "yearly", 1.0)] * 4,
    )


def test_models_and_base_rates_share_one_scan_of_scoring_day(
    spark, tmp_path, few_trees
):
    signups = write_signups(spark, tmp_path)
    with recorded_plans(spark) as plans:
        errors = benchmarks.compare_with_base_rates(signups, None, DAY, few_trees)
    assert find_day_filtered_scans(plans) == 1
    trained, base_rate = (
        errors.filter(col("method") == name).drop("method")
        for name in ("trained", "base_rate")
    )
    assert trained.count() == 6
    assert_rows(trained, base_rate.collect())
