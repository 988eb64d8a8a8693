"""Tests for segmentation, date windows and time-series folds."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cohortvalue.errors import InputError
from cohortvalue.functions.dates import as_date, date_range, sample_dates
from cohortvalue.operators import cohorts
from cohortvalue.plans.benchmarks import backtest_ratio_baseline
from cohortvalue.plans.exploration import profile_cohorts
from cohortvalue.queries import expand_sql, load_sql
from cohortvalue.queries.signups import rolling_time_folds, time_fold_rows
from cohortvalue.sources.readers import Inputs
from tests.support import (
    DAY,
    assert_matches_sql,
    assert_rows,
    days_ago,
    get_physical_plan,
    make_signups,
)


@pytest.fixture(scope="module")
def one_a_day(spark):
    return make_signups(
        spark,
        [{"report_date": days_ago(age)} for age in range(-5, 400)],
        is_trial_subscription=1,
    )


def span(df, *group_columns):
    return df.groupBy(*group_columns).agg(F.min("report_date"), F.max("report_date"))


def test_segment_is_null_for_invalid_rows(spark):
    cases = [
        (1, 5.0, "trial"),
        (0, 5.0, "day0_payer"),
        (0, 0.0, "lag_payer"),
        (1, None, "trial"),
    ]
    cases += [
        (0, -1.0, None),
        (0, None, None),
        (0, float("nan"), None),
        (None, 0.0, None),
        (2, 5.0, None),
    ]
    signups = make_signups(
        spark,
        [
            {"is_trial_subscription": flag, "eur_proceeds_d0": d0}
            for flag, d0, _ in cases
        ],
    )
    assert [row.user_type for row in cohorts.with_segment(signups).collect()] == [
        case[2] for case in cases
    ]


def test_proceeds_d0_takes_precedence_over_eur_proceeds_d0(spark):
    signups = make_signups(
        spark, [{"is_trial_subscription": 0, "eur_proceeds_d0": 0.0}]
    )
    assert (
        cohorts.with_segment(signups.withColumn("proceeds_d0", lit(3.0)))
        .first()
        .user_type
        == "day0_payer"
    )


def test_date_window_boundaries(one_a_day):
    assert_rows(
        span(cohorts.split_by_role(one_a_day, "2025-01-01", window_days=30), "role"),
        [
            ("inference", DAY, DAY),
            ("train_d8", days_ago(38), days_ago(9)),
            ("train_d100", days_ago(130), days_ago(101)),
        ],
    )
    assert_rows(
        span(cohorts.filter_matured(one_a_day, DAY, 8)), [(days_ago(365), days_ago(8))]
    )
    assert_rows(span(cohorts.filter_recent(one_a_day, DAY)), [(days_ago(365), DAY)])


def test_window_sizes_include_every_date_and_segment(one_a_day):
    sizes = cohorts.compute_window_sizes(one_a_day, [days_ago(395), DAY, days_ago(-30)])
    assert sizes.count() == 12
    assert_rows(
        sizes.filter("user_type = 'trial'").drop("user_type"),
        [
            (days_ago(395), 1, 0, 0, False),
            (DAY, 1, 180, 180, True),
            (days_ago(-30), 0, 164, 180, False),
        ],
    )


def test_date_windows_prune_partitions(spark, tmp_path):
    signups = make_signups(
        spark, [{"report_date": days_ago(age)} for age in (0, 20, 300)]
    )
    signups.write.partitionBy("report_date").parquet(str(tmp_path / "signups.parquet"))
    run = cohorts.SegmentRun.cut(Inputs(spark, str(tmp_path)).signups(), "trial", DAY)
    plan = get_physical_plan(run.training[8].select("user_id"))
    assert "2024-06-27" in next(
        line for line in plan.splitlines() if line.startswith("PartitionFilters")
    )
    assert "EqualTo(is_trial_subscription,1)" in plan
    assert "ReadSchema: struct<user_id:string,is_trial_subscription:int>" in plan


def test_fold_layout_matches_range_join(spark, data_dir):
    statement = """
        WITH trials AS (SELECT report_date, eur_proceeds_d8 > 0 AS hit FROM $clean_signups WHERE user_type = 'trial')
        SELECT test_start,
               count(*) FILTER (test_start - report_date BETWEEN 10 AND 189) AS n_train,
               count(*) FILTER (test_start - report_date BETWEEN 10 AND 189 AND hit) AS n_train_converted,
               count(*) FILTER (report_date - test_start IN (0, 1)) AS n_test,
               count(*) FILTER (report_date - test_start IN (0, 1) AND hit) AS n_test_converted,
               n_train_converted / nullif(n_train, 0) AS train_rate, n_test_converted / nullif(n_test, 0) AS test_rate
        FROM (SELECT max(report_date) - unnest(range(10, 99))::INT AS test_start FROM trials), trials
        GROUP BY test_start
    """
    assert_matches_sql(
        rolling_time_folds(spark, data_dir).drop("is_chosen"),
        expand_sql(statement),
        data_dir,
    )


def test_sampled_fold_row_counts_match_layout(spark, data_dir):
    sampled_folds = rolling_time_folds(spark, data_dir).filter("is_chosen").collect()
    assert len(sampled_folds) == 5
    expected = [
        (fold.test_start, role, fold[f"n_{role}"])
        for fold in sampled_folds
        for role in ("train", "test")
    ]
    assert_rows(
        time_fold_rows(spark, data_dir).groupBy("test_start", "role").count(), expected
    )


def test_empty_table_produces_no_folds_or_training_sets(spark):
    empty_df = make_signups(spark, [])
    folds = cohorts.TimeSeriesFolds()
    assert folds.layout(empty_df).isEmpty() and folds.rows(empty_df).isEmpty()
    assert cohorts.select_latest_training_sets(empty_df).isEmpty()


def test_run_date_helpers():
    assert as_date(datetime(2025, 1, 1, 13, 30)) == as_date("2025-01-01") == DAY
    assert date_range("2024-01-01", "2024-03-01", 30) == [
        date(2024, 1, 1),
        date(2024, 1, 31),
        date(2024, 3, 1),
    ]
    january = date_range("2024-01-01", "2024-01-31")
    assert (
        sample_dates(january, 5, seed=1)
        == sample_dates(january[::-1], 5, seed=1)
        != sample_dates(january, 5, seed=2)
    )
    for invalid_call in (
        lambda: as_date("01.02.2025"),
        lambda: date_range(DAY, DAY, 0),
        lambda: sample_dates([DAY], 2, 1),
    ):
        with pytest.raises(InputError):
            invalid_call()


def test_ratio_backtest_excludes_signups_after_as_of_date(inputs):
    as_of = date(2024, 10, 1)
    signups = inputs.signups()
    result = backtest_ratio_baseline(signups, as_of).result.collect()
    assert (as_of - result[0].inference_date).days >= 100
    assert_rows(
        backtest_ratio_baseline(
            signups.filter(col("report_date") <= as_of), as_of
        ).result,
        result,
    )


def test_training_sets_support_custom_date_column(one_a_day):
    actual = cohorts.select_latest_training_sets(
        one_a_day.withColumnRenamed("report_date", "joined"), date_column="joined"
    )
    assert_rows(actual, cohorts.select_latest_training_sets(one_a_day).collect())


def test_profile_reports_from_shared_aggregates_match_standalone_queries(
    inputs, data_dir
):
    reports = profile_cohorts(inputs.signups(), "2025-03-20").reports
    query_names = {
        "Segments of the matured sets": "matured_segment_mix",
        "Product ratios": "product_ratio_report",
        "Top marketing groups": "top_marketing_groups",
        "Purchase delays of late payers": "purchase_delay_summary",
    }
    for title, name in query_names.items():
        assert_matches_sql(reports[title], load_sql(name), data_dir)
