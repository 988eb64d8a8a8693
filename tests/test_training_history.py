"""Tests that sliding-window statistics match a separate fit per run date and require only one scan."""

from dataclasses import astuple

import numpy as np
import pytest
from pyspark.sql.functions import col

from cohortvalue.columns import COUNTRY_GROUP
from cohortvalue.errors import InputError
from cohortvalue.functions.dates import AgeWindow, date_range
from cohortvalue.functions.frames import create_literal_table
from cohortvalue.operators import cohorts, features, sliding
from cohortvalue.operators.features import FeatureEncoder
from cohortvalue.operators.geo import CountryGroups
from cohortvalue.operators.profiling import compute_value_shares
from cohortvalue.operators.training_history import CLASSIFIERS, DailyCounts
from cohortvalue.plans.backfill import fit_encoder_history
from tests.support import (
    DAY,
    assert_rows,
    days_ago,
    simulate_executor_loss,
    recorded_plans,
)


def test_sliding_statistics_match_numpy_per_window(spark, monkeypatch):
    monkeypatch.setattr(sliding, "MAX_SORTED_ENTRIES", 3)
    rng = np.random.default_rng(2)
    window = AgeWindow(3, 22)
    samples = {
        "wide": rng.standard_cauchy(400) * 1e3,
        "narrow": 1e6 + rng.random(400) * 1e-3,
        "tied": rng.integers(-1, 2, 400).astype(float),
        "sparse": np.where(rng.random(400) < 0.98, np.nan, rng.random(400)),
        "one giant": np.r_[1e18, rng.random(399)],
    }
    ages = np.r_[59, rng.integers(60, size=399)]
    counts = rng.integers(1, 4, 400)
    run_ages = [90, 56, 40, 39, 38, 20, 0, -21, -22]
    rows, expected = [], []
    for name, values in samples.items():
        entries = zip(ages.tolist(), values.tolist(), counts.tolist())
        rows += [
            (name, days_ago(age), None if np.isnan(value) else value, n)
            for age, value, n in entries
        ]
        for run_age in run_ages:
            in_window = np.repeat(
                values, counts * (ages - run_age >= 3) * (ages - run_age <= 22)
            )
            non_null = in_window[~np.isnan(in_window)]
            mean_median = (
                (non_null.mean(), np.median(non_null))
                if len(non_null)
                else (None, None)
            )
            std = non_null.std(ddof=1) if len(non_null) > 1 else None
            expected += [
                (
                    name,
                    days_ago(run_age),
                    len(in_window),
                    len(non_null),
                    std,
                    *mean_median,
                )
            ] * bool(len(in_window))

    calendar = sliding.RunCalendar([days_ago(age) for age in run_ages])
    join_keys = ["name", "run"]
    daily_df = create_literal_table(
        spark, rows, "name string, report_date date, value double, n long"
    )
    windowed_df = daily_df.withColumns(calendar.served(window)).filter(
        "first_run < stop_run"
    )
    stats_df = sliding.sliding_counts(windowed_df, ["name"]).join(
        sliding.sliding_moments(windowed_df, ["name"]), join_keys, "full"
    )
    stats_df = calendar.dated(
        stats_df.join(sliding.sliding_medians(windowed_df, ["name"]), join_keys, "full")
    )
    assert_rows(
        stats_df.select(
            "name", "inference_date", "n", "n_values", "std", "mean", "median"
        ),
        expected,
    )
    assert_rows(
        stats_df.select("name", "median"),
        [(row[0], row[-1]) for row in expected],
        tolerance=1e-15,
    )


def test_tiers_and_encoders_for_month_of_runs_are_fitted_in_one_scan(spark, inputs):
    signups = inputs.signups()
    run_dates = date_range(days_ago(29), DAY)
    with recorded_plans(spark) as plans:
        history = fit_encoder_history(signups, first=run_dates[0], last=DAY)
    assert sum(plan.count("FileScan") for plan in plans) == 1
    assert len(history.summaries) == len(run_dates) * len(CLASSIFIERS)

    simulate_executor_loss(spark)
    for day in (run_dates[0], DAY):
        run_stats = history.on(day)
        groups = CountryGroups.learn(signups, day)
        assert_rows(run_stats.groups.tiers.table, groups.tiers.table.collect())
        for model in CLASSIFIERS.values():
            training_df = cohorts.SegmentRun.cut(
                groups.assign(signups), model.segment, day
            ).training[model.horizon]
            actual = run_stats.encoders[model.segment][model.horizon]
            expected = FeatureEncoder.fit(training_df, model.features)
            assert actual.categorical == expected.categorical
            assert_rows(
                map(astuple, actual.numeric),
                map(astuple, expected.numeric),
                tolerance=1e-10,
            )
            assert_rows(actual.vocabulary.table, expected.vocabulary.table.collect())


def test_encoder_history_is_unaffected_by_later_signups_and_other_run_dates(inputs):
    signups = inputs.signups()
    single_run_df = fit_encoder_history(
        signups.filter(col("report_date") <= days_ago(40)), [days_ago(40)]
    ).table()
    multi_run_history = fit_encoder_history(
        signups, [days_ago(2000), days_ago(40), DAY]
    )
    assert_rows(
        multi_run_history.table().filter(col("inference_date") < DAY),
        single_run_df.collect(),
    )
    assert multi_run_history.on(days_ago(2000)).encoders == {}


def test_daily_counts_provide_window_sizes_and_group_shares(inputs):
    signups = inputs.signups().drop("clicks")
    counts = DailyCounts.scan(signups, [DAY])
    assert_rows(counts.sizes, cohorts.compute_window_sizes(signups, [DAY]).collect())
    signups_with_role = cohorts.split_by_role(
        CountryGroups.learn(signups, DAY).assign(signups), DAY
    )
    assert_rows(
        counts.group_shares(DAY),
        compute_value_shares(signups_with_role, COUNTRY_GROUP, ["role"]).collect(),
    )
    assert counts.statistics(["day0_payer"])(DAY).encoders == {}
    with pytest.raises(InputError, match="clicks"):
        counts.statistics(["trial"])


def test_high_cardinality_vocabulary_is_indexed_in_parallel(spark):
    names_df = spark.range(1_000_001).selectExpr(
        "lpad(if(id = 1000000, 77, id), 7, '0') AS name"
    )
    with recorded_plans(spark) as plans:
        vocabulary = features.build_category_vocabulary(names_df, ["name"])
        checks = (
            "count(*)",
            "count_if(position = int(category))",
            "max_by(category, is_fill)",
            "count_if(is_fill)",
        )
        assert_rows(
            vocabulary.selectExpr(*checks), [(1_000_000, 1_000_000, "0000077", 1)]
        )
    assert any("rangepartitioning(feature" in plan for plan in plans)
    assert not any("row_number" in plan for plan in plans)
