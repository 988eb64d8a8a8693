"""Tests for the schemas, keys, default dates and invariants of the queries that train models.

These checks do not depend on model accuracy, so every ensemble is limited to two shallow trees.
"""

from datetime import date

import pandas as pd
import pytest

from cohortvalue.columns import FORECASTS
from cohortvalue.functions import labels
from cohortvalue.models.ensemble import Ensemble
from cohortvalue.models.learners import BoostedTrees, RandomForest
from cohortvalue.operators import cohorts
from cohortvalue.operators.pairing import ForecastSides
from cohortvalue.operators.rollup import roll_up
from cohortvalue.plans import trial_tuning
from cohortvalue.queries import forecasts, valuation
from tests.support import DAY, assert_rows, run_and_validate_query

MATURED_DAY = date(2024, 12, 10)
BACKFILL_DAYS = [date(2024, 12, 1), date(2024, 12, 2), DAY]


@pytest.fixture(autouse=True)
def small_ensembles(monkeypatch):
    boosted_estimator = BoostedTrees.binary_estimator
    forest_params = RandomForest._parameters
    first_trees = Ensemble.first_trees
    monkeypatch.setattr(
        BoostedTrees,
        "binary_estimator",
        lambda self: boosted_estimator(self).setMaxIter(2).setMaxDepth(1),
    )
    monkeypatch.setattr(
        RandomForest,
        "_parameters",
        lambda self: forest_params(self) | {"numTrees": 2, "maxDepth": 2},
    )
    monkeypatch.setattr(
        Ensemble, "first_trees", lambda self, count: first_trees(self, min(count, 2))
    )


@pytest.fixture
def run(spark, data_dir):
    return lambda query: pd.DataFrame(
        [row.asDict() for row in run_and_validate_query(spark, query, data_dir)]
    )


@pytest.fixture(scope="module")
def scored_on(inputs):
    """Return a function that selects the signups on the given dates that belong to a segment."""
    signups = cohorts.with_segment(inputs.signups()).dropna(subset=["user_type"])
    return lambda *days: signups.where(signups.report_date.isin(*days))


def values(df, *columns):
    return df[list(columns)].astype(object).where(df.notna(), None).values


@pytest.mark.parametrize(
    "query", [forecasts.trial_conversion_forecast, forecasts.flat_trial_forecast]
)
def test_trial_forecast_equals_conversion_probability_times_value(
    run, scored_on, query
):
    trials = run(query)
    assert_rows(
        scored_on(DAY).where("user_type = 'trial'").select("user_id"),
        values(trials, "user_id"),
    )
    assert trials.conversion_probability.between(0, 1).all()
    for forecast_col in FORECASTS:
        expected = trials.conversion_probability * trials.get("conversion_value", 70)
        assert trials[forecast_col].to_numpy() == pytest.approx(expected)


def test_lag_payer_forecast_equals_probability_weighted_class_values(
    spark, data_dir, run, scored_on
):
    probabilities = run(forecasts.lag_product_probabilities)
    predictions = run(forecasts.lag_payer_forecast)
    class_values = valuation.lag_class_values(spark, data_dir).toPandas()
    assert_rows(
        scored_on(DAY).where("user_type = 'lag_payer'").select("user_id"),
        values(predictions, "user_id"),
    )
    assert (
        len(probabilities)
        == len(probabilities.merge(class_values))
        == len(predictions) * len(class_values)
    )
    assert probabilities.groupby(
        "horizon"
    ).probability.sum().to_numpy() == pytest.approx(len(predictions))
    d8_df = probabilities.merge(class_values).query("horizon == 8")
    assert (d8_df.probability * d8_df.class_value).sum() == pytest.approx(
        predictions.expected_proceeds_d8.sum()
    )
    assert (
        predictions.expected_proceeds_d8 <= predictions.expected_proceeds_d100
    ).all()


@pytest.mark.parametrize(
    ("query", "days"),
    [
        (forecasts.daily_proceeds_scoring, [DAY]),
        (forecasts.matured_day_scoring_export, [MATURED_DAY]),
        (forecasts.multi_date_backfill, BACKFILL_DAYS),
    ],
)
def test_every_signup_in_a_segment_is_scored_once(run, scored_on, query, days):
    predictions = run(query)
    expected = scored_on(*days).select("report_date", "user_id", "user_type")
    assert_rows(expected, values(predictions, "inference_date", "user_id", "user_type"))
    assert predictions.query(
        "expected_proceeds_d8 < 0 or expected_proceeds_d8 > expected_proceeds_d100"
    ).empty


def test_adgroup_forecast_aggregates_daily_signups(run, scored_on):
    totals = run(forecasts.daily_adgroup_forecast)
    expected = roll_up(scored_on(DAY))
    assert_rows(expected, values(totals, *expected.columns))
    paid_adgroups = totals[totals.total_spend != 0]
    assert paid_adgroups.exp_roi_d100.to_numpy() == pytest.approx(
        paid_adgroups.expected_proceeds_d100 / paid_adgroups.total_spend
    )


def test_monthly_report_includes_all_segments_at_every_aggregation_level(
    run, scored_on
):
    report = run(forecasts.monthly_backfill_report)
    signups = scored_on(*(date(2024, month, 1) for month in range(2, 6)))
    for level, keys in (("date", []), ("channel", ["channel_group"])):
        expected = roll_up(signups, ["report_date", *keys]).select(
            "report_date", "total_users", "eur_proceeds_d100"
        )
        assert_rows(
            expected,
            values(
                report[report.level == level],
                "inference_date",
                "total_users",
                "eur_proceeds_d100",
            ),
        )
    users_by_level = report.groupby("level").total_users.sum()
    assert users_by_level["country_group"] == users_by_level["date"]


def test_models_and_base_rates_are_compared_on_matured_day(run, scored_on):
    metrics = run(forecasts.models_against_base_rates)
    assert len(metrics) == 12 and (metrics.rmse >= metrics.mae).all()
    expected_counts = (
        scored_on(MATURED_DAY)
        .dropna(subset=["eur_proceeds_d8"])
        .groupBy("user_type")
        .count()
    )
    assert_rows(
        expected_counts,
        values(
            metrics.query("horizon == 8 and method == 'trained'"),
            "user_type",
            "n_scored",
        ),
    )


def test_backfill_is_joined_with_incumbent_forecast(run, scored_on, inputs):
    pairs = run(forecasts.backfill_evaluation)
    rollup = roll_up(
        scored_on(*BACKFILL_DAYS).selectExpr("*", "0D AS expected_proceeds_d8")
    )
    sides = ForecastSides.of(rollup, inputs.incumbent())
    expected = (
        sides.cleaned()
        .pairs()
        .select(
            "report_date", "adgroup_id", "signups_new", "actual_new", "forecast_prod"
        )
    )
    assert set(pairs.key_set) == {"adgroup"}
    assert_rows(expected, values(pairs, *expected.columns))
    assert pairs.query("forecast_new != 0 and forecast_new < 1").empty
    assert pairs.abs_error_new.to_numpy() == pytest.approx(
        (pairs.forecast_new - pairs.actual_new).abs()
    )
    assert (
        (pairs.better_model == "new") == (pairs.abs_error_new < pairs.abs_error_prod)
    ).all()


def test_boosted_validation_class_counts_sum_to_test_set_size(run, inputs):
    class_counts = run(forecasts.boosted_lag_validation)
    lag_payers = cohorts.filter_segment(inputs.signups(), "lag_payer")
    for horizon, start, end in (
        (8, "2024-12-24", "2025-03-11"),
        (100, "2024-09-23", "2024-12-09"),
    ):
        horizon_df = class_counts[class_counts.horizon == horizon]
        test_df = lag_payers.where(lag_payers.report_date.between(start, end))
        purchase_counts = test_df.groupBy(labels.purchase_class(horizon)).count()
        assert_rows(
            purchase_counts,
            values(horizon_df[horizon_df.n_actual > 0], "class_name", "n_actual"),
        )
        assert set(horizon_df.n_test) == {
            horizon_df.n_actual.sum()
        } and horizon_df.expected_count.sum() == pytest.approx(
            horizon_df.n_actual.sum()
        )


def test_calibration_deciles_cover_test_set_without_overlap(run, inputs):
    deciles = run(forecasts.lag_probability_calibration)
    lag_payers = cohorts.filter_segment(inputs.signups(), "lag_payer")
    for horizon, start, end in (
        (8, "2024-12-24", "2025-03-11"),
        (100, "2024-09-23", "2024-12-09"),
    ):
        horizon_df = deciles[deciles.horizon == horizon]
        test_df = lag_payers.where(lag_payers.report_date.between(start, end))
        n_buyers = test_df.where(
            labels.purchase_class(horizon) != "no_purchase"
        ).count()
        assert sorted(horizon_df.decile) == list(range(1, 11)) and {
            horizon_df.n_rows.sum(),
            *horizon_df.n_test,
        } == {test_df.count()}
        assert {horizon_df.n_buyers.sum(), *horizon_df.n_test_buyers} == {n_buyers}
        non_empty_df = horizon_df.dropna().sort_values("decile")
        assert (
            non_empty_df.max_probability.to_numpy()[:-1]
            < non_empty_df.min_probability.to_numpy()[1:]
        ).all()


def test_saved_models_are_evaluated_from_first_to_last_matured_week(run):
    weekly_metrics = run(forecasts.saved_model_ageing)
    age_ranges = weekly_metrics.groupby(["horizon", "user_type"]).age_weeks.agg(
        ["min", "max"]
    )
    assert age_ranges.to_numpy().tolist() == [[0, 31]] * 3 + [[0, 18]] * 3
    assert (weekly_metrics.rmse >= weekly_metrics.mae).all() and (
        weekly_metrics.expected_proceeds >= 0
    ).all()


def test_successive_halving_starts_from_full_grid_for_both_families(run):
    rungs = run(forecasts.model_family_halving)
    assert rungs.groupby(["family", "rung"]).is_dropped.agg(
        ["size", "sum"]
    ).to_numpy().tolist() == [[size, size - size // 3] for size in (27, 9, 3) * 2]
    assert rungs[rungs.is_best].test_f1.tolist() == [rungs.test_f1.max()]


def test_sweep_changes_one_parameter_at_a_time(run):
    ranking = run(forecasts.trial_parameter_sweep)
    n_changed_params = (
        ranking[list(trial_tuning.PARAMETER_GRID)] != [50, 3, 0.1, 0.6, 0.6]
    ).sum(axis=1)
    assert sorted(n_changed_params) == [0] + [1] * 10 and set(ranking.n_dates) == {1}
    assert ranking.sort_values("rank_rmse").rmse.is_monotonic_increasing


def test_screening_selects_one_best_model_family(run):
    scores = run(forecasts.model_family_screening)
    assert sorted(scores.family) == ["boosted_trees", "random_forest"]
    assert scores[scores.is_best].f1.tolist() == [scores.f1.max()]
