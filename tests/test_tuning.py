"""Tests for the hyperparameter grid search and the jobs that use it."""

from datetime import date
from itertools import count

import numpy as np
import pytest

from cohortvalue.errors import InputError
from cohortvalue.functions.frames import create_literal_table
from cohortvalue.models.ensemble import Ensemble
from cohortvalue.models.learners import BoostedTrees, RandomForest, grid
from cohortvalue.models.trial import TRIAL_LEARNER
from cohortvalue.operators.cohorts import TimeSeriesFolds, filter_segment
from cohortvalue.plans import trial_tuning
from cohortvalue.queries.forecasts import trial_holdout_validation
from tests.support import DAY, assert_rows, days_ago

BEFORE_ANY_SIGNUP = date(2020, 1, 1)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = np.random.default_rng(11)
    features = rng.integers(6, size=(900, 4)).astype(float)
    labels = (
        rng.random(900) < (features[:, 0] + features[:, 1] * (features[:, 2] > 2)) / 11
    ).astype(int)
    df = create_literal_table(
        spark,
        zip(labels.tolist(), features.tolist()),
        "label int, features array<double>",
    )
    return df, np.bincount(labels).tolist()


def predict_probabilities(ensemble, df):
    return (
        ensemble.predict(df)
        .selectExpr("string(features)", "probabilities[1]")
        .collect()
    )


@pytest.mark.parametrize(
    "learner", [BoostedTrees(5, subsample=0.5, colsample_bytree=0.5), RandomForest(5)]
)
def test_predictions_are_independent_of_training_row_order(labelled, learner):
    df, class_counts = labelled
    shuffled_model = Ensemble.fit(
        df.repartition(5).sortWithinPartitions("label"), class_counts, learner
    )
    assert_rows(
        predict_probabilities(shuffled_model, df),
        predict_probabilities(Ensemble.fit(df, class_counts, learner), df),
    )


def test_truncated_boosted_ensemble_matches_separate_fit(labelled):
    df, class_counts = labelled
    small, large = (
        Ensemble.fit(
            df, class_counts, BoostedTrees(n, subsample=0.5, colsample_bytree=0.5)
        )
        for n in (3, 7)
    )
    assert_rows(
        predict_probabilities(large.first_trees(3), df),
        predict_probabilities(small, df),
    )


def test_truncated_forest_keeps_first_trees(labelled):
    forest = Ensemble.fit(*labelled, RandomForest(7, max_depth=3))
    (full,), (truncated,) = forest.stages, forest.first_trees(2).stages
    assert [tree.toDebugString for tree in truncated.trees] == [
        tree.toDebugString for tree in full.trees[:2]
    ]


def test_trial_model_beats_conversion_rate_baseline_on_holdout_days(spark, data_root):
    metrics = trial_holdout_validation(spark, f"{data_root}/sf0.1").toPandas()
    assert len(metrics) == 5 and metrics.n_scored.sum() >= 500
    assert metrics.rmse.mean() < metrics.baseline_rmse.mean()
    assert (
        (metrics.rmse >= metrics.mae)
        & (metrics.mae >= metrics.mean_error.abs())
        & (metrics.r2 <= 1)
    ).all()


def test_grid_search_evaluates_ranks_and_saves_all_candidates(inputs, warehouse):
    param_grid = {
        "n_estimators": (5, 20),
        "max_depth": (2, 4),
        "learning_rate": (0.1, 0.3),
        "subsample": (0.6, 1.0),
    }
    dates = [DAY, days_ago(3), BEFORE_ANY_SIGNUP]
    outcome = trial_tuning.search_trial_parameters(
        inputs.signups(), warehouse, param_grid, dates
    )
    ranking = outcome.result.toPandas()
    assert len(ranking) == ranking.rmse.nunique() == 16 and set(ranking.n_dates) == {2}
    for metric, ascending in (("rmse", True), ("mae", True), ("r2", False)):
        assert ranking.sort_values(metric, ascending=ascending)[
            f"rank_{metric}"
        ].tolist() == list(range(1, 17))

    saved_results = warehouse.table(trial_tuning.SEARCH_TABLE).read().toPandas()
    assert sorted(saved_results.groupby(list(param_grid)).rmse.mean()) == pytest.approx(
        sorted(ranking.rmse)
    )
    assert outcome.reports["The winner's means"].first().rmse == pytest.approx(
        ranking.rmse.min()
    )
    rmse_by_depth = (
        outcome.reports["Mean rmse per parameter value"]
        .where("parameter = 'max_depth'")
        .drop("parameter")
    )
    assert_rows(rmse_by_depth, ranking.groupby("max_depth").rmse.mean().items())


def test_grid_search_metrics_match_validation_for_same_parameters(inputs, warehouse):
    signups = inputs.signups()
    dates = [date(2025, 2, 1), date(2025, 2, 4)]
    assert TRIAL_LEARNER == BoostedTrees(50, 3, 0.1, 0.6, 0.6)
    ranking = trial_tuning.search_trial_parameters(
        signups, warehouse, {"n_estimators": (50, 52)}, dates
    ).result
    validation_means = trial_tuning.validate_trial_model(signups, dates).reports[
        "Means across the dates"
    ]
    metrics = trial_tuning.METRICS
    assert_rows(
        ranking.where("n_estimators = 50").select(*metrics),
        validation_means.select(*metrics).collect(),
    )


def test_grid_search_requires_dates_or_date_range(inputs, warehouse):
    with pytest.raises(InputError):
        trial_tuning.search_trial_parameters(inputs.signups(), warehouse)


def test_deep_forest_caches_node_ids_without_changing_predictions(
    labelled, monkeypatch
):
    (df, class_counts), learner = labelled, RandomForest(3)
    estimator = learner.estimator()
    assert estimator.getCacheNodeIds()
    predictions_with_cache = predict_probabilities(
        Ensemble.fit(df, class_counts, learner), df
    )
    monkeypatch.setattr(
        RandomForest, "estimator", lambda _: estimator.setCacheNodeIds(False)
    )
    assert sorted(predictions_with_cache) == sorted(
        predict_probabilities(Ensemble.fit(df, class_counts, learner), df)
    )
