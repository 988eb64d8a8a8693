"""Tests for class weights, isotonic calibration and the decile calibration report."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from cohortvalue.errors import EmptyTrainingSetError, InputError
from cohortvalue.functions.frames import create_literal_table
from cohortvalue.models import calibration
from cohortvalue.models.calibration import Calibrator, CrossFitSettings
from cohortvalue.models.ensemble import Ensemble
from cohortvalue.models.learners import BoostedTrees, RandomForest
from cohortvalue.models.proceeds import ProceedsModel
from cohortvalue.models.weighted_forest import class_weights
from cohortvalue.operators.cohorts import cohort
from cohortvalue.operators.reliability import calibration_error, compute_decile_rates
from cohortvalue.plans.lag_validation import check_calibration
from cohortvalue.sources.readers import Inputs
from tests.support import DAY, assert_rows, days_ago, get_physical_plan, make_signups

SCORED_SCHEMA = "probabilities array<double>, label int"


def pool_adjacent_violators(rates, weights):
    pools = []
    for rate, weight in zip(rates, weights):
        pools.append([rate * weight, weight, 1])
        while (
            len(pools) > 1 and pools[-2][0] / pools[-2][1] > pools[-1][0] / pools[-1][1]
        ):
            pools[-2:] = [[first + second for first, second in zip(*pools[-2:])]]
    return [
        weighted_sum / weight
        for weighted_sum, weight, size in pools
        for _ in range(size)
    ]


def test_only_majority_class_is_downweighted():
    assert class_weights([10, 0, 900, 90]) == [1, 1, 0.1, 1]
    assert class_weights([50, 50]) == [1, 1]


def test_multiclass_forest_recovers_class_rates_on_imbalanced_data(spark):
    high_rate_labels = [0] * 70 + [1] * 20 + [2] * 10
    low_rate_labels = [0] * 97 + [1] * 1 + [2] * 2
    labelled = (
        [([1.0], label) for label in high_rate_labels]
        + [([0.0], label) for label in low_rate_labels]
    ) * 10
    df = create_literal_table(spark, labelled, "features array<double>, label int")
    forest = Ensemble.fit(
        df, [1670, 210, 120], RandomForest(100, 6, subsample=0.8, colsample=0.8)
    )
    predictions = [
        (*row.features, *row.probabilities)
        for row in forest.predict(df.drop("label").distinct()).take(3)
    ]
    assert_rows(
        predictions, [(1, 0.70, 0.20, 0.10), (0, 0.97, 0.01, 0.02)], tolerance=0.02
    )


def test_calibration_matches_isotonic_fit_and_preserves_non_base_class_ratio(spark):
    scores = [0.0, 0.1, 0.2, 0.3, 0.6]
    buyer_counts = [2, 30, 10, 45, 90]
    n_rows = 100
    labelled = [
        ([0.25 * score, 1 - score, 0.75 * score], 2 if i < n_buyers else 1)
        for score, n_buyers in zip(scores, buyer_counts)
        for i in range(n_rows)
    ]
    holdout_df = create_literal_table(spark, labelled, SCORED_SCHEMA)
    weight = n_rows + calibration.PRIOR_ROWS
    rates = [
        (n_buyers + calibration.PRIOR_ROWS * score) / weight
        for score, n_buyers in zip(scores, buyer_counts)
    ]
    curve = pool_adjacent_violators(rates, [weight] * len(rates))

    calibrated = Calibrator.fit(holdout_df, 1, [10, 70, 10]).apply(
        holdout_df.select("probabilities").distinct()
    )
    expected = [(curve[0] / 2, 1 - curve[0], curve[0] / 2)] + [
        (0.25 * rate, 1 - rate, 0.75 * rate) for rate in curve[1:]
    ]
    assert curve[1] == curve[2]
    assert_rows([row.probabilities for row in calibrated.collect()], expected)


def test_cross_fit_calibration_corrects_overfitted_trees(spark):
    noise_expr = "transform(sequence(1, 4), n -> double(hash(id, n))) AS features"
    df = spark.range(6000).selectExpr(
        noise_expr, "int(pmod(hash(id, 'label'), 5) = 0) AS label", "id % 4 AS fold"
    )
    train_df = df.where("fold < 3")
    test_df = df.where("fold = 3")
    learner = RandomForest(2, max_depth=14)
    class_counts = [train_df.where(col("label") == label).count() for label in (0, 1)]
    raw = Ensemble.fit(train_df.drop("fold"), class_counts, learner).predict(test_df)
    calibrated = Calibrator.cross_fit(
        train_df, class_counts, learner, base_class=0
    ).apply(raw)
    raw_mae, calibrated_mae = (
        scored.selectExpr("avg(abs(probabilities[1] - 0.2))").first()[0]
        for scored in (raw, calibrated)
    )
    assert calibrated_mae < 0.025 and raw_mae > 0.1


def test_cross_fit_requires_multiple_folds_and_classes(spark):
    df = spark.range(6).selectExpr(
        "array(double(id)) AS features", "int(id % 2) AS label", "id % 3 AS fold"
    )
    assert (
        Calibrator.cross_fit(df.withColumn("fold", lit(0)), [3, 3], BoostedTrees(1), 0)
        is None
    )
    assert (
        Calibrator.cross_fit(df.withColumn("label", lit(0)), [6, 0], BoostedTrees(1), 0)
        is None
    )
    with pytest.raises(InputError, match="two folds"):
        CrossFitSettings(0, ["user_id"], folds=1)


def test_deciles_match_rank_based_reference(spark):
    rng = np.random.default_rng(3)
    probs = np.r_[rng.random(300).round(2), [0.25] * 150, 0.0, 1.0]
    labels = rng.random(len(probs)) < probs
    deciles = 1 + 10 * (probs[:, None] > probs).sum(axis=1) // len(probs)
    expected = [("empty", decile, 0, 0, 0, 0, *[None] * 4) for decile in range(1, 11)]
    for decile in range(1, 11):
        bin_probs = probs[deciles == decile]
        bin_labels = labels[deciles == decile]
        rates = (
            (bin_probs.min(), bin_probs.mean(), bin_probs.max(), bin_labels.mean())
            if len(bin_probs)
            else [None] * 4
        )
        expected.append(
            (
                "full",
                decile,
                len(probs),
                int(labels.sum()),
                len(bin_probs),
                int(bin_labels.sum()),
                *rates,
            )
        )

    rows = [
        ("full", prob, label) for prob, label in zip(probs.tolist(), labels.tolist())
    ]
    scored = create_literal_table(
        spark, rows, "team string, chance double, hit boolean"
    )
    groups = create_literal_table(spark, [["full"], ["empty"]], "team string")
    actual = compute_decile_rates(scored, col("chance"), col("hit"), groups)
    assert_rows(actual, expected)
    weighted_errors = {
        row[4] * abs(row[7] - row[9]) / len(probs) for row in expected if row[4]
    }
    assert len(weighted_errors) < 10
    errors = calibration_error(actual, ["team"]).select("team", "calibration_error")
    assert_rows(errors, [("full", sum(weighted_errors)), ("empty", None)])


def test_late_payer_probabilities_are_calibrated_out_of_time(spark, data_root):
    outcome = check_calibration(Inputs(spark, f"{data_root}/sf0.1").signups(), DAY)
    errors = outcome.reports["Calibration error per horizon"].toPandas()
    assert errors.n_rows.min() >= 10_000 and errors.calibration_error.max() <= 0.015
    for _, deciles in outcome.result.where("n_rows > 0").toPandas().groupby("horizon"):
        top_decile = deciles.loc[deciles.decile.idxmax()]
        assert top_decile.actual_rate > 2 * top_decile.n_test_buyers / top_decile.n_test


def test_calibration_requires_training_rows_but_allows_empty_test_set(spark):
    def make_late_payers(*ages):
        rows = [{"report_date": days_ago(age)} for age in ages]
        return make_signups(spark, rows, is_trial_subscription=0, eur_proceeds_d0=0.0)

    with pytest.raises(EmptyTrainingSetError, match="day 100"):
        check_calibration(make_late_payers(50), DAY)
    expected = [
        (horizon, decile, 0, 0, 0, 0, *[None] * 4)
        for horizon in (8, 100)
        for decile in range(1, 11)
    ]
    assert_rows(check_calibration(make_late_payers(150), DAY).result, expected)


def test_calibrated_model_scores_without_python_udfs_and_round_trips(
    spark, inputs, few_trees, tmp_path
):
    def fit(settings):
        return ProceedsModel.fit(
            inputs.signups(), inputs.products(), DAY, settings, ["lag_payer"]
        )

    model = fit(replace(few_trees, calibration_folds=2))
    signups = cohort(inputs.signups(), DAY)
    model.save(str(tmp_path / "model"))
    scored = model.predict(signups)
    assert "Python" not in get_physical_plan(scored)
    assert_rows(
        ProceedsModel.load(spark, str(tmp_path / "model")).predict(signups),
        scored.collect(),
    )
    assert not scored.exceptAll(fit(few_trees).predict(signups)).isEmpty()
