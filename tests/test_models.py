"""Tests for segment model invariants, accuracy on held-out days, and persistence."""

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from cohortvalue.columns import FORECASTS
from cohortvalue.errors import EmptyTrainingSetError, InputError, NotFittedError
from cohortvalue.functions.frames import create_literal_table
from cohortvalue.models.day0_payer import Day0PayerModel
from cohortvalue.models.ensemble import Ensemble
from cohortvalue.models.lag_payer import LagPayerModel
from cohortvalue.models.learners import BoostedTrees, RandomForest
from cohortvalue.models.proceeds import ProceedsModel
from cohortvalue.models.trial import TrialModel
from cohortvalue.operators.cohorts import SegmentRun, cohort
from cohortvalue.operators.purchase_classes import PurchaseClasses, fit_classes
from cohortvalue.plans.lag_validation import validate_lag_model
from cohortvalue.sources.readers import Inputs
from tests.support import DAY, assert_rows, days_ago, get_physical_plan, make_signups


@pytest.fixture(scope="module")
def large_inputs(spark, data_root):
    return Inputs(spark, f"{data_root}/sf0.1")


def log_loss(outcomes, probabilities):
    return -np.mean(np.log(np.where(outcomes, probabilities, 1 - probabilities)))


def make_grouped_signups(spark, rows):
    return make_signups(spark, rows).withColumn("signup_country_group", lit("other"))


@pytest.mark.parametrize(
    "model", [TrialModel(), TrialModel.flat()], ids=["standard", "flat"]
)
def test_trial_models_beat_conversion_rate_baseline(large_inputs, model):
    run = SegmentRun.of(large_inputs.signups(), "trial", DAY)
    scored = model.fit(run.training[8]).predict(run.cohort).toPandas()
    converted = scored.eur_proceeds_d8 > 0
    assert len(scored) == run.cohort.count() >= 500
    assert log_loss(converted, scored.conversion_probability) < log_loss(
        converted, model.conversion_rate
    )
    conversion_value = model.flat_value or scored.conversion_value
    assert scored.expected_proceeds_d8.to_numpy() == pytest.approx(
        scored.conversion_probability * conversion_value
    )
    assert scored.expected_proceeds_d100.equals(scored.expected_proceeds_d8)


def test_lag_payer_model_beats_purchase_rate_baseline(large_inputs):
    run = SegmentRun.of(large_inputs.signups(), "lag_payer", DAY)
    products_df = large_inputs.products()
    model = LagPayerModel(products_df).fit(run.training[8], run.training[100])
    scored = model.predict(run.cohort).toPandas()
    class_probs = model.class_probabilities(run.cohort).toPandas()
    assert len(scored) >= 500 and class_probs.probability.between(0, 1).all()
    assert (
        (0 <= scored.expected_proceeds_d8)
        & (scored.expected_proceeds_d8 <= scored.expected_proceeds_d100)
    ).all()
    for horizon, training_df in run.training.items():
        classes = PurchaseClasses.of(
            horizon, fit_classes(training_df, horizon, products_df)
        )
        (forest,) = model.ensemble(horizon).stages
        assert (forest.getNumTrees, forest.getMaxDepth(), forest.numClasses) == (
            100,
            6,
            len(classes.names),
        )
        purchase_rate = 1 - classes.sizes[classes.names.index("no_purchase")] / sum(
            classes.sizes
        )
        proceeds = scored[f"eur_proceeds_d{horizon}"]
        purchased = (proceeds > 0) | (proceeds.isna() & scored.product_name.notna())
        assert log_loss(
            purchased, scored[f"purchase_probability_d{horizon}"]
        ) < log_loss(purchased, purchase_rate)

        user_probs = (
            class_probs[class_probs.horizon == horizon]
            .probability.to_numpy()
            .reshape(len(scored), -1)
        )
        assert user_probs.sum(axis=1) == pytest.approx(1)
        forecast = np.maximum(
            user_probs @ classes.values,
            scored.expected_proceeds_d8 if horizon == 100 else 0,
        )
        assert scored[f"expected_proceeds_d{horizon}"].to_numpy() == pytest.approx(
            forecast
        )


def test_boosted_lag_payer_model_beats_purchase_rate_baseline_on_holdout(large_inputs):
    # Only the first boosted stage predicts purchase vs. no purchase, so use one product to avoid fitting the rest.
    product = expr(
        "if(product_name IS NOT NULL OR greatest(eur_proceeds_d8, eur_proceeds_d100) > 0, 'any', NULL)"
    )
    metrics_df = validate_lag_model(
        large_inputs.signups().withColumn("product_name", product), DAY
    )
    no_purchase = metrics_df.where("class_name = 'no_purchase'").toPandas()
    assert (
        no_purchase.n_test.min() >= 10_000
        and no_purchase.log_loss.sum() < no_purchase.baseline_log_loss.sum()
    )


@pytest.mark.parametrize(
    "learner",
    [BoostedTrees(3, 2), RandomForest(5, 2, colsample=1.0)],
    ids=["boosted", "forest"],
)
def test_learners_support_multiclass_labels(spark, learner):
    class_counts = [10, 0, 40, 20, 30]
    rows = [
        ([float(label)], label)
        for label, count in enumerate(class_counts)
        for _ in range(count)
    ]
    df = create_literal_table(spark, rows, "features array<double>, label int")
    for row in Ensemble.fit(df, class_counts, learner).predict(df.distinct()).collect():
        assert (
            sum(row.probabilities) == pytest.approx(1)
            and np.argmax(row.probabilities) == row.label
        )
        assert row.probabilities[1] == 0


def test_binary_forest_predicts_distinct_rates_for_groups_with_same_majority_class(
    spark,
):
    high_rate_labels = [0] * 70 + [1] * 30
    low_rate_labels = [0] * 97 + [1] * 3
    rows = (
        [([1.0], label) for label in high_rate_labels]
        + [([0.0], label) for label in low_rate_labels]
    ) * 10
    df = create_literal_table(spark, rows, "features array<double>, label int")
    forest = Ensemble.fit(df, [1670, 330], RandomForest(30, 2))
    probabilities_df = (
        forest.predict(df).selectExpr("features[0]", "probabilities[0]").distinct()
    )
    assert_rows(probabilities_df, [(1, 0.70), (0, 0.97)], tolerance=0.02)


def test_rejects_max_depth_above_mllib_limit():
    for learner_cls in (RandomForest, BoostedTrees):
        with pytest.raises(InputError, match="30 levels"):
            learner_cls(max_depth=31)


def test_max_training_rows_downsamples_training_data(spark):
    df = spark.range(3000).selectExpr(
        "transform(sequence(1, 4), n -> double(hash(id, n))) features", "id % 3 label"
    )
    full_model, sampled_model = (
        Ensemble.fit(
            df, [1000] * 3, RandomForest(1, max_depth=12, max_training_rows=limit)
        )
        for limit in (None, 40)
    )
    assert (
        sampled_model.stages[0].totalNumNodes
        < 2 * 60
        < full_model.first_trees(1).stages[0].totalNumNodes
    )


def test_lag_payer_validation_counts_matured_holdout_signups_and_unseen_products(spark):
    def make_lag_payer(age_days, product=None):
        proceeds = dict.fromkeys(
            ("eur_proceeds_d8", "eur_proceeds_d100"), 5.0 if product else 0.0
        )
        return {"report_date": days_ago(age_days), "product_name": product, **proceeds}

    training = [make_lag_payer(150, product) for product in ("old", None)] * 10
    holdout = [
        make_lag_payer(8, "new"),
        make_lag_payer(0, "old"),
        make_lag_payer(-2),
        make_lag_payer(-3),
        make_lag_payer(-10),
    ]
    signups_df = make_signups(
        spark, training + holdout, is_trial_subscription=0, eur_proceeds_d0=0.0
    )
    uniform_loss = np.log(2)
    unseen_loss = -np.log(1e-15) / 3
    assert_rows(
        validate_lag_model(signups_df, DAY, BoostedTrees(2, 1)),
        [(8, "new", 3, 1, 0, unseen_loss, unseen_loss)]
        + [
            (8, name, 3, 1, 1.5, uniform_loss, uniform_loss)
            for name in ("old", "no_purchase")
        ]
        + [(100, name, 0, 0, 0, None, None) for name in ("old", "no_purchase")],
    )


def test_single_training_class_is_predicted_with_probability_one(spark, caplog):
    payers = make_grouped_signups(
        spark,
        [{"eur_proceeds_d8": 30.0, "eur_proceeds_d100": 20.0, "product_name": "p"}] * 2,
    )
    non_payers = make_grouped_signups(spark, [{"eur_proceeds_d8": 0.0}])
    output_columns = ("conversion_probability", *FORECASTS)
    assert_rows(
        TrialModel().fit(payers).predict(non_payers).select(*output_columns),
        [(1, 30, 30)],
    )
    assert_rows(
        TrialModel().fit(non_payers).predict(non_payers).select(*output_columns),
        [(0, None, None)],
    )
    assert_rows(
        LagPayerModel()
        .fit(payers, payers)
        .predict(non_payers)
        .select(*FORECASTS, "raised_d100"),
        [(30, 30, True)],
    )

    no_market_df = payers.drop("target_market")
    assert_rows(
        TrialModel.flat()
        .fit(no_market_df)
        .predict(no_market_df)
        .select(*output_columns),
        [(1, 70, 70)] * 2,
    )
    assert "target_market" in caplog.text


def test_identical_features_predict_base_rate(spark):
    trials = make_grouped_signups(
        spark, [{"eur_proceeds_d8": 30.0}, {"eur_proceeds_d8": 0.0}]
    )
    assert_rows(
        TrialModel(BoostedTrees(3))
        .fit(trials)
        .predict(trials)
        .select("conversion_probability"),
        [(0.5,)] * 2,
    )
    subsampled_prediction = (
        TrialModel(BoostedTrees(20, subsample=0.3)).fit(trials).predict(trials).first()
    )
    assert 0 <= subsampled_prediction.conversion_probability <= 1


@pytest.mark.parametrize("products", [["p"], ["p", "q"], ["p", "q", None]])
def test_lag_payer_probabilities_are_valid_with_small_training_set(spark, products):
    buyers = [
        {"product_name": name, "eur_proceeds_d8": 5.0, "eur_proceeds_d100": 5.0}
        for name in products
    ]
    signups_df = make_grouped_signups(spark, [*buyers, {"clicks": 1.0}])
    probabilities_df = (
        LagPayerModel()
        .fit(signups_df, signups_df)
        .class_probabilities(signups_df.limit(1))
    )
    assert probabilities_df.where("NOT probability BETWEEN 0 AND 1").isEmpty()
    assert_rows(
        probabilities_df.groupBy("horizon").sum("probability"), [(8, 1), (100, 1)]
    )


def test_models_raise_when_unfitted_or_training_set_is_empty(spark):
    empty_df = make_grouped_signups(spark, [])
    signups_df = make_grouped_signups(spark, [{}])
    for model in (TrialModel(), Day0PayerModel(), LagPayerModel()):
        with pytest.raises(NotFittedError):
            model.predict(signups_df)
    with pytest.raises(EmptyTrainingSetError):
        TrialModel().fit(empty_df)
    with pytest.raises(EmptyTrainingSetError, match="day 100"):
        LagPayerModel().fit(signups_df, empty_df)


def test_loaded_model_matches_original_and_scoring_stays_in_jvm(
    spark, inputs, few_trees, tmp_path
):
    model = ProceedsModel.fit(inputs.signups(), inputs.products(), DAY, few_trees)
    model.save(str(tmp_path / "model"))
    signups_df = cohort(inputs.signups(), DAY)
    scored_df = model.predict(signups_df)
    assert "Python" not in get_physical_plan(
        scored_df
    ) and "SortMergeJoin" not in get_physical_plan(scored_df)
    assert_rows(
        ProceedsModel.load(spark, str(tmp_path / "model")).predict(signups_df),
        scored_df.collect(),
    )
