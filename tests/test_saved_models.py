"""Tests for the models as MLlib stages: pipeline integration, persistence across processes, and drift tracking."""

import subprocess
import sys
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql.functions import col

from cohortvalue.columns import FORECASTS, SEGMENTS
from cohortvalue.errors import InputError
from cohortvalue.functions import labels
from cohortvalue.models.proceeds import ProceedsModel
from cohortvalue.models.stages import FeatureEncoding, RevenueTiers, SegmentForecast
from cohortvalue.operators import cohorts
from cohortvalue.operators.features import TRIAL_FEATURES
from cohortvalue.plans import saved_models
from cohortvalue.queries.forecasts import saved_model_ageing
from cohortvalue.sources.prediction_tables import PredictionHistory
from cohortvalue.sources.warehouse import Warehouse
from tests.support import DAY, assert_rows

TRAINING_DAY = date(2024, 10, 1)
FORECAST_COLUMNS = (
    "user_id",
    "report_date",
    "user_type",
    "signup_country_group",
    *FORECASTS,
)


@pytest.fixture(scope="module")
def unsaved(inputs, few_trees):
    return ProceedsModel.fit(
        inputs.signups(), inputs.products(), TRAINING_DAY, few_trees
    )


@pytest.fixture(scope="module")
def stocked(spark, inputs, few_trees, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("models")))
    saved_models.train_and_save(
        inputs.signups(), inputs.products(), warehouse, TRAINING_DAY, few_trees
    )
    return warehouse


def test_pipeline_predictions_match_daily_model(inputs, few_trees, unsaved):
    forecast_stages = [
        SegmentForecast(segment, TRAINING_DAY, inputs.products(), few_trees)
        for segment in SEGMENTS
    ]
    stages = [RevenueTiers(TRAINING_DAY), *forecast_stages]
    signups_df = cohorts.cohort(inputs.signups(), DAY)
    scored_df = (
        Pipeline(stages=stages)
        .fit(inputs.signups())
        .transform(signups_df)
        .select(*FORECAST_COLUMNS)
    )
    assert_rows(
        scored_df.dropna(subset="user_type"),
        unsaved.predict(signups_df).select(*FORECAST_COLUMNS).collect(),
    )
    assert_rows(
        scored_df.where("user_type IS NULL").select(*FORECASTS).distinct(),
        [(None, None)],
    )


def test_pipeline_with_custom_and_builtin_stages_saves_and_loads(inputs, tmp_path):
    trials_df = cohorts.filter_segment(inputs.signups(), "trial").withColumn(
        "label", labels.conversion_label()
    )
    pipeline = Pipeline(
        stages=[
            RevenueTiers(DAY),
            FeatureEncoding(TRIAL_FEATURES),
            LogisticRegression(maxIter=8),
        ]
    )
    model = pipeline.fit(trials_df.where(col("report_date") <= DAY))
    test_df = trials_df.where(col("report_date") > DAY)
    assert BinaryClassificationEvaluator().evaluate(model.transform(test_df)) > 0.65
    model.save(str(tmp_path / "model"))
    actual_df, expected_df = (
        m.transform(test_df)
        for m in (PipelineModel.load(str(tmp_path / "model")), model)
    )
    assert_rows(
        actual_df.select("user_id", "probability"),
        expected_df.select("user_id", "probability").collect(),
    )


def test_cross_validator_tunes_segment_forecast(inputs, few_trees, unsaved):
    trials_df = unsaved.groups.assign(cohorts.filter_segment(inputs.signups(), "trial"))
    forecast_stage = SegmentForecast("trial", DAY, settings=few_trees)
    label_filter = SQLTransformer(
        statement="SELECT * FROM __THIS__ WHERE eur_proceeds_d8 < 500"
    )
    cv_model = CrossValidator(
        estimator=Pipeline(stages=[forecast_stage, label_filter]),
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(forecast_stage.maxDepth, [0, 2])
        .build(),
        evaluator=RegressionEvaluator(
            predictionCol="expected_proceeds_d8", labelCol="eur_proceeds_d8"
        ),
        numFolds=2,
        parallelism=2,
        seed=1,
    ).fit(trials_df)
    assert cv_model.avgMetrics[1] < cv_model.avgMetrics[0]


def test_saved_model_scores_in_new_process_without_training_data(
    inputs, stocked, unsaved, tmp_path, request
):
    signups_df = cohorts.cohort(inputs.signups(), DAY)
    signups_df.write.parquet(str(tmp_path / "signups.parquet"))
    command = [
        sys.executable,
        "-m",
        "cohortvalue",
        "score-saved",
        str(tmp_path),
        stocked.root,
        "--date",
        str(DAY),
    ]
    subprocess.run(command, check=True, cwd=request.config.rootpath, timeout=600)
    stored_df = PredictionHistory.within(stocked, "predictions").read()
    assert_rows(
        stored_df.select(*FORECAST_COLUMNS),
        unsaved.predict(signups_df).select(*FORECAST_COLUMNS).collect(),
    )


def test_drift_metrics_match_weekly_errors_of_in_memory_model(inputs, stocked, unsaved):
    signups_df, expected = inputs.signups(), []
    scored = unsaved.predict(
        signups_df.where(col("report_date") >= TRAINING_DAY)
    ).toPandas()
    max_date = date(2025, 3, 19)
    scored["week"] = [(day - TRAINING_DAY).days // 7 for day in scored.report_date]
    for horizon in (8, 100):
        matured = scored[scored.report_date <= max_date - timedelta(horizon)]
        for (segment, week), rows in matured.groupby(["user_type", "week"]):
            actual, forecast = (
                rows[[f"eur_proceeds_d{horizon}", f"expected_proceeds_d{horizon}"]]
                .dropna()
                .to_numpy()
                .T
            )
            mse = np.mean((forecast - actual) ** 2)
            metrics = (
                np.abs(forecast - actual).mean(),
                mse**0.5,
                1 - mse / actual.var(),
            )
            expected.append(
                (
                    segment,
                    horizon,
                    int(week),
                    len(rows),
                    len(actual),
                    actual.sum(),
                    forecast.sum(),
                    *metrics,
                )
            )
    assert_rows(saved_models.track_model_drift(signups_df, stocked).result, expected)


def test_saved_models_keep_positive_mean_r2_over_months(spark, data_root):
    weekly_metrics = (
        saved_model_ageing(spark, f"{data_root}/sf0.1")
        .where("user_type != 'day0_payer'")
        .toPandas()
    )
    summary = weekly_metrics.groupby(["user_type", "horizon"]).agg(
        {"n_scored": "sum", "r2": "mean"}
    )
    assert summary.n_scored.min() >= 10_000 and summary.r2.min() > 0


def test_segments_without_training_data_are_skipped_and_reported(
    inputs, warehouse, few_trees
):
    signups_df = inputs.signups().where("report_date < '2024-01-01'")
    with pytest.raises(InputError, match="No model called"):
        saved_models.load_saved(warehouse)
    outcome = saved_models.train_and_save(
        signups_df, None, warehouse, "2023-12-01", few_trees
    )
    skipped_df = outcome.reports["Segments skipped for lack of training rows"]
    assert_rows(skipped_df, [("day0_payer", 100), ("lag_payer", 100)])
    drift_df = saved_models.track_model_drift(signups_df, warehouse).result
    assert_rows(
        drift_df.select("user_type", "horizon", "age_weeks"),
        [("trial", 8, week) for week in range(4)],
    )

    saved_models.train_and_save(signups_df.limit(0), None, warehouse, "2023-12-01")
    assert saved_models.track_model_drift(signups_df, warehouse).result.isEmpty()
