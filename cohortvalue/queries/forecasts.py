"""Queries that train models: single segments, the daily job, backfills and tuning."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cohortvalue.columns import COUNTRY_GROUP, FORECASTS, LAG_PAYER, PROCEEDS, TRIAL
from cohortvalue.functions.dates import DateLike, days_before
from cohortvalue.models.lag_payer import LagPayerModel
from cohortvalue.models.proceeds import ModelSettings
from cohortvalue.models.trial import TrialModel, summarize_forecasts
from cohortvalue.operators.bounds import count_repairs
from cohortvalue.operators.cohorts import (
    TRAINING_WINDOW_DAYS,
    SegmentRun,
    TimeSeriesFolds,
)
from cohortvalue.operators.multipliers import RATIO
from cohortvalue.plans import (
    backfill,
    benchmarks,
    evaluation,
    lag_validation,
    model_selection,
    saved_models,
    scoring,
    trial_tuning,
)
from cohortvalue.queries.defaults import (
    BACKFILL_DATES,
    EARLY_TRAINING_DAY,
    EXTRACT_DAY,
    HOLDOUT_DATES,
    MONTHLY_DATES,
    SCORING_DAY,
)
from cohortvalue.reporting import publish_reports
from cohortvalue.runtime import checkpoint
from cohortvalue.sources.readers import Inputs
from cohortvalue.sources.warehouse import Warehouse

_PREDICTION_COLUMNS = (
    "inference_date",
    "user_id",
    "user_type",
    COUNTRY_GROUP,
    "product_name",
    *PROCEEDS,
)


def trial_conversion_forecast(
    spark: SparkSession, data_dir: str, day: DateLike = SCORING_DAY
) -> DataFrame:
    """Forecast one day's trial proceeds as conversion probability times the value of similar converted trials."""
    predictions = _forecast_trials(TrialModel(), Inputs(spark, data_dir).signups(), day)
    return predictions.select(
        "user_id",
        "product_name",
        COUNTRY_GROUP,
        "conversion_probability",
        "conversion_value",
        *FORECASTS
    )


def flat_trial_forecast(
    spark: SparkSession, data_dir: str, day: DateLike = SCORING_DAY
) -> DataFrame:
    """Forecast one day's trial proceeds using the eight-feature model and a flat value per conversion."""
    predictions = _forecast_trials(
        TrialModel.flat(), Inputs(spark, data_dir).signups(), day
    )
    return predictions.select(
        "user_id", COUNTRY_GROUP, "conversion_probability", *FORECASTS
    )


def lag_product_probabilities(
    spark: SparkSession, data_dir: str, day: DateLike = SCORING_DAY
) -> DataFrame:
    """Predict day-8 and day-100 class probabilities (each product or no purchase) for one day's late payers."""
    run = SegmentRun.of(Inputs(spark, data_dir).signups(), LAG_PAYER, day)
    probabilities = (
        LagPayerModel()
        .fit(run.training[8], run.training[100])
        .class_probabilities(run.spread_cohort())
    )
    return probabilities.select("user_id", "horizon", "class_name", "probability")


def lag_payer_forecast(
    spark: SparkSession, data_dir: str, day: DateLike = SCORING_DAY
) -> DataFrame:
    """Forecast one day's late payer proceeds as purchase probabilities times product values."""
    inputs = Inputs(spark, data_dir)
    run = SegmentRun.of(inputs.signups(), LAG_PAYER, day)
    model = LagPayerModel(inputs.products()).fit(run.training[8], run.training[100])
    predictions = checkpoint(model.predict(run.spread_cohort()))
    publish_reports({"Forecasts that needed repair": count_repairs(predictions)})
    return predictions.select(
        "user_id",
        COUNTRY_GROUP,
        "purchase_probability_d8",
        "purchase_probability_d100",
        *FORECASTS
    )


def boosted_lag_validation(
    spark: SparkSession, data_dir: str, day: DateLike = SCORING_DAY
) -> DataFrame:
    """Report the boosted model's log loss and expected vs. actual buyers per product on all later signups."""
    return lag_validation.validate_lag_model(Inputs(spark, data_dir).signups(), day)


def lag_probability_calibration(
    spark: SparkSession, data_dir: str, day: DateLike = SCORING_DAY
) -> DataFrame:
    """Compare the calibrated late payer model's predicted and actual purchase rates by decile on all later signups."""
    return lag_validation.check_calibration(
        Inputs(spark, data_dir).signups(), day
    ).result


def saved_model_ageing(
    spark: SparkSession, data_dir: str, day: DateLike = EARLY_TRAINING_DAY
) -> DataFrame:
    """Train the models once, save and reload them, and track their weekly errors on all later matured signups."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    saved_models.train_and_save(inputs.signups(), inputs.products(), warehouse, day)
    return saved_models.track_model_drift(inputs.signups(), warehouse).result


def daily_proceeds_scoring(
    spark: SparkSession, data_dir: str, day: DateLike | None = SCORING_DAY
) -> DataFrame:
    """Run the daily job: train the three segment models, score ``day`` (yesterday if None) and save the predictions."""
    inputs = Inputs(spark, data_dir)
    job_result = scoring.run_daily_scoring(
        inputs.signups(), inputs.products(), Warehouse.scratch(spark), day
    )
    return job_result.result.select(*_PREDICTION_COLUMNS, RATIO)


def daily_adgroup_forecast(
    spark: SparkSession,
    data_dir: str,
    day: DateLike = SCORING_DAY,
    window_days: int = TRAINING_WINDOW_DAYS,
) -> DataFrame:
    """Aggregate one day's forecasts by ad group, with expected return and cost per acquisition."""
    inputs = Inputs(spark, data_dir)
    return scoring.forecast_adgroups(
        inputs.signups(), inputs.products(), day, ModelSettings(window_days)
    ).result


def matured_day_scoring_export(
    spark: SparkSession, data_dir: str, today: DateLike = EXTRACT_DAY
) -> DataFrame:
    """Score the date 100 days before ``today``, export the predictions and actuals as CSV, and read them back."""
    inputs = Inputs(spark, data_dir)
    job_result = scoring.backtest_matured_day(
        inputs.signups(),
        inputs.products(),
        Warehouse.scratch(spark),
        today,
        append_to_table=True,
    )
    return job_result.result.select(*_PREDICTION_COLUMNS)


def models_against_base_rates(
    spark: SparkSession, data_dir: str, today: DateLike = EXTRACT_DAY
) -> DataFrame:
    """Compare model errors with the base-rate baseline on the date 100 days before ``today``."""
    inputs = Inputs(spark, data_dir)
    return benchmarks.compare_with_base_rates(
        inputs.signups(), inputs.products(), days_before(today, 100)
    )


def multi_date_backfill(
    spark: SparkSession, data_dir: str, dates: Iterable[DateLike] = BACKFILL_DATES
) -> DataFrame:
    """Backfill predictions for several dates, retraining the models for each date."""
    inputs = Inputs(spark, data_dir)
    job_result = backfill.run_backfill(
        inputs.signups(), inputs.products(), Warehouse.scratch(spark), dates
    )
    return job_result.result.select(*_PREDICTION_COLUMNS, RATIO)


def monthly_backfill_report(
    spark: SparkSession, data_dir: str, dates: Iterable[DateLike] = MONTHLY_DATES
) -> DataFrame:
    """Report expected and actual returns for the first day of several months, by date, channel and country group."""
    inputs = Inputs(spark, data_dir)
    job_result = backfill.run_backfill_report(
        inputs.signups(), inputs.products(), Warehouse.scratch(spark), dates
    )
    return job_result.result.drop("position")


def backfill_evaluation(
    spark: SparkSession, data_dir: str, dates: Iterable[DateLike] = BACKFILL_DATES
) -> DataFrame:
    """Backfill predictions, aggregate them by ad group, join them to the incumbent's forecasts and compute errors."""
    inputs = Inputs(spark, data_dir)
    tables = (inputs.signups(), inputs.products(), inputs.incumbent(keep_nan=True))
    return evaluation.evaluate_backfill(*tables, Warehouse.scratch(spark), dates).result


def trial_holdout_validation(
    spark: SparkSession, data_dir: str, dates: Iterable[DateLike] = HOLDOUT_DATES
) -> DataFrame:
    """Compare the trial model's revenue error with a conversion-rate baseline on each hold-out date."""
    return trial_tuning.validate_trial_model(
        Inputs(spark, data_dir).signups(), dates
    ).result


def trial_parameter_search(
    spark: SparkSession, data_dir: str, dates: Iterable[DateLike] = HOLDOUT_DATES
) -> DataFrame:
    """Rank all 243 parameter combinations of the trial model by revenue error on the hold-out dates.

    This takes hours regardless of input size; use ``trial_parameter_sweep`` for a faster check.
    """
    signups = Inputs(spark, data_dir).signups()
    return trial_tuning.search_trial_parameters(
        signups, Warehouse.scratch(spark), dates=dates
    ).result


def trial_parameter_sweep(
    spark: SparkSession, data_dir: str, day: DateLike = SCORING_DAY
) -> DataFrame:
    """Measure parameter sensitivity by ranking the default trial model and ten single-parameter variants on one day."""
    signups = Inputs(spark, data_dir).signups()
    warehouse = Warehouse.scratch(spark)
    return trial_tuning.search_trial_parameters(
        signups, warehouse, dates=[day], one_at_a_time=True
    ).result


def model_family_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tuned random forests and boosted trees for trial conversion on five time-series folds with gaps.

    This takes hours regardless of input size; use ``model_family_screening`` for a faster check.
    """
    return model_selection.compare_families(Inputs(spark, data_dir).signups()).result


def model_family_screening(
    spark: SparkSession, data_dir: str, n_folds: int = 1
) -> DataFrame:
    """Compare small random forests and boosted ensembles on a sampled time-series fold, tuning only the tree count."""
    signups = Inputs(spark, data_dir).signups()
    return model_selection.compare_families(
        signups, model_selection.SCREENING_FAMILIES, TimeSeriesFolds(n_folds)
    ).result


def model_family_halving(
    spark: SparkSession, data_dir: str, n_folds: int = 1, n_splits: int = 1
) -> DataFrame:
    """Run successive halving over all 27 configurations of both tree families and report those eliminated per rung.

    By default, candidates are evaluated on a one-third hold-out split of a single sampled time-series fold.
    """
    signups = Inputs(spark, data_dir).signups()
    folds = TimeSeriesFolds(n_folds)
    factor = model_selection.HALVING_FACTOR
    comparison = model_selection.compare_families(
        signups, folds=folds, halving_factor=factor, n_splits=n_splits
    )
    return model_selection.rung_results(comparison)


def _forecast_trials(model: TrialModel, signups: DataFrame, day: DateLike) -> DataFrame:
    run = SegmentRun.of(signups, TRIAL, day)
    predictions = checkpoint(model.fit(run.training[8]).predict(run.spread_cohort()))
    publish_reports({"Conversion probabilities": summarize_forecasts(predictions)})
    return predictions
