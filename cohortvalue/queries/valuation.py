"""Queries that estimate user value using only historical sums and means."""

from pyspark.sql import DataFrame, SparkSession

from cohortvalue.columns import COUNTRY_GROUP, DAY0_PAYER, FORECASTS, LAG_PAYER, TRIAL
from cohortvalue.functions.dates import DateLike, date_range
from cohortvalue.functions.frames import stack
from cohortvalue.models.day0_payer import Day0PayerModel
from cohortvalue.operators import multipliers, purchase_classes, trial_values
from cohortvalue.operators.cohorts import SegmentRun
from cohortvalue.operators.geo import with_country_group
from cohortvalue.plans import benchmarks
from cohortvalue.queries.defaults import (
    BACKFILL_FIRST,
    BACKFILL_LAST,
    EXTRACT_DAY,
    SCORING_DAY,
)
from cohortvalue.sources.readers import Inputs

_USER_COLUMNS = ("user_id", "product_name", COUNTRY_GROUP)
_DAY0_FORECAST_COLUMNS = (
    *_USER_COLUMNS,
    "ratio_source",
    "eur_proceeds_d8",
    multipliers.RATIO,
    *FORECASTS,
)


def day0_multipliers(
    spark: SparkSession, data_dir: str, day: DateLike = SCORING_DAY
) -> DataFrame:
    """Fit day-8 to day-100 proceeds multipliers for day-0 payers by product and country group."""
    run = _build_day0_run(Inputs(spark, data_dir), day)
    return multipliers.fit_multipliers(run.training[100])


def day0_payer_forecast(
    spark: SparkSession, data_dir: str, day: DateLike = SCORING_DAY
) -> DataFrame:
    """Score one day's day-0 payers using their day-8 proceeds and the fitted multipliers."""
    run = _build_day0_run(Inputs(spark, data_dir), day)
    return (
        Day0PayerModel()
        .fit(run.training[100])
        .predict(run.cohort)
        .select(*_DAY0_FORECAST_COLUMNS)
    )


def trial_conversion_values(
    spark: SparkSession, data_dir: str, day: DateLike = SCORING_DAY
) -> DataFrame:
    """Compute the day-8 value of a converted trial overall, by product, and by product and country group."""
    run = SegmentRun.of(Inputs(spark, data_dir).signups(), TRIAL, day)
    return trial_values.compute_conversion_values(
        trial_values.compute_conversion_totals(run.training[8])
    )


def trial_value_lookup(
    spark: SparkSession, data_dir: str, day: DateLike = SCORING_DAY
) -> DataFrame:
    """Look up the expected proceeds on conversion for each trial in one day's cohort."""
    run = SegmentRun.of(Inputs(spark, data_dir).signups(), TRIAL, day)
    trials = trial_values.with_conversion_value(
        run.cohort, trial_values.compute_conversion_totals(run.training[8])
    )
    return trials.select(*_USER_COLUMNS, "value_source", "conversion_value")


def lag_class_values(
    spark: SparkSession, data_dir: str, day: DateLike = SCORING_DAY
) -> DataFrame:
    """Compute the frequency and value of each late-payer purchase class per horizon."""
    inputs = Inputs(spark, data_dir)
    run = SegmentRun.cut(inputs.signups(LAG_PAYER), LAG_PAYER, day)
    totals = stack(
        purchase_classes.compute_class_totals(training, horizon)
        for horizon, training in run.training.items()
    )
    return purchase_classes.compute_class_values(totals, inputs.products())


def base_rate_scoring(
    spark: SparkSession, data_dir: str, day: DateLike = SCORING_DAY
) -> DataFrame:
    """Score one day's signups using only historical purchase rates, as a baseline for the trained models."""
    inputs = Inputs(spark, data_dir)
    scored = benchmarks.score_with_base_rates(
        inputs.signups(), inputs.products(), [day]
    ).result
    return scored.select(
        "user_id", "user_type", "product_name", COUNTRY_GROUP, *FORECASTS
    )


def day0_walk_forward(
    spark: SparkSession,
    data_dir: str,
    first: DateLike = BACKFILL_FIRST,
    last: DateLike = BACKFILL_LAST,
) -> DataFrame:
    """Backfill day-0 payer forecasts over a date range using point-in-time tiers and multipliers."""
    backfill = benchmarks.backfill_day0_payer_forecasts(
        Inputs(spark, data_dir).signups(), date_range(first, last)
    )
    return backfill.result.select("inference_date", *_DAY0_FORECAST_COLUMNS)


def base_rate_backfill(
    spark: SparkSession,
    data_dir: str,
    first: DateLike = BACKFILL_FIRST,
    last: DateLike = BACKFILL_LAST,
) -> DataFrame:
    """Compare base-rate forecasts with actual proceeds by date and segment."""
    inputs = Inputs(spark, data_dir)
    return benchmarks.backtest_base_rates(
        inputs.signups(), inputs.products(), date_range(first, last)
    ).result


def product_ratio_baseline(
    spark: SparkSession, data_dir: str, as_of: DateLike = EXTRACT_DAY
) -> DataFrame:
    """Score the latest fully matured day-0 payers with both the product ratio baseline and the multiplier model."""
    forecasts = benchmarks.RatioBaseline.fit(
        Inputs(spark, data_dir).signups(DAY0_PAYER), as_of
    ).forecasts
    base_columns = (
        "inference_date",
        "user_id",
        "product_name",
        "eur_proceeds_d0",
        "eur_proceeds_d100",
    )
    return forecasts.select(
        *base_columns, "product_ratio", "calculated_d100", "expected_proceeds_d100"
    )


def day0_baseline_backtest(
    spark: SparkSession, data_dir: str, as_of: DateLike = EXTRACT_DAY
) -> DataFrame:
    """Compute the mean squared error of both forecasts from ``product_ratio_baseline``."""
    return benchmarks.backtest_ratio_baseline(
        Inputs(spark, data_dir).signups(DAY0_PAYER), as_of
    ).result


def _build_day0_run(inputs: Inputs, day: DateLike) -> SegmentRun:
    """Build the day-0 payer run, with country groups based on tiers computed from all signups."""
    payers = with_country_group(
        inputs.signups(DAY0_PAYER), day, learn_from=inputs.signups()
    )
    return SegmentRun.cut(payers, DAY0_PAYER, day)
