"""Train and save the segment models, load them for scoring in later sessions, and monitor model drift."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    floor,
    lit,
    regr_slope,
    try_divide,
    when,
)

from cohortvalue.columns import HORIZONS, actual, expected
from cohortvalue.errors import InputError
from cohortvalue.functions.dates import DateLike, as_date, days_before
from cohortvalue.functions.frames import (
    create_literal_table,
    alias_columns,
    explode_variants,
    stack,
)
from cohortvalue.functions.numeric import total, nan_to_null
from cohortvalue.models.lag_payer import LagPayerModel
from cohortvalue.models.proceeds import (
    ModelSettings,
    ProceedsModel,
    create_empty_predictions,
)
from cohortvalue.models.stages import SegmentForecastModel, as_pipeline
from cohortvalue.operators import cohorts
from cohortvalue.operators.accuracy import r_squared, rmse
from cohortvalue.operators.training_history import DailyCounts
from cohortvalue.plans.scoring import append_run
from cohortvalue.reporting import JobResult, sort_report, publish_reports
from cohortvalue.runtime import checkpoint
from cohortvalue.sources.prediction_tables import add_run_metadata
from cohortvalue.sources.versions import VersionedFolder
from cohortvalue.sources.warehouse import Warehouse

MODEL_NAME = "proceeds"


def train_and_save(
    signups: DataFrame,
    products: DataFrame | None,
    warehouse: Warehouse,
    day: DateLike,
    settings: ModelSettings = ModelSettings(),
    name: str = MODEL_NAME,
) -> JobResult:
    """Train as of ``day`` and publish the pipeline as the latest version of ``models/<name>``.

    Segments without training rows are skipped and reported. The result has row counts per split and segment. Readers
    see the previous version until the save completes.
    """
    spark, day = signups.sparkSession, as_date(day)
    counts = DailyCounts.scan(
        signups, [day], settings.window_days, settings.tier_rules, models=()
    )
    empty_training_sets = cohorts.find_empty_training_sets(counts.sizes.collect())
    segments = [
        segment
        for segment in cohorts.REQUIRED_HORIZONS
        if segment not in dict(empty_training_sets)
    ]
    model = ProceedsModel.fit(
        signups, products, day, settings, segments, counts.statistics(segments)(day)
    )
    with _versions(warehouse, name).publishing() as model_path:
        as_pipeline(model, day).write().session(spark).save(model_path)
    skipped = create_literal_table(
        spark, empty_training_sets, "user_type string, empty_horizon int"
    )
    reports = publish_reports(
        {"Segments skipped for lack of training rows": skipped}, warehouse
    )
    return JobResult(counts.sizes.drop("is_runnable"), reports, {"model": model_path})


def load_saved(warehouse: Warehouse, name: str = MODEL_NAME) -> PipelineModel:
    """Load the latest saved model. Its ``transform`` scores raw signups without needing the training data."""
    model_path = _versions(warehouse, name).current_folder()
    if model_path is None:
        raise InputError(f"No model called {name} has been saved in {warehouse.root}.")
    return PipelineModel.read().session(warehouse.spark).load(model_path)


def score_with_saved_model(
    signups: DataFrame,
    warehouse: Warehouse,
    inference_date: DateLike | None = None,
    name: str = MODEL_NAME,
) -> JobResult:
    """Run the daily job without training: forecast one day (default: yesterday) and append the predictions."""
    day = as_date(inference_date or days_before(date.today(), 1))
    predictions = _forecast(cohorts.cohort(signups, day), load_saved(warehouse, name))
    return JobResult(
        append_run(checkpoint(add_run_metadata(predictions, day)), day, warehouse)
    )


def track_model_drift(
    signups: DataFrame, warehouse: Warehouse, name: str = MODEL_NAME
) -> JobResult:
    """Compute the saved model's errors by segment, horizon and model age in weeks, on matured signups since training.

    Errors that grow with model age, or expected proceeds that drift from actuals, indicate that retraining is due.
    """
    model = load_saved(warehouse, name)
    for stage in model.stages:
        if isinstance(stage.fitted, LagPayerModel):
            stage.fitted = stage.fitted.in_batches()
    training_date = model.stages[0].day
    latest_date = cohorts.get_latest_date(signups) or training_date
    horizons = explode_variants(
        {
            "horizon": when(
                col("report_date") <= days_before(latest_date, horizon), horizon
            ),
            "actual": col(actual(horizon)),
            "forecast": col(expected(horizon)),
        }
        for horizon in HORIZONS
    )
    matured = signups.filter(
        col("report_date").between(
            training_date, days_before(latest_date, min(HORIZONS))
        )
    )
    age_weeks = (
        floor(datediff("report_date", lit(training_date)) / 7)
        .cast("int")
        .alias("age_weeks")
    )
    scored = (
        _forecast(matured, model)
        .select("user_type", age_weeks, horizons)
        .dropna(subset="horizon")
    )

    error = nan_to_null(col("forecast") - col("actual"))
    metrics = {
        "n_rows": count("*"),
        "n_scored": count(error),
        "actual_proceeds": total(when(error.isNotNull(), col("actual"))),
        "expected_proceeds": total(when(error.isNotNull(), col("forecast"))),
        "mae": avg(F.abs(error)),
        "rmse": rmse(error),
        "r2": r_squared(col("actual"), error),
    }
    weekly_metrics = checkpoint(
        scored.groupBy("user_type", "horizon", "age_weeks").agg(*alias_columns(metrics))
    )
    return JobResult(
        weekly_metrics,
        publish_reports(
            {"Drift per week of age": _summarize_drift(weekly_metrics)}, warehouse
        ),
    )


def _forecast(signups: DataFrame, model: PipelineModel) -> DataFrame:
    """Score each segment with only its own stage, because a stage scores every input row."""
    forecast_stages = [
        stage for stage in model.stages if isinstance(stage, SegmentForecastModel)
    ]
    if not forecast_stages:
        return create_empty_predictions(signups)
    preprocessor = PipelineModel(
        [stage for stage in model.stages if stage not in forecast_stages]
    )
    preprocessed = preprocessor.transform(cohorts.with_segment(signups))
    segment = col("user_type")
    return stack(
        stage.transform(
            preprocessed.filter(segment == stage.getOrDefault(stage.segment))
        )
        for stage in forecast_stages
    )


def _summarize_drift(weekly_metrics: DataFrame) -> DataFrame:
    trends = {
        "n_weeks": count("rmse"),
        "mean_r2": avg("r2"),
        "rmse_per_week": regr_slope("rmse", "age_weeks"),
        "bias_per_week": regr_slope(
            try_divide("expected_proceeds", "actual_proceeds"), "age_weeks"
        ),
    }
    return sort_report(
        weekly_metrics.groupBy("user_type", "horizon").agg(*alias_columns(trends)),
        "user_type",
        "horizon",
    )


def _versions(warehouse: Warehouse, name: str) -> VersionedFolder:
    return VersionedFolder(warehouse.spark, warehouse.path(f"models/{name}"))
