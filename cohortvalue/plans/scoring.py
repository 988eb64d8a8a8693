"""Jobs that train the segment models as of an inference date and score that date's signups."""

import logging
import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, struct, when

from cohortvalue.columns import COUNTRY_GROUP, FORECASTS, SEGMENTS
from cohortvalue.errors import EmptyTrainingSetError
from cohortvalue.functions.dates import DateLike, as_date, days_before
from cohortvalue.functions.frames import create_literal_table, alias_columns
from cohortvalue.models.proceeds import (
    DETAIL_COLUMN_TYPES,
    ModelSettings,
    ProceedsModel,
)
from cohortvalue.operators import cohorts, prediction_checks
from cohortvalue.operators.bounds import REPAIR_FLAGS
from cohortvalue.operators.rollup import roll_up
from cohortvalue.operators.training_history import DailyCounts
from cohortvalue.reporting import JobResult, sort_report, publish_reports
from cohortvalue.runtime import checkpoint, run_concurrently, checkpoint_with_metrics
from cohortvalue.sources.prediction_tables import PredictionHistory, add_run_metadata
from cohortvalue.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

PREDICTIONS_TABLE = "predictions"
BACKTEST_TABLE = "backtest_predictions"


def forecast_day(
    signups: DataFrame,
    products: DataFrame | None,
    day: DateLike,
    settings: ModelSettings = ModelSettings(),
    warehouse: Warehouse | None = None,
    to_score: DataFrame | None = None,
) -> JobResult:
    """Train as of ``day``, score its signups and add the inference date and run timestamp. Only reports are written.

    If there are no signups to score, the result is empty and nothing is written to ``warehouse``. Otherwise an empty
    training set raises an error, since it indicates missing input. Pass ``to_score`` to reuse the day's signups if they
    are already loaded.
    """
    day, to_score = as_date(day), signups if to_score is None else to_score
    # A single date needs no sliding window, and each model fits its encoder on rows it already caches.
    counts = DailyCounts.scan(
        signups, [day], settings.window_days, settings.tier_rules, models=()
    )
    sizes = counts.sizes.collect()
    segments = _get_segments_to_score(sizes, day)
    report_warehouse = warehouse if segments else None

    def train_and_score() -> JobResult:
        model, cohort = run_concurrently(
            signups.sparkSession,
            lambda: ProceedsModel.fit(
                signups,
                products,
                day,
                settings,
                segments,
                counts.statistics(segments)(day),
            ),
            lambda: cohorts.spread_cohort(
                to_score, day, sum(row.n_inference for row in sizes)
            ),
        )
        scored = _observe_forecasts(
            add_run_metadata(model.predict(cohort, with_details=True), day)
        )
        return JobResult(
            scored.result, publish_reports(scored.reports, report_warehouse)
        )

    def publish_input_reports() -> dict[str, DataFrame]:
        reports = {
            "Rows per split and segment": sort_report(counts.sizes, "user_type"),
            "Rows per country group": sort_report(
                counts.group_shares(day), "role", COUNTRY_GROUP
            ),
        }
        return publish_reports(reports, report_warehouse)

    forecast, reports = run_concurrently(
        signups.sparkSession, train_and_score, publish_input_reports
    )
    return JobResult(forecast.result, {**reports, **forecast.reports})


def run_daily_scoring(
    signups: DataFrame,
    products: DataFrame | None,
    warehouse: Warehouse,
    inference_date: DateLike | None = None,
    settings: ModelSettings = ModelSettings(),
) -> JobResult:
    """Score one day's signups (yesterday's by default) and append the forecasts to the predictions table.

    Returns the appended rows, read back from the table. Rerunning a date appends a new run and keeps earlier ones.
    """
    day = as_date(inference_date or days_before(date.today(), 1))
    forecast = forecast_day(signups, products, day, settings, warehouse)
    return JobResult(append_run(forecast.result, day, warehouse), forecast.reports)


def append_run(predictions: DataFrame, day: date, warehouse: Warehouse) -> DataFrame:
    """Append one day's predictions, if any, to the predictions table and read them back.

    ``predictions`` must already be checkpointed and include run metadata.
    """
    if predictions.isEmpty():
        return predictions
    history = PredictionHistory.within(warehouse, PREDICTIONS_TABLE)
    batch_id = f"daily-{uuid.uuid4().hex}"
    history.append(predictions, batch_id)
    return history.read_delivery(batch_id, [day], predictions.schema)


def forecast_adgroups(
    signups: DataFrame,
    products: DataFrame | None,
    inference_date: DateLike,
    settings: ModelSettings = ModelSettings(),
) -> JobResult:
    """Score one day's signups and aggregate the forecasts by ad group, including expected returns."""
    forecast = forecast_day(signups, products, inference_date, settings)
    return JobResult(roll_up(forecast.result), forecast.reports)


def backtest_matured_day(
    signups: DataFrame,
    products: DataFrame | None,
    warehouse: Warehouse,
    today: DateLike | None = None,
    inference_date: DateLike | None = None,
    append_to_table: bool = False,
    settings: ModelSettings = ModelSettings(),
) -> JobResult:
    """Score a date with known day-100 proceeds (100 days before ``today`` by default) and export the result as CSV.

    Returns the predictions read back from the export.
    """
    day = as_date(inference_date or days_before(today or date.today(), 100))
    forecast = forecast_day(signups, products, day, settings, warehouse)
    predictions = forecast.result
    export_dir = warehouse.export_csv(predictions, f"predictions_{day}", replace=True)
    if append_to_table and not predictions.isEmpty():
        PredictionHistory.within(warehouse, BACKTEST_TABLE).append(
            predictions, f"backtest-{uuid.uuid4().hex}"
        )

    samples = checkpoint(prediction_checks.sample_segments(predictions))
    reports = {
        "Sample predictions": samples.orderBy("user_type", "position"),
        "Statistics of the samples": prediction_checks.profile_predictions(
            samples
        ).orderBy("user_type", "measure"),
    }
    exported = warehouse.read_csv(export_dir, predictions.schema)
    return JobResult(
        exported,
        {**forecast.reports, **publish_reports(reports, warehouse)},
        {"predictions": export_dir},
    )


def _get_segments_to_score(sizes: Sequence[Row], day: date) -> list[str]:
    n_signups = {row.user_type: row.n_inference for row in sizes}
    segments = [segment for segment in SEGMENTS if n_signups[segment]]
    if not segments:
        logger.warning("There are no signups to score on %s", day)
    elif empty_training_sets := cohorts.find_empty_training_sets(sizes):
        details = ", ".join(
            f"{segment} at day {horizon}" for segment, horizon in empty_training_sets
        )
        raise EmptyTrainingSetError(
            f"Cannot score {day}: there are no matured training rows for {details}."
        )
    return segments


def _observe_forecasts(detailed_df: DataFrame) -> JobResult:
    """Checkpoint the predictions and observe report metrics in the same pass, to avoid recomputing or rereading them."""

    def build_segment_means(segment: str) -> Column:
        in_segment = col("user_type") == segment
        mean_exprs = {name: avg(when(in_segment, col(name))) for name in FORECASTS}
        return when(
            count_if(in_segment) > 0,
            struct(*alias_columns({"user_type": segment, **mean_exprs})),
        )

    prob = col("conversion_probability")
    repair_counts = {
        "n_rows": count(REPAIR_FLAGS[0]),
        **{flag: count_if(flag) for flag in REPAIR_FLAGS},
    }
    prob_stats = {
        "n_rows": count(prob),
        "min_probability": F.min(prob),
        "max_probability": F.max(prob),
    }
    report_exprs = {
        "Mean forecasts": array(*map(build_segment_means, SEGMENTS)),
        "Late payer forecasts that needed repair": array(
            struct(*alias_columns(repair_counts))
        ),
        "Conversion probabilities": array(struct(*alias_columns(prob_stats))),
    }
    predictions, metrics = checkpoint_with_metrics(detailed_df, report_exprs)
    schemas = {
        field.name: field.dataType.elementType
        for field in detailed_df.agg(*alias_columns(report_exprs)).schema
    }
    spark = detailed_df.sparkSession
    reports = {
        title: create_literal_table(spark, filter(None, rows), schemas[title])
        for title, rows in metrics.items()
    }
    return JobResult(predictions.drop(*DETAIL_COLUMN_TYPES), reports)
