"""Queries over predictions stored or exported by previous runs."""

from pyspark.sql import DataFrame, SparkSession

from cohortvalue.columns import FORECASTS, TRIAL
from cohortvalue.operators import bounds, prediction_checks
from cohortvalue.operators.accuracy import compute_error_metrics
from cohortvalue.operators.rollup import performance_by_run_date
from cohortvalue.plans import publishing
from cohortvalue.plans.scoring import PREDICTIONS_TABLE
from cohortvalue.reporting import publish_reports
from cohortvalue.runtime import checkpoint
from cohortvalue.sources.prediction_tables import LatestPredictions, PredictionHistory
from cohortvalue.sources.readers import Inputs
from cohortvalue.sources.warehouse import Warehouse


def adgroup_rollup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and read back the daily ad group reporting table, including returns and cost per acquisition."""
    return publishing.refresh_rollup(
        Inputs(spark, data_dir).predictions(), Warehouse.scratch(spark)
    ).result


def run_date_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend, revenue and returns by inference date, with breakdowns by channel and country group."""
    return performance_by_run_date(Inputs(spark, data_dir).predictions())


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast and actual proceeds by channel and segment at day 8 and day 100."""
    return prediction_checks.compute_calibration(Inputs(spark, data_dir).predictions())


def forecast_bounds_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored forecasts, repairing negative values and late-payer forecasts that decrease with the horizon."""
    repaired = bounds.repair_stored_forecasts(Inputs(spark, data_dir).predictions())
    publish_reports({"Forecasts that needed repair": bounds.count_repairs(repaired)})
    id_columns = ("user_id", "inference_date", "user_type")
    return repaired.select(
        *id_columns, "eur_proceeds_d0", *FORECASTS, *bounds.REPAIR_FLAGS
    )


def forecast_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user-level day-8 error metrics by inference date and segment."""
    return compute_error_metrics(
        Inputs(spark, data_dir).predictions(), by=["inference_date", "user_type"]
    )


def daily_error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of signed trial forecast errors for each inference date."""
    errors = prediction_checks.compute_daily_errors(
        Inputs(spark, data_dir).predictions(), TRIAL
    )
    return errors.histogram(keep_empty_bins=False).drop("measure")


def approx_error_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the density of signed trial forecast errors for each inference date, to within 1% of its peak."""
    densities = prediction_checks.compute_daily_errors(
        Inputs(spark, data_dir).predictions(), TRIAL
    ).density(exact=False)
    return densities.withColumnRenamed("value", "error").drop("measure")


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate absolute error quantiles by horizon and segment using a single-pass sketch."""
    return prediction_checks.approximate_error_quantiles(
        Inputs(spark, data_dir).predictions()
    )


def prediction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of actual and forecast proceeds by segment."""
    return prediction_checks.profile_predictions(Inputs(spark, data_dir).predictions())


def segment_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 30 predictions per segment for manual inspection."""
    samples = checkpoint(
        prediction_checks.sample_segments(Inputs(spark, data_dir).predictions())
    )
    publish_reports(
        {
            "Statistics of the samples": prediction_checks.profile_predictions(
                samples
            ).orderBy("user_type", "measure")
        }
    )
    return samples


def predictions_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one CSV per inference date and return totals from the exported files for reconciliation."""
    return publishing.export_by_date(
        Inputs(spark, data_dir).predictions(), Warehouse.scratch(spark)
    ).result


def predictions_append_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all runs, including reruns, to a history table and summarize each stored run."""
    predictions = Inputs(spark, data_dir).predictions()
    history = PredictionHistory.within(Warehouse.scratch(spark), PREDICTIONS_TABLE)
    for quarter, runs in publishing.split_runs_by_quarter(predictions):
        history.append(runs, delivery=f"quarter-{quarter}")
    return prediction_checks.summarize_runs(history.read(predictions.schema))


def predictions_replace_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all runs into a table where a rerun overwrites its date partition, and return the table's rows."""
    predictions = Inputs(spark, data_dir).predictions()
    latest = LatestPredictions.within(Warehouse.scratch(spark), publishing.LATEST_TABLE)
    for _, runs in publishing.split_runs_by_quarter(predictions):
        latest.merge(runs)
    id_columns = (
        "inference_date",
        "predicted_at",
        "user_id",
        "user_type",
        "adgroup_id",
    )
    return latest.read(predictions.schema).select(
        *id_columns, "eur_proceeds_d8", *FORECASTS
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all runs by quarter and compare table versions to show how reruns changed published forecasts."""
    return publishing.publish_latest_runs(
        Inputs(spark, data_dir).predictions(), Warehouse.scratch(spark)
    ).result


def csv_folder_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest prediction exports with any header layout into one typed table, excluding records with invalid dates."""
    files = Inputs(spark, data_dir).prediction_files(publishing.INGESTED_COLUMNS)
    return publishing.ingest_files(files, Warehouse.scratch(spark)).result


def csv_folder_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``calibration_report`` from exported prediction files."""
    files = Inputs(spark, data_dir).prediction_files(publishing.CALIBRATION_COLUMNS)
    return publishing.calibrate_files(files).result
