"""Jobs that publish stored predictions to the reporting table, export them to CSV, and ingest them from CSV."""

import logging
from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    isnull,
    length,
    lit,
    trunc,
)

from cohortvalue.columns import (
    ADGROUP_DAY,
    FORECASTS,
    HORIZONS,
    MEASURES,
    SPEND,
    actual,
    expected,
)
from cohortvalue.functions.frames import alias_columns
from cohortvalue.functions.numeric import total
from cohortvalue.operators import rollup
from cohortvalue.operators.prediction_checks import (
    compute_calibration,
    summarize_revisions,
)
from cohortvalue.operators.profiling import audit_nulls
from cohortvalue.reporting import JobResult, publish_reports
from cohortvalue.runtime import checkpoint
from cohortvalue.sources.csv_files import CsvFiles, parse_date
from cohortvalue.sources.prediction_tables import LatestPredictions
from cohortvalue.sources.warehouse import Warehouse, timestamp_literal, utc_now

logger = logging.getLogger(__name__)

ROLLUP_TABLE = "adgroup_rollup"
LATEST_TABLE = "latest_predictions"
QUARANTINE_TABLE = "quarantined_records"

# The columns to read from prediction files for ingest_files and for calibrate_files.
INGESTED_COLUMNS = ("user_id", *ADGROUP_DAY, "user_type", *MEASURES)
CALIBRATION_COLUMNS = (
    "channel_group",
    "user_type",
    *map(actual, HORIZONS),
    *map(expected, HORIZONS),
)


def refresh_rollup(predictions: DataFrame, warehouse: Warehouse) -> JobResult:
    """Roll predictions up to ad group and day, audit the ratios for nulls, and replace the reporting table.

    The rollup is fully written before the existing table is modified. The result is read back from the new table.
    """
    totals = checkpoint(rollup.roll_up(predictions))
    null_audit = checkpoint(
        audit_nulls(
            totals, [name for name in rollup.RATIO_COLUMNS if name in totals.columns]
        )
    )
    for row in null_audit.filter("n_missing > 0").collect():
        logger.warning(
            "%s is missing in %d rows (%.2f%%)",
            row.column_name,
            row.n_missing,
            row.missing_pct,
        )
    table = warehouse.table(ROLLUP_TABLE)
    table.replace(totals)
    return JobResult(
        table.read(totals.schema),
        publish_reports({"Missing ratios": null_audit}, warehouse),
    )


def publish_latest_runs(predictions: DataFrame, warehouse: Warehouse) -> JobResult:
    """Merge runs into the latest predictions table in quarterly batches. A rerun replaces the rows for its date.

    The result is the table's audit trail: the dates each merge added or replaced, and how their forecasts changed.
    """
    latest_predictions = LatestPredictions.within(warehouse, LATEST_TABLE)
    for _, batch in split_runs_by_quarter(predictions):
        latest_predictions.merge(batch)
    return JobResult(
        summarize_revisions(latest_predictions.table.read_changes(predictions.schema))
    )


def export_by_date(predictions: DataFrame, warehouse: Warehouse) -> JobResult:
    """Write one CSV export per inference date, overwriting any existing export for that date.

    The result has control totals per export, computed by reading the exported files back.
    """
    labelled = predictions.withColumn(
        "export_name", concat(lit("predictions_"), col("inference_date"))
    )
    export_path = warehouse.export_csv(
        labelled, "predictions_by_date", split_by="export_name", replace=True
    )
    control_totals = {
        "n_rows": count("*"),
        "n_users": count("user_id"),
        "n_campaign_names": count_distinct("campaign_name"),
        "name_chars": total(length("campaign_name")) + total(length("adgroup_name")),
        "total_spend": total(SPEND),
        **{name: total(name) for name in FORECASTS},
    }
    exported = warehouse.read_csv(export_path, labelled.schema)
    return JobResult(
        exported.groupBy("export_name").agg(*alias_columns(control_totals)),
        exports={"predictions": export_path},
    )


def ingest_files(files: CsvFiles, warehouse: Warehouse) -> JobResult:
    """Parse the dates and measures in prediction files. Records without a valid date are quarantined as raw text."""
    records = checkpoint(files.records.withColumn("day", parse_date("report_date")))
    invalid_records = records.filter("day IS NULL").drop("day")
    warehouse.table(QUARANTINE_TABLE).append(
        invalid_records.withColumn("set_aside_at", timestamp_literal(utc_now()))
    )
    counts = records.agg(
        count("day").alias("records_kept"),
        count_if(isnull("day")).alias("records_set_aside"),
    )
    valid_records = (
        records.filter("day IS NOT NULL")
        .withColumn("report_date", col("day"))
        .drop("day")
    )
    return JobResult(
        rollup.coerce_measures(valid_records),
        _publish_record_counts(files, counts, warehouse),
    )


def calibrate_files(files: CsvFiles, warehouse: Warehouse | None = None) -> JobResult:
    """Check the forecasts in prediction files against their actuals, regardless of record date."""
    records = checkpoint(rollup.coerce_measures(files.records))
    counts = records.agg(count("*").alias("records_read"))
    return JobResult(
        compute_calibration(records), _publish_record_counts(files, counts, warehouse)
    )


def split_runs_by_quarter(predictions: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Split runs by calendar quarter of ``predicted_at``, oldest first, to load a long history in bounded batches."""
    quarter = trunc(col("predicted_at").cast("date"), "quarter")
    for (quarter_start,) in sorted(predictions.select(quarter).distinct().collect()):
        bounds = (lit(quarter_start), add_months(lit(quarter_start), 3))
        start_ts, end_ts = (bound.cast("timestamp_ntz") for bound in bounds)
        yield quarter_start, predictions.filter(
            (col("predicted_at") >= start_ts) & (col("predicted_at") < end_ts)
        )


def _publish_record_counts(
    files: CsvFiles, record_counts: DataFrame, warehouse: Warehouse | None
) -> dict[str, DataFrame]:
    files_read = files.files.agg(count("*")).scalar().alias("files_read")
    return publish_reports(
        {"Files and records": record_counts.select(files_read, "*")}, warehouse
    )
