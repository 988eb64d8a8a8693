"""Job results and report publishing."""

import logging
import re
from collections.abc import Mapping
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame

from cohortvalue.runtime import map_concurrently
from cohortvalue.sources.warehouse import Warehouse, add_timestamp_suffix, utc_now

logger = logging.getLogger(__name__)

REPORTS_FOLDER = "reports"
PREVIEW_ROWS = 100


@dataclass(frozen=True)
class JobResult:
    """A job's main output, supplementary reports keyed by title, and export folders keyed by name."""

    result: DataFrame
    reports: Mapping[str, DataFrame] = field(default_factory=dict)
    exports: Mapping[str, str] = field(default_factory=dict)


def sort_report(report: DataFrame, *sort_columns: Column | str) -> DataFrame:
    """Sort a report whose size does not grow with signup volume. Using one partition avoids two sampling jobs."""
    return report.coalesce(1).sortWithinPartitions(*sort_columns)


def publish_reports(
    reports: Mapping[str, DataFrame], warehouse: Warehouse | None = None
) -> dict[str, DataFrame]:
    """Write each full report as Parquet to ``reports/<title>_<time>`` and return DataFrames backed by those files.

    ``warehouse`` defaults to a new scratch folder under the shared folder. Each path is logged with a preview.
    """
    if not reports:
        return {}
    spark = next(iter(reports.values())).sparkSession
    run_at = utc_now()
    folder = (warehouse or Warehouse.scratch(spark)).path(REPORTS_FOLDER)

    def publish(title: str) -> tuple[str, DataFrame]:
        name = "_".join(re.findall("[a-z0-9]+", title.lower().replace("'", "")))
        path = f"{folder}/{add_timestamp_suffix(name, run_at)}"
        reports[title].write.parquet(path)
        published = spark.read.schema(reports[title].schema).parquet(path)
        log_preview(f"{title}, in {path}", published)
        return title, published

    return dict(map_concurrently(spark, publish, reports))


def log_preview(heading: str, df: DataFrame) -> None:
    """Log the first rows of a stored table. No Spark action runs unless INFO logging is enabled."""
    if logger.isEnabledFor(logging.INFO):
        rows = df.take(PREVIEW_ROWS + 1)
        text = pd.DataFrame(rows[:PREVIEW_ROWS], columns=df.columns).to_string(
            index=False, max_colwidth=120
        )
        note = (
            f"\n(a preview of {PREVIEW_ROWS} rows)" if len(rows) > PREVIEW_ROWS else ""
        )
        logger.info("%s\n%s%s", heading, text if rows else "(no rows)", note)
