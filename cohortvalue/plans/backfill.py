"""Backfill jobs that score each past date with models trained only on data that had matured by that date."""

import logging
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from cohortvalue.columns import NO_SEGMENT
from cohortvalue.errors import InputError
from cohortvalue.functions.dates import DateLike, parse_dates, date_range
from cohortvalue.functions.frames import create_literal_table, stack
from cohortvalue.models.proceeds import (
    ModelSettings,
    ProceedsModel,
    create_empty_predictions,
)
from cohortvalue.operators import cohorts
from cohortvalue.operators.rollup import performance_by_run_date
from cohortvalue.operators.training_history import (
    DailyCounts,
    EncoderHistory,
    RunStatistics,
)
from cohortvalue.reporting import JobResult, sort_report, publish_reports
from cohortvalue.runtime import checkpoint, map_concurrently
from cohortvalue.sources.prediction_tables import PredictionHistory, add_run_metadata
from cohortvalue.sources.warehouse import Warehouse, add_timestamp_suffix, utc_now

logger = logging.getLogger(__name__)

BACKFILL_TABLE = "backfill_predictions"
MULTI_DATE_TABLE = "multi_date_predictions"
FAILED_DATES = "Failed dates"
MAX_CONCURRENT_DATES = 4

_RUN_KEYS = ("inference_date", "user_type")


def resolve_run_dates(
    dates: Iterable[DateLike] | None,
    first: DateLike | None,
    last: DateLike | None,
    step_days: int,
) -> list[date]:
    """Resolve the backfill dates from either an explicit list or a range with a step."""
    if (dates is None) == (first is None or last is None):
        raise InputError("Give either a list of dates, or a first and a last date.")
    return parse_dates(date_range(first, last, step_days) if dates is None else dates)


def find_skipped_runs(sizes: DataFrame) -> DataFrame:
    """Return the dates and segments from ``cohorts.compute_window_sizes`` that cannot be scored, with the reason."""
    reason = when(col("n_inference") == 0, "nobody to score").otherwise(
        "no training rows"
    )
    skipped = sizes.filter(~col("is_runnable") & (col("user_type") != NO_SEGMENT))
    return sort_report(skipped.select(*_RUN_KEYS, reason.alias("reason")), *_RUN_KEYS)


def fit_encoder_history(
    signups: DataFrame,
    dates: Iterable[DateLike] | None = None,
    first: DateLike | None = None,
    last: DateLike | None = None,
    settings: ModelSettings = ModelSettings(),
) -> EncoderHistory:
    """Fit every classifier's imputation values, scales and one-hot indices for a list or daily range of dates."""
    days = resolve_run_dates(dates, first, last, step_days=1)
    return EncoderHistory.fit(
        DailyCounts.scan(signups, days, settings.window_days, settings.tier_rules)
    )


def run_backfill(
    signups: DataFrame,
    products: DataFrame | None,
    warehouse: Warehouse,
    dates: Iterable[DateLike] | None = None,
    first: DateLike | None = None,
    last: DateLike | None = None,
    settings: ModelSettings = ModelSettings(),
    name: str | None = None,
) -> JobResult:
    """Score a list or daily range of dates, append the predictions to the backfill table and export them as CSV.

    Each date is committed separately, so a rerun after an interruption or failure processes only the missing dates. To
    rescore the same dates, use a different ``name``. The result contains this backfill's rows, read from the table.
    Failed dates are recorded in a report and skipped; the backfill raises only if every date fails.
    """
    days = resolve_run_dates(dates, first, last, step_days=1)
    span = f"{days[0]}_to_{days[-1]}"
    history = PredictionHistory.within(warehouse, BACKFILL_TABLE)
    delivery_id = name or f"backfill_{span}"
    runs = _Runs.plan(signups, products, days, settings)
    pending = sorted(runs.segments.keys() - history.dates(delivery_id, days))

    def backfill_date(day: date) -> Exception | None:
        try:
            history.append(runs.score(day), delivery_id)
        except Exception as error:
            logger.exception("Scoring %s failed; going on with the other dates", day)
            return error
        return None

    errors = map_concurrently(
        signups.sparkSession, backfill_date, pending, MAX_CONCURRENT_DATES
    )
    failures = [
        (day, f"{type(error).__name__}: {error}")
        for day, error in zip(pending, errors)
        if error
    ]
    if failures and len(failures) == len(runs.segments):
        raise RuntimeError(f"Every date of the backfill {span} failed.") from errors[0]
    predictions = history.read_delivery(delivery_id, days, runs.nothing().schema)
    failures_df = create_literal_table(
        signups.sparkSession, failures, "inference_date date, error string"
    )
    export_dir = warehouse.export_csv(predictions, f"predictions_{span}", replace=True)
    reports = publish_reports({**runs.reports(), FAILED_DATES: failures_df}, warehouse)
    return JobResult(predictions, reports, {"predictions": export_dir})


def run_backfill_report(
    signups: DataFrame,
    products: DataFrame | None,
    warehouse: Warehouse,
    dates: Iterable[DateLike] | None = None,
    first: DateLike | None = None,
    last: DateLike | None = None,
    step_days: int = 30,
    settings: ModelSettings = ModelSettings(),
) -> JobResult:
    """Score dates at intervals, overwrite the multi-date table, and report ROI by date, channel and country group.

    To keep dates comparable, a segment is scored only if both of its training windows have rows. If no date can
    be scored, nothing is written.
    """
    runs = _Runs.plan(
        signups,
        products,
        resolve_run_dates(dates, first, last, step_days),
        settings,
        need_both_windows=True,
    )
    scored = map_concurrently(
        signups.sparkSession,
        lambda day: checkpoint(runs.score(day)),
        runs.segments,
        MAX_CONCURRENT_DATES,
    )
    predictions = stack([runs.nothing(), *scored])
    exports = {}
    if scored:
        warehouse.table(MULTI_DATE_TABLE, partition_by=["inference_date"]).replace(
            predictions
        )
        exports["predictions"] = warehouse.export_csv(
            predictions, add_timestamp_suffix(MULTI_DATE_TABLE, utc_now())
        )
    else:
        logger.warning("No date could be scored, so nothing is written")
    reports = publish_reports(runs.reports(), warehouse if scored else None)
    return JobResult(performance_by_run_date(predictions), reports, exports)


@dataclass(frozen=True)
class _Runs:
    """A backfill plan with the size of every window and the segments to score on each runnable date.

    The ``statistics`` (tiers and encoders) for all dates are computed from a single scan.
    """

    signups: DataFrame
    products: DataFrame | None
    settings: ModelSettings
    sizes: DataFrame
    segments: dict[date, list[str]]
    n_scored: Counter[date]
    statistics: Callable[[date], RunStatistics]

    @classmethod
    def plan(
        cls,
        signups: DataFrame,
        products: DataFrame | None,
        days: Sequence[date],
        settings: ModelSettings,
        need_both_windows: bool = False,
    ) -> "_Runs":
        counts = DailyCounts.scan(
            signups, days, settings.window_days, settings.tier_rules
        )
        sizes = counts.sizes
        if need_both_windows:
            sizes = sizes.withColumn(
                "is_runnable",
                expr("is_runnable AND n_train_d8 > 0 AND n_train_d100 > 0"),
            )
        segments, n_scored = {}, Counter()
        for run in sorted(sizes.filter("is_runnable").collect()):
            segments.setdefault(run.inference_date, []).append(run.user_type)
            n_scored[run.inference_date] += run.n_inference
        statistics = counts.statistics(
            {segment for day_segments in segments.values() for segment in day_segments}
        )
        return cls(signups, products, settings, sizes, segments, n_scored, statistics)

    def score(self, day: date) -> DataFrame:
        fit_args = (self.settings, self.segments[day], self.statistics(day))
        model = ProceedsModel.fit(self.signups, self.products, day, *fit_args)
        return add_run_metadata(
            model.predict(cohorts.spread_cohort(self.signups, day, self.n_scored[day])),
            day,
        )

    def nothing(self) -> DataFrame:
        return add_run_metadata(
            create_empty_predictions(self.signups), col("report_date")
        )

    def reports(self) -> dict[str, DataFrame]:
        return {
            "Rows per date, split and segment": sort_report(self.sizes, *_RUN_KEYS),
            "Skipped dates and segments": find_skipped_runs(self.sizes),
        }
