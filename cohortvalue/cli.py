"""Run a batch job from the command line: ``python -m cohortvalue JOB INPUT OUTPUT [options]``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cohortvalue.errors import InputError
from cohortvalue.functions.dates import as_date, days_before
from cohortvalue.models.lag_payer import CALIBRATION_FOLDS, LAG_BOOSTING, LAG_FOREST
from cohortvalue.models.proceeds import ModelSettings
from cohortvalue.models.trial import TRIAL_LEARNER
from cohortvalue.operators.cohorts import TRAINING_WINDOW_DAYS
from cohortvalue.operators.pairing import ForecastSides
from cohortvalue.plans import (
    backfill,
    evaluation,
    exploration,
    lag_validation,
    model_selection,
    publishing,
    saved_models,
    scoring,
    trial_tuning,
)
from cohortvalue.reporting import JobResult, log_preview, publish_reports
from cohortvalue.runtime import JOB_SETTINGS
from cohortvalue.sources import schemas
from cohortvalue.sources.csv_files import read_csv_folder
from cohortvalue.sources.readers import Inputs
from cohortvalue.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

Options = argparse.Namespace
Job = Callable[[Inputs, Warehouse, Options], JobResult]

EVALUATIONS = {
    "daily": evaluation.compare_forecasts,
    "strict": evaluation.compare_on_strict_keys,
    "adgroups": evaluation.compare_adgroup_totals,
    "audit": evaluation.audit_proceeds,
    "daily-winners": evaluation.analyze_daily_winners,
    "adgroup-winners": evaluation.analyze_adgroup_winners,
}

_OPTION_SPECS = {
    "--date": {"type": as_date, "help": "the day to run for, as yyyy-MM-dd"},
    "--dates": {
        "type": as_date,
        "nargs": "+",
        "help": "the days to run for; or give --first and --last",
    },
    "--first": {"type": as_date, "help": "the start of a range of days"},
    "--last": {"type": as_date, "help": "the end of a range of days"},
    "--step-days": {
        "type": int,
        "default": 30,
        "help": "days between the dates of a range",
    },
    "--window-days": {
        "type": int,
        "default": TRAINING_WINDOW_DAYS,
        "help": "days of matured signups to train on",
    },
    "--boost-late-payers": {
        "action": "store_true",
        "help": "use boosted trees for late payers, at far greater cost",
    },
    "--calibrate": {
        "action": "store_true",
        "help": "calibrate the late payers' purchase probabilities",
    },
    "--model": {
        "default": saved_models.MODEL_NAME,
        "help": "the name of a saved model",
    },
    "--halving": {
        "action": "store_true",
        "help": "narrow the settings down by successive halving",
    },
    "--quick": {
        "action": "store_true",
        "help": "try a few settings instead of the whole grid, which takes hours",
    },
    "--max-training-rows": {
        "type": int,
        "help": "fit each candidate on a sample of about this many rows",
    },
    "--from-table": {
        "help": "read this table of the output folder, such as predictions, instead of the input"
    },
    "--report": {
        "choices": EVALUATIONS,
        "default": "daily",
        "help": "which comparison to make",
    },
}
_MODEL_OPTIONS = ("--window-days", "--boost-late-payers", "--calibrate")
_SEARCH_OPTIONS = ("--quick", "--max-training-rows")
_DATE_OPTIONS = ("--dates", "--first", "--last")


def _run_score(inputs: Inputs, output: Warehouse, options: Options) -> JobResult:
    """Forecast one day's signups (default: yesterday's) and append them to the predictions table."""
    return scoring.run_daily_scoring(
        inputs.signups(),
        inputs.products(),
        output,
        options.date,
        _build_model_settings(options),
    )


def _run_train(inputs: Inputs, output: Warehouse, options: Options) -> JobResult:
    """Train the segment models as of a day (default: yesterday) and save them."""
    run_date = options.date or days_before(date.today(), 1)
    settings = _build_model_settings(options)
    return saved_models.train_and_save(
        inputs.signups(), inputs.products(), output, run_date, settings, options.model
    )


def _run_score_saved(inputs: Inputs, output: Warehouse, options: Options) -> JobResult:
    """Forecast one day's signups (default: yesterday's) with saved models, and append them to the predictions table."""
    return saved_models.score_with_saved_model(
        inputs.signups(), output, options.date, options.model
    )


def _run_ageing_report(
    inputs: Inputs, output: Warehouse, options: Options
) -> JobResult:
    """Report the weekly errors of saved models on all signups that have matured since they were trained."""
    return saved_models.track_model_drift(inputs.signups(), output, options.model)


def _run_decile_report(
    inputs: Inputs, output: Warehouse, options: Options
) -> JobResult:
    """Train the late payer model as of a day (default: 100 days ago) and check its probabilities on later signups."""
    run_date = options.date or days_before(date.today(), 100)
    return lag_validation.check_calibration(
        inputs.signups(), run_date, _build_model_settings(options), output
    )


def _run_backtest(inputs: Inputs, output: Warehouse, options: Options) -> JobResult:
    """Forecast a matured day (default: 100 days ago) beside its actuals, and export it."""
    return scoring.backtest_matured_day(
        inputs.signups(),
        inputs.products(),
        output,
        inference_date=options.date,
        settings=_build_model_settings(options),
    )


def _run_backfill(inputs: Inputs, output: Warehouse, options: Options) -> JobResult:
    """Forecast past days, each with models of its own. Run it again to resume."""
    date_args = (options.dates, options.first, options.last)
    return backfill.run_backfill(
        inputs.signups(),
        inputs.products(),
        output,
        *date_args,
        _build_model_settings(options),
    )


def _run_backfill_report(
    inputs: Inputs, output: Warehouse, options: Options
) -> JobResult:
    """Forecast a few spaced days and report their returns by channel and country group."""
    date_args = (options.dates, options.first, options.last, options.step_days)
    return backfill.run_backfill_report(
        inputs.signups(),
        inputs.products(),
        output,
        *date_args,
        _build_model_settings(options),
    )


def _run_publish_latest(
    inputs: Inputs, output: Warehouse, options: Options
) -> JobResult:
    """Publish the newest run of each date from the stored predictions, and report how reruns moved the forecasts."""
    return publishing.publish_latest_runs(
        _read_stored_predictions(inputs, output, options), output
    )


def _run_rollup(inputs: Inputs, output: Warehouse, options: Options) -> JobResult:
    """Rebuild the ad-group reporting table from the stored predictions."""
    return publishing.refresh_rollup(
        _read_stored_predictions(inputs, output, options), output
    )


def _run_evaluate(inputs: Inputs, output: Warehouse, options: Options) -> JobResult:
    """Compare the challenger forecast, or a rollup of your own, with the incumbent, and export the findings."""
    if options.from_table:
        challenger = schemas.conform(
            output.table(options.from_table).read(), schemas.CHALLENGER, keep_nan=True
        )
    else:
        challenger = inputs.challenger(keep_nan=True)
    return EVALUATIONS[options.report](
        ForecastSides.of(challenger, inputs.incumbent(keep_nan=True)), output
    )


def _run_evaluate_backfill(
    inputs: Inputs, output: Warehouse, options: Options
) -> JobResult:
    """Backfill past days, roll them up, and compare that rollup with the incumbent."""
    tables = (inputs.signups(), inputs.products(), inputs.incumbent(keep_nan=True))
    return evaluation.evaluate_backfill(
        *tables,
        output,
        options.dates,
        options.first,
        options.last,
        _build_model_settings(options),
    )


def _run_profile(inputs: Inputs, output: Warehouse, options: Options) -> JobResult:
    """Report where the matured revenue of the year before a day (default: today) came from."""
    return exploration.profile_cohorts(inputs.signups(), options.date, output)


def _run_calibrate_files(
    inputs: Inputs, output: Warehouse, options: Options
) -> JobResult:
    """Check forecasts against actuals in an input folder of exported CSV files."""
    exports_df = read_csv_folder(
        inputs.spark, inputs.location, publishing.CALIBRATION_COLUMNS
    )
    return publishing.calibrate_files(exports_df, output)


def _run_tune(inputs: Inputs, output: Warehouse, options: Options) -> JobResult:
    """Search the trial model's parameters on hold-out days, listed or drawn from a range. Run it again to resume."""
    date_bounds = (
        (options.first, options.last) if options.first or options.last else None
    )
    return trial_tuning.search_trial_parameters(
        inputs.signups(),
        output,
        dates=options.dates,
        draw_between=date_bounds,
        window_days=options.window_days,
        base=replace(TRIAL_LEARNER, max_training_rows=options.max_training_rows),
        one_at_a_time=options.quick,
    )


def _run_compare_families(
    inputs: Inputs, output: Warehouse, options: Options
) -> JobResult:
    """Compare tuned forests and boosted trees for trial conversion. Run it again to resume."""
    grids = (
        model_selection.SCREENING_FAMILIES
        if options.quick
        else model_selection.FAMILIES
    )
    families = {
        family: [
            replace(learner, max_training_rows=options.max_training_rows)
            for learner in learners
        ]
        for family, learners in grids.items()
    }
    factor = model_selection.HALVING_FACTOR if options.halving else None
    return model_selection.compare_families(
        inputs.signups(), families, warehouse=output, halving_factor=factor
    )


JOBS: dict[str, tuple[Job, Sequence[str]]] = {
    "score": (_run_score, ("--date", *_MODEL_OPTIONS)),
    "train": (_run_train, ("--date", "--model", *_MODEL_OPTIONS)),
    "score-saved": (_run_score_saved, ("--date", "--model")),
    "ageing": (_run_ageing_report, ("--model",)),
    "deciles": (_run_decile_report, ("--date", *_MODEL_OPTIONS)),
    "backtest": (_run_backtest, ("--date", *_MODEL_OPTIONS)),
    "backfill": (_run_backfill, (*_DATE_OPTIONS, *_MODEL_OPTIONS)),
    "backfill-report": (
        _run_backfill_report,
        (*_DATE_OPTIONS, "--step-days", *_MODEL_OPTIONS),
    ),
    "publish-latest": (_run_publish_latest, ("--from-table",)),
    "rollup": (_run_rollup, ("--from-table",)),
    "evaluate": (_run_evaluate, ("--report", "--from-table")),
    "evaluate-backfill": (_run_evaluate_backfill, (*_DATE_OPTIONS, *_MODEL_OPTIONS)),
    "profile": (_run_profile, ("--date",)),
    "calibrate-files": (_run_calibrate_files, ()),
    "tune": (_run_tune, (*_DATE_OPTIONS, "--window-days", *_SEARCH_OPTIONS)),
    "compare-families": (_run_compare_families, (*_SEARCH_OPTIONS, "--halving")),
}

# These jobs write their own result to a table or export. All other results are stored as reports.
_JOBS_WITH_STORED_RESULT = (
    "score",
    "score-saved",
    "backtest",
    "backfill",
    "rollup",
    "evaluate-backfill",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job in the Spark session configured by the launcher, and publish its reports and result."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    package_logger = logging.getLogger("cohortvalue")
    previous_level = package_logger.level
    package_logger.setLevel(logging.INFO)
    try:
        _run_job(options)
    finally:
        # INFO logging rereads every report for a preview. Restore the level so the caller's later jobs avoid that cost.
        package_logger.setLevel(previous_level)


def _run_job(options: argparse.Namespace) -> None:
    spark = (
        SparkSession.builder.appName(f"cohortvalue {options.job}")
        .config(map=JOB_SETTINGS)
        .getOrCreate()
    )
    inputs = Inputs(spark, options.input, options.in_catalog)
    try:
        output = Warehouse(spark, options.output, options.database)
        job_result = JOBS[options.job][0](inputs, output, options)
    except (InputError, AnalysisException) as error:
        raise SystemExit(f"error: {error}") from error
    if options.job in _JOBS_WITH_STORED_RESULT:
        log_preview("Result", job_result.result)
    else:
        publish_reports({f"Result of {options.job}": job_result.result}, output)
    for export_dir in job_result.exports.values():
        logger.info("Exported %s", export_dir)
    if (
        backfill.FAILED_DATES in job_result.reports
        and not job_result.reports[backfill.FAILED_DATES].isEmpty()
    ):
        raise SystemExit(
            "error: Some dates failed; run the backfill again to retry them."
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cohortvalue", description="Forecast signup revenue and marketing return."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, (job, flags) in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("input", help="the folder of input tables")
        subparser.add_argument("output", help="the folder for tables and exports")
        subparser.add_argument(
            "--in-catalog", action="store_true", help="the input is a catalog database"
        )
        subparser.add_argument(
            "--database",
            help="a catalog database in which to register the written tables",
        )
        for flag in flags:
            subparser.add_argument(flag, **_OPTION_SPECS[flag])
    return parser


def _read_stored_predictions(
    inputs: Inputs, output: Warehouse, options: Options
) -> DataFrame:
    return (
        output.table(options.from_table).read()
        if options.from_table
        else inputs.predictions()
    )


def _build_model_settings(options: Options) -> ModelSettings:
    return ModelSettings(
        options.window_days,
        lag_learner=LAG_BOOSTING if options.boost_late_payers else LAG_FOREST,
        calibration_folds=CALIBRATION_FOLDS if options.calibrate else None,
    )
