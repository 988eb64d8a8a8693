"""Jobs that evaluate a challenger forecast against the incumbent and export the results."""

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit

from cohortvalue.errors import NothingToCompareError
from cohortvalue.functions.dates import DateLike
from cohortvalue.functions.frames import create_literal_table, round_double_columns
from cohortvalue.functions.numeric import percent, total
from cohortvalue.models.proceeds import ModelSettings
from cohortvalue.operators import discrepancies, winners
from cohortvalue.operators.accuracy import compare_models
from cohortvalue.operators.pairing import (
    ADGROUP_KEYS,
    FALLBACK_KEYS,
    STRICT_KEYS,
    ForecastSides,
)
from cohortvalue.operators.profiling import compute_value_shares
from cohortvalue.plans.backfill import run_backfill
from cohortvalue.plans.publishing import refresh_rollup
from cohortvalue.reporting import JobResult, sort_report, publish_reports
from cohortvalue.runtime import checkpoint, run_concurrently, map_concurrently
from cohortvalue.sources.warehouse import Warehouse, add_timestamp_suffix, utc_now

logger = logging.getLogger(__name__)


def compare_forecasts(sides: ForecastSides, warehouse: Warehouse) -> JobResult:
    """Compare the models' forecast accuracy on paid ad-group days, overall and per channel.

    Rows are joined on day and ad group, falling back to day, channel and network if no ad group matches.
    """
    sides = sides.on_challenger_dates()
    join_keys = sides.comparable().choose_keys(ADGROUP_KEYS, FALLBACK_KEYS)
    return _evaluate_pairs(
        sides.cleaned().colocated_pairs(join_keys, warehouse.database),
        sides,
        join_keys,
        warehouse,
    )


def evaluate_backfill(
    signups: DataFrame,
    products: DataFrame | None,
    incumbent: DataFrame,
    warehouse: Warehouse,
    dates: Iterable[DateLike] | None = None,
    start_date: DateLike | None = None,
    end_date: DateLike | None = None,
    settings: ModelSettings = ModelSettings(),
) -> JobResult:
    """Backtest the models end to end: backfill a list or range of days, roll them up, and compare with the incumbent.

    Each step reads the previous step's written output. Returns the joined pairs, labelled with the ``key_set`` used,
    plus the reports and exports of all steps. If no rows match, this is reported instead of raising an error.
    """
    backfill = run_backfill(
        signups, products, warehouse, dates, start_date, end_date, settings
    )
    rollup = refresh_rollup(backfill.result, warehouse)
    sides = ForecastSides.of(rollup.result, incumbent).on_challenger_dates()
    try:
        join_keys = sides.comparable().choose_keys(ADGROUP_KEYS, FALLBACK_KEYS)
    except NothingToCompareError as error:
        logger.warning("Nothing could be paired. %s", error)
        join_keys, pairs = [], sides.cleaned().pairs()
        reports, exports = {}, {}
        summary_report = {
            "Nothing could be paired": create_literal_table(
                warehouse.spark, [(str(error),)], "reason string"
            )
        }
    else:
        pairs = sides.cleaned().colocated_pairs(join_keys, warehouse.database)
        evaluation = _evaluate_pairs(pairs, sides, join_keys, warehouse)
        reports, exports = evaluation.reports, evaluation.exports
        summary_report = {"Errors overall and per channel": evaluation.result}
    return JobResult(
        pairs.select(
            lit("adgroup" if "adgroup_id" in join_keys else "fallback").alias(
                "key_set"
            ),
            "*",
        ),
        {
            **backfill.reports,
            **rollup.reports,
            **reports,
            **publish_reports(summary_report, warehouse),
        },
        {**backfill.exports, **exports},
    )


def compare_on_strict_keys(sides: ForecastSides, warehouse: Warehouse) -> JobResult:
    """Like ``compare_forecasts``, but join on the full attribution key and keep unpaid rows and small forecasts as is."""
    sides = sides.on_challenger_dates()
    join_keys = sides.choose_keys(STRICT_KEYS, FALLBACK_KEYS)
    pairs = sides.colocated_pairs(join_keys, warehouse.database)
    metrics = checkpoint(compare_models(pairs))
    reports = {
        "Keys used": _build_keys_df(join_keys, warehouse.spark),
        "Differences between the sides' actuals": discrepancies.reconcile(pairs),
    }
    exports = {
        "strict_model_comparison": pairs,
        "strict_channel_metrics": _select_channel_metrics(metrics),
    }
    return _publish_outputs(metrics, reports, exports, warehouse)


def compare_adgroup_totals(sides: ForecastSides, warehouse: Warehouse) -> JobResult:
    """Compare the models on each ad group's total over the whole period, where daily noise cancels out."""
    totals = checkpoint(sides.on_challenger_dates().cleaned().adgroup_totals())
    metrics = checkpoint(compare_models(totals, own_actuals=True).drop("n_pairs"))
    return _publish_outputs(
        metrics,
        {},
        {
            "adgroup_totals": totals,
            "adgroup_channel_metrics": _select_channel_metrics(metrics),
        },
        warehouse,
    )


def audit_proceeds(sides: ForecastSides, warehouse: Warehouse) -> JobResult:
    """Find ad-group days where actual proceeds differ between the two tables."""
    sides = sides.on_challenger_dates()
    pairs = (
        sides.cleaned()
        .pairs()
        .select(
            *discrepancies.DISPLAY_DIMENSIONS,
            "adgroup_id",
            *discrepancies.ACTUAL_COLUMNS
        )
    )
    mismatches = checkpoint(discrepancies.find_proceeds_discrepancies(pairs))
    n_pairs = sides.date_coverage().agg(total("n_complete")).scalar()
    counts = mismatches.agg(count("*").alias("n_significant")).select(
        n_pairs.alias("n_rows"), "n_significant"
    )
    reports = {
        "Pairs whose proceeds differ": counts.withColumn(
            "significant_pct", percent("n_significant", "n_rows")
        ),
        "Spread of the differences": discrepancies.summary(mismatches),
    }
    daily_summary = round_double_columns(
        discrepancies.summarize_by_dimension(mismatches, dimensions=["date"])
    ).orderBy("group_value")
    return _publish_outputs(
        mismatches,
        reports,
        {"proceeds_differences": mismatches, "daily_differences": daily_summary},
        warehouse,
    )


def analyze_daily_winners(sides: ForecastSides, warehouse: Warehouse) -> JobResult:
    """Classify each ad-group day as a winner or loser according to the actuals and to each forecast."""
    sides = sides.on_challenger_dates()
    pairs = (
        sides.cleaned()
        .pairs()
        .select("report_date", "channel_group", "adgroup_id", *winners.DAILY_INPUTS)
    )
    labelled = checkpoint(winners.label_daily_winners(pairs))
    exports = {
        "daily_winners": labelled,
        "daily_winner_accuracy_by_channel": winners.accuracy_by_channel(labelled),
        "daily_winner_accuracy_by_day": sort_report(
            winners.accuracy_by_day(labelled), "report_date"
        ),
    }
    return _publish_outputs(
        labelled, _build_classification_reports(labelled), exports, warehouse
    )


def analyze_adgroup_winners(sides: ForecastSides, warehouse: Warehouse) -> JobResult:
    """Classify each ad group as a winner or loser over the whole period according to the actuals and each forecast."""
    labelled = checkpoint(
        winners.label_adgroup_winners(
            sides.on_challenger_dates().cleaned().adgroup_totals()
        )
    )
    exports = {
        "adgroup_winners": labelled,
        "adgroup_winner_accuracy_by_channel": winners.accuracy_by_channel(labelled),
    }
    return _publish_outputs(
        labelled, _build_classification_reports(labelled), exports, warehouse
    )


def _evaluate_pairs(
    pairs: DataFrame,
    sides: ForecastSides,
    join_keys: Sequence[str],
    warehouse: Warehouse,
) -> JobResult:
    """Compute and publish metrics. Only the export materializes the pairs; each aggregate joins just the columns it needs."""
    metrics = checkpoint(compare_models(pairs).drop("n_pairs"))
    coverage = sides.date_coverage(join_keys).drop("report_date")
    reports = {
        "Keys used": _build_keys_df(join_keys, warehouse.spark),
        "Rows, nulls and pairs before and after cleaning": coverage.agg(
            *(F.sum(c).alias(c) for c in coverage.columns)
        ),
        "Differences between the sides' actuals": discrepancies.reconcile(pairs),
    }
    return _publish_outputs(
        metrics,
        reports,
        {
            "model_comparison": pairs,
            "channel_metrics": _select_channel_metrics(metrics),
        },
        warehouse,
    )


def _build_keys_df(join_keys: Sequence[str], spark: SparkSession) -> DataFrame:
    return create_literal_table(spark, [(key,) for key in join_keys], "key string")


def _select_channel_metrics(metrics: DataFrame) -> DataFrame:
    return sort_report(
        metrics.filter("scope = 'channel'").drop("scope"),
        desc("n_rows"),
        "channel_group",
    )


def _build_classification_reports(labelled: DataFrame) -> dict[str, DataFrame]:
    return {
        "Shares of winners and losers": compute_value_shares(labelled, "actual_winner"),
        "Confusion matrices": winners.confusion_matrix(labelled),
        "Class metrics": winners.classification_report(labelled),
    }


def _publish_outputs(
    result: DataFrame,
    reports: Mapping[str, DataFrame],
    exports: Mapping[str, DataFrame],
    warehouse: Warehouse,
) -> JobResult:
    """Write the reports and CSV exports. All export names share the same timestamp suffix."""
    spark, run_at = result.sparkSession, utc_now()

    def write_export(name: str) -> tuple[str, str]:
        return name, warehouse.export_csv(
            exports[name], add_timestamp_suffix(name, run_at)
        )

    published_reports, export_paths = run_concurrently(
        spark,
        lambda: publish_reports(reports, warehouse),
        lambda: map_concurrently(spark, write_export, exports),
    )
    return JobResult(result, published_reports, dict(export_paths))
