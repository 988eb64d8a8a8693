"""Input profiling: revenue breakdowns of the past year's matured signups."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    desc,
    explode,
    grouping,
    when,
)

from cohortvalue.columns import AD_DIMENSIONS, HORIZONS, actual
from cohortvalue.errors import InputError
from cohortvalue.functions.dates import DateLike, days_before
from cohortvalue.functions.frames import alias_columns
from cohortvalue.functions.weights import UNWEIGHTED, Weights
from cohortvalue.operators import cohorts, revenue_mix
from cohortvalue.operators.profiling import compute_value_shares
from cohortvalue.reporting import JobResult, sort_report, publish_reports
from cohortvalue.runtime import checkpoint
from cohortvalue.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def matured_segment_mix(signups: DataFrame, as_of: DateLike) -> DataFrame:
    """Compute each segment's row count and share of the past year's matured signups, per horizon."""
    return _compute_segment_shares(
        cohorts.filter_matured(signups, as_of, min(HORIZONS)).select(
            "user_type", _matured_horizons(as_of)
        )
    )


def profile_cohorts(
    signups: DataFrame,
    as_of: DateLike | None = None,
    warehouse: Warehouse | None = None,
) -> JobResult:
    """Profile the year before ``as_of`` (default: today). The result is each segment's share of channel revenue.

    All reports except purchase delays come from a single aggregate of the year. Reports whose required columns are
    missing from the input are skipped with a warning.
    """
    as_of = as_of or date.today()
    totals = checkpoint(_aggregate_yearly_totals(signups, as_of))
    matured = totals.filter(array_contains("horizons", 100))
    ad_totals = matured.filter("is_by_ad")
    product_totals = matured.filter("NOT is_by_ad")
    segment_shares = _compute_segment_shares(
        totals.filter("NOT is_by_ad"), Weights("n_signups")
    )
    ratios = revenue_mix.product_ratios(product_totals, users=Weights("n_users"))
    reports = {
        "Sizes of the matured sets": sort_report(
            segment_shares.groupBy("horizon").agg(F.sum("n_rows").alias("n_rows")),
            "horizon",
        ),
        "Segments of the matured sets": sort_report(
            segment_shares, "horizon", "user_type"
        ),
        "Product ratios": sort_report(
            ratios, "population", desc("sum_d100"), "product_name"
        ),
    }
    optional_reports = {
        "Top marketing groups": (revenue_mix.top_marketing_groups, ad_totals),
        "Purchase delays of late payers": (
            revenue_mix.purchase_delay_summary,
            cohorts.filter_matured(signups, as_of, 100),
        ),
    }
    for title, (build_report, df) in optional_reports.items():
        try:
            reports[title] = build_report(df)
        except InputError as error:
            logger.warning("Leaving out the report '%s'. %s", title, error)
    return JobResult(
        revenue_mix.compute_segment_shares(ad_totals),
        publish_reports(reports, warehouse),
    )


def _aggregate_yearly_totals(signups: DataFrame, as_of: DateLike) -> DataFrame:
    """Aggregate by product and by ad in separate grouping sets, since grouping by both would yield far more rows."""
    common_keys = ["horizons", "user_type"]
    ad_keys = [name for name in AD_DIMENSIONS if name in signups.columns]
    aggregations = {"n_signups": count("*"), "n_users": count("user_id")}
    aggregations |= {actual(horizon): F.sum(actual(horizon)) for horizon in HORIZONS}
    matured = cohorts.filter_matured(signups, as_of, min(HORIZONS)).withColumn(
        "horizons", _matured_horizons(as_of)
    )
    grouped = matured.groupingSets(
        [[*common_keys, "product_name"], [*common_keys, *ad_keys]],
        *common_keys,
        "product_name",
        *ad_keys
    )
    return grouped.agg(
        *alias_columns(aggregations), (grouping("product_name") == 1).alias("is_by_ad")
    )


def _matured_horizons(as_of: DateLike) -> Column:
    horizon_exprs = (
        when(col("report_date") <= days_before(as_of, horizon), horizon)
        for horizon in HORIZONS
    )
    return array(*horizon_exprs).alias("horizons")


def _compute_segment_shares(df: DataFrame, weights: Weights = UNWEIGHTED) -> DataFrame:
    per_horizon = df.withColumn("horizon", explode("horizons")).dropna(
        subset=["horizon"]
    )
    return compute_value_shares(per_horizon, "user_type", ["horizon"], weights)
