"""Queries that break down revenue from the last year of matured signups."""

from pyspark.sql import DataFrame, SparkSession

from cohortvalue.functions.dates import DateLike
from cohortvalue.operators import cohorts, revenue_mix
from cohortvalue.plans import exploration
from cohortvalue.queries.defaults import EXTRACT_DAY
from cohortvalue.sources.readers import Inputs


def input_cohort_report(
    spark: SparkSession, data_dir: str, as_of: DateLike | None = EXTRACT_DAY
) -> DataFrame:
    """Return each segment's share of day-100 revenue per channel, and log the rest of the input profile."""
    return exploration.profile_cohorts(Inputs(spark, data_dir).signups(), as_of).result


def matured_segment_mix(
    spark: SparkSession, data_dir: str, as_of: DateLike = EXTRACT_DAY
) -> DataFrame:
    """Compute segment shares among matured signups for the day-8 and day-100 horizons."""
    return exploration.matured_segment_mix(Inputs(spark, data_dir).signups(), as_of)


def marketing_group_shares(
    spark: SparkSession, data_dir: str, as_of: DateLike = EXTRACT_DAY
) -> DataFrame:
    """Compute each ad group's share of day-100 revenue."""
    return revenue_mix.compute_marketing_group_shares(
        _load_matured_signups(spark, data_dir, as_of)
    )


def top_marketing_groups(
    spark: SparkSession, data_dir: str, as_of: DateLike = EXTRACT_DAY
) -> DataFrame:
    """Return the top 10 ad groups by day-100 revenue."""
    return revenue_mix.top_marketing_groups(
        _load_matured_signups(spark, data_dir, as_of)
    )


def product_ratio_report(
    spark: SparkSession, data_dir: str, as_of: DateLike = EXTRACT_DAY
) -> DataFrame:
    """Compute each product's revenue growth from day 8 to day 100 and flag the 15 fastest-growing products."""
    return revenue_mix.product_ratios(_load_matured_signups(spark, data_dir, as_of))


def purchase_delay_summary(
    spark: SparkSession, data_dir: str, as_of: DateLike = EXTRACT_DAY
) -> DataFrame:
    """Summarize days to first purchase for late payers."""
    return revenue_mix.purchase_delay_summary(
        _load_matured_signups(spark, data_dir, as_of)
    )


def purchase_delay_histogram(
    spark: SparkSession, data_dir: str, as_of: DateLike = EXTRACT_DAY
) -> DataFrame:
    """Compute a histogram of days to first purchase for late payers, using 30 equal-width bins."""
    return (
        revenue_mix.compute_purchase_delays(
            _load_matured_signups(spark, data_dir, as_of)
        )
        .histogram(bins=30)
        .drop("measure")
    )


def purchase_delay_density(
    spark: SparkSession, data_dir: str, as_of: DateLike = EXTRACT_DAY
) -> DataFrame:
    """Estimate the density of days to first purchase for late payers."""
    density = revenue_mix.compute_purchase_delays(
        _load_matured_signups(spark, data_dir, as_of)
    ).density()
    return density.selectExpr("point", "value AS days", "bandwidth", "density")


def _load_matured_signups(
    spark: SparkSession, data_dir: str, as_of: DateLike
) -> DataFrame:
    return cohorts.filter_matured(Inputs(spark, data_dir).signups(), as_of, horizon=100)
