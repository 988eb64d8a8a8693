"""Queries that load signups, assign geographic revenue tiers and split signups into cohorts."""

from pyspark.sql import DataFrame, SparkSession

from cohortvalue.columns import COUNTRY_GROUP, TRIAL
from cohortvalue.functions.dates import DateLike, date_range
from cohortvalue.operators import cohorts, geo
from cohortvalue.operators.profiling import audit_nulls, compute_value_shares
from cohortvalue.queries.defaults import BACKFILL_FIRST, BACKFILL_LAST, SCORING_DAY
from cohortvalue.sources.readers import Inputs


def signup_load(
    spark: SparkSession, data_dir: str, as_of: DateLike = SCORING_DAY
) -> DataFrame:
    """Load all signups with the revenue group of their country or US state."""
    signups = geo.with_country_group(Inputs(spark, data_dir).signups(), as_of)
    return signups.select(
        "user_id",
        "report_date",
        "signup_country",
        "us_state",
        COUNTRY_GROUP,
        "eur_proceeds_d8",
    )


def purchasable_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return list prices of purchasable products, used as fallback values for products without history."""
    return Inputs(spark, data_dir).products()


def signup_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values in each signup column as a data quality check before training."""
    return audit_nulls(Inputs(spark, data_dir).signups())


def geo_revenue_tiers(
    spark: SparkSession, data_dir: str, as_of: DateLike = SCORING_DAY
) -> DataFrame:
    """Assign countries and US states to tiers by their recent mean day-8 proceeds."""
    return geo.compute_revenue_tiers(Inputs(spark, data_dir).signups(), as_of)


def country_group_distribution(
    spark: SparkSession, data_dir: str, as_of: DateLike = SCORING_DAY
) -> DataFrame:
    """Compute the distribution of signups across revenue groups."""
    return compute_value_shares(
        geo.with_country_group(Inputs(spark, data_dir).signups(), as_of), COUNTRY_GROUP
    )


def geo_tier_history(
    spark: SparkSession,
    data_dir: str,
    first: DateLike = BACKFILL_FIRST,
    last: DateLike = BACKFILL_LAST,
) -> DataFrame:
    """Compute point-in-time revenue tiers for each backfill date."""
    return geo.compute_tier_history(
        Inputs(spark, data_dir).signups(), date_range(first, last)
    )


def cohort_split(
    spark: SparkSession,
    data_dir: str,
    day: DateLike = SCORING_DAY,
    window_days: int = cohorts.TRAINING_WINDOW_DAYS,
) -> DataFrame:
    """Return the scoring cohort for ``day`` and its two training sets, with each signup's segment."""
    split = cohorts.split_by_role(Inputs(spark, data_dir).signups(), day, window_days)
    return split.select(
        "role",
        "user_type",
        "user_id",
        "report_date",
        "is_trial_subscription",
        "eur_proceeds_d0",
    )


def latest_training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recent year of matured signups for each horizon, relative to the table's latest date."""
    windows = cohorts.select_latest_training_sets(Inputs(spark, data_dir).signups())
    return windows.select(
        "horizon", "reference_date", "user_id", "report_date", "proceeds"
    )


def backfill_window_sizes(
    spark: SparkSession,
    data_dir: str,
    first: DateLike = BACKFILL_FIRST,
    last: DateLike = BACKFILL_LAST,
    step_days: int = 1,
) -> DataFrame:
    """Count scoring and training rows per backfill date and segment, and flag which runs are feasible."""
    return cohorts.compute_window_sizes(
        Inputs(spark, data_dir).signups(), date_range(first, last, step_days)
    )


def rolling_time_folds(
    spark: SparkSession,
    data_dir: str,
    folds: cohorts.TimeSeriesFolds = cohorts.TimeSeriesFolds(),
) -> DataFrame:
    """List candidate train/test folds over recent trials, five of them sampled. Use ``folds.rows`` for their rows."""
    return folds.layout(
        cohorts.filter_segment(Inputs(spark, data_dir).signups(), TRIAL)
    )


def time_fold_rows(
    spark: SparkSession,
    data_dir: str,
    folds: cohorts.TimeSeriesFolds = cohorts.TimeSeriesFolds(),
) -> DataFrame:
    """Return the trial signups in the training and test sets of the sampled folds."""
    fold_rows = folds.rows(
        cohorts.filter_segment(Inputs(spark, data_dir).signups(), TRIAL)
    )
    return fold_rows.select(
        "test_start", "role", "user_id", "report_date", "eur_proceeds_d8"
    )
