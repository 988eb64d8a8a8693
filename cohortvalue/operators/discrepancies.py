"""Reconcile actuals between two reporting tables, since a forecast comparison cannot correct for mismatched actuals.

The reports accept either raw row pairs or deduplicated pairs with their frequency ``weights``.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, least, lit, sequence, when

from cohortvalue.functions.frames import alias_columns, explode_variants
from cohortvalue.functions.numeric import clip, gap_percent, percent
from cohortvalue.functions.weights import UNWEIGHTED, Weights
from cohortvalue.operators.distributions import Distribution
from cohortvalue.operators.ordering import asc_nulls_last, get_top_rows

DISCREPANCY_THRESHOLD_PCT = 1.0
ACTUAL_COLUMNS = ("actual_new", "actual_prod")
DISPLAY_DIMENSIONS = (
    "report_date",
    "channel_group",
    "marketing_network_id",
    "campaign_name",
    "adgroup_name",
)
DIFFERENCE_COLUMNS = ("proceeds_diff", "proceeds_rel_diff")
DIMENSIONS = {
    "channel": "channel_group",
    "network": "marketing_network_id",
    "date": "report_date",
}

# Maps each reconciled measure to the prefix of its _new and _prod columns.
RECONCILED_MEASURES = {"proceeds": "actual", "spend": "spend", "signups": "signups"}
RECONCILED_COLUMNS = tuple(
    f"{prefix}_{suffix}"
    for prefix in RECONCILED_MEASURES.values()
    for suffix in ("new", "prod")
)


def differences(prefix: str) -> tuple[Column, Column]:
    """Return the absolute new-vs-production difference, as a value and as a percentage of production's magnitude."""
    new = col(f"{prefix}_new").cast("double")
    prod = col(f"{prefix}_prod").cast("double")
    abs_diff = F.abs(new - prod)
    return abs_diff, gap_percent(abs_diff, F.abs(prod))


def reconcile(
    pairs: DataFrame,
    weights: Weights = UNWEIGHTED,
    threshold: float = DISCREPANCY_THRESHOLD_PCT,
) -> DataFrame:
    """Compute the mean and max difference in proceeds, spend and signups, and count pairs over ``threshold`` percent."""

    def build_diff_metrics(measure: str, prefix: str) -> dict[str, Column | str]:
        abs_diff, pct_diff = differences(prefix)
        return {
            "measure": measure,
            "n_rows": weights.count(),
            "mean_diff": weights.mean(abs_diff),
            "max_diff": F.max(abs_diff),
            "n_significant": weights.count(pct_diff > threshold),
        }

    summaries = pairs.agg(
        explode_variants(
            build_diff_metrics(measure, prefix)
            for measure, prefix in RECONCILED_MEASURES.items()
        )
    )
    return summaries.withColumn("significant_pct", percent("n_significant", "n_rows"))


def find_proceeds_discrepancies(
    pairs: DataFrame, threshold: float = DISCREPANCY_THRESHOLD_PCT
) -> DataFrame:
    """Return the pairs whose actual proceeds differ by more than ``threshold`` percent."""
    diff_df = pairs.withColumns(dict(zip(DIFFERENCE_COLUMNS, differences("actual"))))
    return diff_df.filter(col("proceeds_rel_diff") > threshold)


def summary(discrepancies: DataFrame, weights: Weights = UNWEIGHTED) -> DataFrame:
    """Compute summary statistics for the absolute and relative differences."""
    return (
        Distribution.of(discrepancies, DIFFERENCE_COLUMNS, weights=weights)
        .describe()
        .drop("n_missing")
    )


def summarize_by_dimension(
    discrepancies: DataFrame,
    weights: Weights = UNWEIGHTED,
    dimensions: Iterable[str] = DIMENSIONS,
) -> DataFrame:
    """Compute the count, mean, median and standard deviation of both differences by channel, by network and by date."""
    dimension_values = explode_variants(
        {"dimension": name, "group_value": col(DIMENSIONS[name]).cast("string")}
        for name in dimensions
    )
    group_keys = ["dimension", "group_value"]
    exploded_df = discrepancies.select("*", dimension_values).dropna(subset=group_keys)
    stats_df = Distribution.of(
        exploded_df, DIFFERENCE_COLUMNS, group_keys, weights
    ).describe()
    pivot_exprs = {
        f"{statistic}_{measure.removeprefix('proceeds_')}": F.max(
            when(col("measure") == measure, col(statistic))
        )
        for measure in DIFFERENCE_COLUMNS
        for statistic in ("mean", "median", "std")
    }
    return stats_df.groupBy(*group_keys).agg(
        F.max("n_values").alias("n_rows"), *alias_columns(pivot_exprs)
    )


def get_largest_discrepancies(
    discrepancies: DataFrame, weights: Weights = UNWEIGHTED, count: int = 10
) -> DataFrame:
    """Return the top ``count`` pairs by relative difference."""
    display_columns = [*DISPLAY_DIMENSIONS, *ACTUAL_COLUMNS]
    sort_order = [
        desc("proceeds_rel_diff"),
        desc("proceeds_diff"),
        *asc_nulls_last(*display_columns),
    ]
    repeat_idx = explode(sequence(lit(1), least(weights.column, lit(count))))
    candidates = (
        discrepancies.orderBy(*sort_order).limit(count).withColumn("place", repeat_idx)
    )
    return get_top_rows(
        candidates.select(*display_columns, *DIFFERENCE_COLUMNS), sort_order, count
    )


def compute_box_stats_by_channel(
    discrepancies: DataFrame, weights: Weights = UNWEIGHTED
) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count of the relative differences per channel."""
    known_channel_df = discrepancies.dropna(subset=["channel_group"])
    box_stats = Distribution.of(
        known_channel_df, ["proceeds_rel_diff"], ["channel_group"], weights
    ).box_stats()
    return box_stats.selectExpr(
        "channel_group",
        "n_values AS n_rows",
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        "n_outliers",
    )


def compute_error_histograms(
    pairs: DataFrame,
    weights: Weights = UNWEIGHTED,
    threshold: float = DISCREPANCY_THRESHOLD_PCT,
) -> DataFrame:
    """Compute histograms of both models' errors, significant differences, and forecasts where the actual is zero.

    To limit long tails, absolute errors and differences are capped at their 95th percentile, and percentages are
    clipped to [0, 100].
    """
    abs_diff, pct_diff = differences("actual")
    absolute_measures = {
        "abs_error_new": col("abs_error_new"),
        "abs_error_prod": col("abs_error_prod"),
        "proceeds_diff": when(pct_diff > threshold, abs_diff),
    }
    other_measures = {
        "pct_error_new": clip("pct_error_new", 0.0, 100.0),
        "pct_error_prod": clip("pct_error_prod", 0.0, 100.0),
        "proceeds_rel_diff": when(pct_diff > threshold, clip(pct_diff, 0.0, 100.0)),
        "zero_actual_forecast": when(col("actual_new") == 0, col("forecast_new")),
    }
    distribution = Distribution.of(
        pairs, absolute_measures | other_measures, weights=weights
    ).capped_at_quantile(0.95, list(absolute_measures))
    return distribution.histogram().withColumnRenamed("measure", "series")
