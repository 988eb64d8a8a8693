"""Checks on user-level predictions: calibration, error distributions, run summaries and samples."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    dense_rank,
    lag,
    percentile_approx,
    try_divide,
)

from cohortvalue.columns import COUNTRY_GROUP, HORIZONS, PROCEEDS, actual, expected
from cohortvalue.functions.frames import alias_columns, explode_variants
from cohortvalue.functions.numeric import total
from cohortvalue.operators.distributions import Distribution
from cohortvalue.operators.ordering import asc_nulls_last, get_top_rows
from cohortvalue.operators.profiling import percent_of_group

APPROX_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def signed_error(horizon: int) -> Column:
    """Return forecast minus actual proceeds at the given horizon."""
    return col(expected(horizon)) - col(actual(horizon))


def compute_calibration(predictions: DataFrame) -> DataFrame:
    """Compare actual and expected proceeds per horizon, channel and segment, including shares of the channel total."""
    keys = ["channel_group", "user_type"]
    sums = explode_variants(
        {
            "horizon": horizon,
            "actual_proceeds": total(actual(horizon)),
            "expected_proceeds": total(expected(horizon)),
        }
        for horizon in HORIZONS
    )
    proceeds_cols = ["actual_proceeds", "expected_proceeds"]
    shares = {
        f"{name}_share": percent_of_group(name, ["horizon", "channel_group"])
        for name in proceeds_cols
    }
    return (
        predictions.dropna(subset=keys)
        .groupBy(*keys)
        .agg(sums)
        .select("horizon", *keys, *proceeds_cols, *alias_columns(shares))
        .withColumn("proceeds_error", col("expected_proceeds") - col("actual_proceeds"))
        .withColumn("error_ratio", try_divide("expected_proceeds", "actual_proceeds"))
    )


def compute_daily_errors(
    predictions: DataFrame, segment: str, horizon: int = 8
) -> Distribution:
    """Compute the distribution of a segment's signed errors per inference date."""
    segment_predictions = predictions.filter(col("user_type") == segment)
    return Distribution.of(
        segment_predictions, {"error": signed_error(horizon)}, by=["inference_date"]
    )


def approximate_error_quantiles(
    predictions: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate absolute error quantiles per horizon and segment in one pass, with rank error ``1 / accuracy``."""
    errors = predictions.select(
        "user_type",
        explode_variants(
            {"horizon": horizon, "error": F.abs(signed_error(horizon))}
            for horizon in HORIZONS
        ),
    )
    quantiles = percentile_approx("error", list(APPROX_QUANTILES.values()), accuracy)
    statistics = {
        "n_rows": F.count("*"),
        "min_error": F.min("error"),
        **{name: quantiles[index] for index, name in enumerate(APPROX_QUANTILES)},
        "max_error": F.max("error"),
    }
    return (
        errors.dropna(subset=["error"])
        .groupBy("horizon", "user_type")
        .agg(*alias_columns(statistics))
    )


def profile_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, quartiles and range of actuals and forecasts per segment."""
    return (
        Distribution.of(predictions, PROCEEDS, by=["user_type"])
        .describe()
        .drop("n_missing")
    )


def sample_segments(predictions: DataFrame, count: int = 30) -> DataFrame:
    """Return up to ``count`` predictions per segment for manual inspection, independent of input row order."""
    sample_cols = ["user_id", "report_date", COUNTRY_GROUP, *PROCEEDS]
    return get_top_rows(
        predictions.select("user_type", *sample_cols),
        asc_nulls_last(*sample_cols),
        count,
        by=["user_type"],
    )


def summarize_runs(predictions: DataFrame) -> DataFrame:
    """Summarize row counts, user counts and day-8 forecasts per run and segment. ``run_number`` is 1-based per date."""
    keys = ["inference_date", "predicted_at", "user_type"]
    statistics = {
        "n_rows": F.count("*"),
        "n_users": F.count("user_id"),
        "min_expected_d8": F.min(expected(8)),
        "mean_expected_d8": avg(expected(8)),
        "max_expected_d8": F.max(expected(8)),
    }
    run_number = dense_rank().over(
        Window.partitionBy("inference_date").orderBy("predicted_at")
    )
    return (
        predictions.groupBy(*keys)
        .agg(*alias_columns(statistics))
        .select(*keys, run_number.alias("run_number"), *statistics)
    )


def summarize_revisions(changes: DataFrame) -> DataFrame:
    """Summarize revisions per ``publication`` and inference date from the changes to a table with one run per date.

    Each row contains the run's row count and forecast totals, the timestamp of the run it replaced, and the differences
    from that run. The timestamp and differences are null for a date's first publication.
    """
    metrics = {
        "n_rows": F.count("*"),
        **{expected(horizon): total(expected(horizon)) for horizon in HORIZONS},
    }
    runs = changes.groupBy("publication", "inference_date", "predicted_at").agg(
        *alias_columns(metrics)
    )
    date_window = Window.partitionBy("inference_date").orderBy("publication")
    differences = {
        f"{name}_change": col(name) - lag(name).over(date_window) for name in metrics
    }
    return runs.withColumns(
        {"replaced_run_at": lag("predicted_at").over(date_window), **differences}
    )
