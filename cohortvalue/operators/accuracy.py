"""Evaluation metrics for forecast error, model comparison and binary classification."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    grouping,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from cohortvalue.functions.frames import alias_columns, stack
from cohortvalue.functions.numeric import gap_percent, percent, ratio_or_zero
from cohortvalue.functions.weights import UNWEIGHTED, Weights
from cohortvalue.operators.distributions import Distribution
from cohortvalue.operators.joins import null_safe_join

# Column suffix and display name of the new and production models.
MODELS = {"new": "new", "prod": "production"}

# Columns required by with_errors when own_actuals is False.
ERROR_INPUTS = ("actual_new", "forecast_new", "forecast_prod")


def rmse(error: Column) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return sqrt(avg(error * error))


def r_squared(actual: Column, error: Column) -> Column:
    """Return an aggregate expression for R-squared over rows with a non-null error.

    The result is null for fewer than two rows. For constant actuals, it is 1 if every error is zero and 0 otherwise.
    """
    actual = when(error.isNotNull(), actual)
    return (
        when(count(error) < 2, None)
        .when(F.min(actual) == F.max(actual), (F.max(F.abs(error)) == 0).cast("double"))
        .otherwise(1 - try_divide(avg(error * error), var_pop(actual)))
    )


def compute_error_metrics(
    df: DataFrame,
    by: Sequence[str] = (),
    forecast: str = "expected_proceeds_d8",
    actual: str = "eur_proceeds_d8",
) -> DataFrame:
    """Compute RMSE, MAE, R-squared, and the mean and exact median error (forecast minus actual).

    Only rows with both a forecast and an actual are included; ``n_scored`` counts them.
    """
    error = col(forecast) - col(actual)
    metrics = {
        "n_scored": count(error),
        "rmse": rmse(error),
        "mae": avg(F.abs(error)),
        "r2": r_squared(col(actual), error),
        "mean_error": avg(error),
    }
    summary = df.groupBy(*by).agg(*alias_columns(metrics))
    medians = (
        Distribution.of(df, {"error": error}, by)
        .quantiles({"median_error": 0.5})
        .drop("measure")
    )
    return (
        null_safe_join(summary, medians, by)
        if by
        else summary.withColumn("median_error", medians.scalar())
    )


def with_errors(df: DataFrame, own_actuals: bool = False) -> DataFrame:
    """Add both models' absolute and percentage errors, and ``better_model``.

    Both are evaluated against ``actual_new`` unless ``own_actuals`` is set. Percentage errors have the actual's sign.
    """
    actuals = _actual_columns(own_actuals)
    errors = {
        model: F.abs(col(f"forecast_{model}") - actuals[model]) for model in MODELS
    }
    df = df.withColumns(
        {f"abs_error_{model}": error for model, error in errors.items()}
    )
    new = col("abs_error_new")
    prod = col("abs_error_prod")
    return df.withColumns(
        {
            "pct_error_new": gap_percent(new, actuals["new"]),
            "pct_error_prod": gap_percent(prod, actuals["prod"]),
            "better_model": when(new < prod, "new")
            .when(new > prod, "production")
            .when(new == prod, "equal"),
        }
    )


def compare_models(errors_df: DataFrame, own_actuals: bool = False) -> DataFrame:
    """Compare both models' accuracy overall and per channel, given the output of ``with_errors``.

    ``n_pairs`` counts all rows. ``n_rows`` counts those with an error for both models; the metrics use only these.
    """
    is_comparable = col("better_model").isNotNull()
    actuals = _actual_columns(own_actuals)
    errors = {model: when(is_comparable, col(f"abs_error_{model}")) for model in MODELS}
    metrics = {
        "n_pairs": count("is_pair"),
        "n_rows": count("better_model"),
        **{f"mae_{model}": avg(errors[model]) for model in MODELS},
        **{f"rmse_{model}": rmse(errors[model]) for model in MODELS},
        **{
            f"mape_{model}": avg(when(is_comparable, col(f"pct_error_{model}")))
            for model in MODELS
        },
        **{f"r2_{model}": r_squared(actuals[model], errors[model]) for model in MODELS},
    }
    win_counts = _win_counts(F.count_if)
    # Grouping sets return no rows for empty input. An all-null row guarantees the overall row without affecting metrics.
    padded_df = stack(
        [
            errors_df.withColumn("is_pair", lit(True)),
            errors_df.sparkSession.range(1, numPartitions=1).drop("id"),
        ]
    )
    scope = when(grouping("channel_group") == 1, "overall").otherwise("channel")
    rollup_df = padded_df.rollup("channel_group").agg(
        *alias_columns({"scope": scope} | metrics | win_counts)
    )
    rollup_df = rollup_df.withColumn(
        "channel_group", expr("if(scope = 'overall', 'all', channel_group)")
    )
    return rollup_df.dropna(subset=["channel_group"]).select(
        "scope",
        "channel_group",
        *metrics,
        *alias_columns(
            {
                f"{metric}_improvement": _improvement_pct(metric)
                for metric in ("mae", "rmse", "mape")
            }
        ),
        (col("r2_new") - col("r2_prod")).alias("r2_difference"),
        *win_counts,
        percent("n_new_better", "n_rows").alias("new_better_pct"),
    )


def compare_by_day(errors_df: DataFrame, weights: Weights = UNWEIGHTED) -> DataFrame:
    """Compute each model's daily MAE and win count. Expects ``with_errors`` output with no null errors."""
    errors = {
        f"mae_{model}": weights.mean(col(f"abs_error_{model}")) for model in MODELS
    }
    return errors_df.groupBy("report_date").agg(
        *alias_columns(
            {"n_rows": weights.count(), **errors, **_win_counts(weights.count)}
        )
    )


def confusion_counts(
    actual: Column, predicted: Column, weights: Weights
) -> dict[str, Column]:
    """Return aggregate expressions for the four cells of a binary confusion matrix."""
    return {
        "true_positives": weights.count(actual & predicted),
        "false_positives": weights.count(~actual & predicted),
        "false_negatives": weights.count(actual & ~predicted),
        "true_negatives": weights.count(~actual & ~predicted),
    }


def classification_accuracy() -> Column:
    """Return accuracy from the ``confusion_counts`` columns, or 0 if there are no predictions."""
    n_correct = col("true_positives") + col("true_negatives")
    return ratio_or_zero(
        n_correct, n_correct + col("false_positives") + col("false_negatives")
    )


def class_metrics(positive: bool = True) -> dict[str, Column]:
    """Return one class's precision, recall, F1 and support from ``confusion_counts``. Undefined ratios are 0."""
    target_class, other_class = (
        ("positives", "negatives") if positive else ("negatives", "positives")
    )
    n_correct = col(f"true_{target_class}")
    n_predicted = n_correct + col(f"false_{target_class}")
    support = n_correct + col(f"false_{other_class}")
    return {
        "precision": ratio_or_zero(n_correct, n_predicted),
        "recall": ratio_or_zero(n_correct, support),
        "f1": ratio_or_zero(2 * n_correct, n_predicted + support),
        "support": support,
    }


def compute_binary_metrics(
    df: DataFrame, actual: Column, predicted: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion matrix counts, accuracy and positive-class metrics per group."""
    counts = df.groupBy(*by).agg(
        *alias_columns(confusion_counts(actual, predicted, UNWEIGHTED))
    )
    return counts.withColumns(
        {"accuracy": classification_accuracy(), **class_metrics()}
    )


def _actual_columns(own_actuals: bool) -> dict[str, Column]:
    return {
        model: col(f"actual_{model}" if own_actuals else "actual_new")
        for model in MODELS
    }


def _win_counts(count_if: Callable[[Column], Column]) -> dict[str, Column]:
    winners = {"n_new_better": "new", "n_prod_better": "production", "n_equal": "equal"}
    return {
        name: count_if(col("better_model") == winner)
        for name, winner in winners.items()
    }


def _improvement_pct(metric: str) -> Column:
    """Return the new model's percentage error reduction relative to production, or 0 if the production error is <= 0."""
    new = col(f"{metric}_new")
    prod = col(f"{metric}_prod")
    return when(prod > 0, 100 * (1 - new / prod)).when(prod <= 0, 0.0)
