"""Probability calibration: predicted versus observed rates by decile."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
)

from cohortvalue.functions.frames import alias_columns, stack
from cohortvalue.functions.numeric import total
from cohortvalue.operators.ordering import with_running_totals, value_bucket
from cohortvalue.runtime import checkpoint

DECILES = 10


def compute_decile_rates(
    predictions: DataFrame, probability: Column, outcome: Column, groups: DataFrame
) -> DataFrame:
    """Compute calibration statistics for all ten deciles of each row in ``groups``, including empty deciles.

    ``predictions`` is grouped by the columns of ``groups``. A row's ``decile`` is based on the fraction of its group
    with a lower probability, so ties share a decile. Each decile reports its own and its group's ``n_rows`` and
    ``n_positive``, its minimum, mean and maximum probability, and its ``actual_rate``. Ranks are exact, and no group
    is sorted in a single task.
    """
    by = groups.columns
    probability_col = col("probability")
    count_aggs = {"n_rows": count("*"), "n_positive": count_if(outcome)}
    counts = checkpoint(
        predictions.groupBy(*by, probability.alias("probability")).agg(
            *alias_columns(count_aggs)
        )
    )
    ranked = with_running_totals(
        counts, by, value_bucket("probability"), ["probability"], ["n_rows"]
    )
    binned = ranked.withColumn(
        "decile", expr(f"int(1 + {DECILES} * n_rows_before div n_rows_total)")
    )
    all_deciles = groups.withColumn("decile", explode(sequence(lit(1), lit(DECILES))))

    weighted_mean = try_divide(F.sum(probability_col * col("n_rows")), F.sum("n_rows"))
    statistics = {name: total(name) for name in count_aggs} | {
        "min_probability": F.min(probability_col),
        "mean_probability": least(
            greatest(weighted_mean, F.min(probability_col)), F.max(probability_col)
        ),
        "max_probability": F.max(probability_col),
        "actual_rate": try_divide(F.sum("n_positive"), F.sum("n_rows")),
    }
    deciles = (
        stack([binned, all_deciles])
        .groupBy(*by, "decile")
        .agg(*alias_columns(statistics))
    )
    group_counts = {
        f"{name}_in_group": F.sum(name).over(Window.partitionBy(*by))
        for name in count_aggs
    }
    return deciles.select(*by, "decile", *alias_columns(group_counts), *statistics)


def calibration_error(deciles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the expected (row-weighted mean) and maximum calibration error. Both are null if there are no rows."""
    abs_error = F.abs(col("mean_probability") - col("actual_rate"))
    weighted_error = try_divide(F.sum(abs_error * col("n_rows")), F.sum("n_rows"))
    metrics = {
        "n_rows": total("n_rows"),
        "calibration_error": weighted_error,
        "largest_gap": F.max(abs_error),
    }
    return deciles.groupBy(*by).agg(*alias_columns(metrics))
