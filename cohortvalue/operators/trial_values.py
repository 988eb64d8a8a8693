"""Estimate the day-8 proceeds of a converted trial from the most specific aggregation level with enough data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from cohortvalue.columns import COUNTRY_GROUP, FORECASTS
from cohortvalue.functions import labels
from cohortvalue.functions.frames import alias_columns, stack
from cohortvalue.functions.numeric import clip_lower, total
from cohortvalue.operators.joins import Lookup

MIN_CELL_CONVERTERS = 10

# Fallback order, most specific first.
LEVELS = {
    "cell": ("product_name", COUNTRY_GROUP),
    "product": ("product_name",),
    "global": (),
}
INPUT_COLUMNS = (*LEVELS["cell"], "eur_proceeds_d8")


def conversion_sums() -> dict[str, Column]:
    """Return the additive aggregates used to compute conversion rates and values."""
    return {
        "n_trials": count("*"),
        "n_converters": F.sum(labels.conversion_label()),
        "converted_d8": total(
            when(labels.conversion_label() == 1, col("eur_proceeds_d8"))
        ),
    }


def compute_conversion_totals(training: DataFrame) -> Lookup:
    """Aggregate ``conversion_sums`` by product and country group over one training set of matured trials."""
    return Lookup.of(
        training.groupBy(*LEVELS["cell"]).agg(*alias_columns(conversion_sums()))
    )


def compute_conversion_values(
    totals: Lookup, min_converters: int = MIN_CELL_CONVERTERS
) -> DataFrame:
    """Return the number of converters and their mean day-8 proceeds at every ``level``."""
    values = stack(
        _compute_level_values(totals.table, level, (), min_converters).withColumn(
            "level", lit(level)
        )
        for level in LEVELS
    )
    return values.select("level", *LEVELS["cell"], "n_converters", "mean_d8")


def with_conversion_value(
    trials: DataFrame,
    totals: Lookup,
    by: Sequence[str] = (),
    min_converters: int = MIN_CELL_CONVERTERS,
) -> DataFrame:
    """Add ``conversion_value`` and the level it came from as ``value_source``.

    Levels with join keys missing from ``trials`` are skipped. The value is null only if training had no converters.
    """
    levels = [
        level for level, keys in LEVELS.items() if set(keys) <= set(trials.columns)
    ]
    for level in levels:
        keys = [*by, *LEVELS[level]]
        values = _compute_level_values(totals.table, level, by, min_converters)
        trials = totals.narrowed(
            values.select(*keys, col("mean_d8").alias(f"_{level}"))
        ).attach(trials, keys)
    value_columns = [f"_{level}" for level in levels]
    source = coalesce(
        *(when(col(f"_{level}").isNotNull(), level) for level in levels), lit("global")
    )
    return trials.withColumns(
        {"value_source": source, "conversion_value": coalesce(*value_columns)}
    ).drop(*value_columns)


def with_conversion_rate(
    trials: DataFrame, totals: Lookup, by: Sequence[str] = ()
) -> DataFrame:
    """Add the training set's overall conversion rate to every trial as ``conversion_probability``."""
    rate = try_divide(F.sum("n_converters"), F.sum("n_trials")).alias(
        "conversion_probability"
    )
    return totals.narrowed(totals.table.groupBy(*by).agg(rate)).attach(trials, by)


def forecast_trial_proceeds(trials: DataFrame) -> DataFrame:
    """Forecast both day-8 and day-100 proceeds as ``conversion_probability * conversion_value``, floored at 0."""
    forecast = clip_lower(col("conversion_probability") * col("conversion_value"), 0.0)
    return trials.withColumns(dict.fromkeys(FORECASTS, forecast))


def _compute_level_values(
    totals: DataFrame, level: str, by: Sequence[str], min_converters: int
) -> DataFrame:
    keys = list(LEVELS[level])
    required_converters = {"cell": min_converters, "product": 1, "global": 0}[level]
    mean = try_divide(F.sum("converted_d8"), F.sum("n_converters"))
    return (
        totals.dropna(subset=keys)
        .groupBy(*by, *keys)
        .agg(total("n_converters").alias("n_converters"), mean.alias("mean_d8"))
        .filter(col("n_converters") >= required_converters)
    )
