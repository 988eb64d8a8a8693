"""Forecast constraints: non-negative for all segments, and non-decreasing across days 0, 8 and 100 for lag payers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from cohortvalue.columns import FORECASTS, LAG_PAYER
from cohortvalue.functions.numeric import clip_lower

REPAIR_FLAGS = ("was_clipped", "raised_d8", "raised_d100")

# Older runs stored lag payers as "other".
STORED_LAG_LABELS = (LAG_PAYER, "other")


def clip_negative(predictions: DataFrame) -> DataFrame:
    """Clip both forecasts to a minimum of 0, preserving nulls."""
    return predictions.withColumns({name: clip_lower(name, 0.0) for name in FORECASTS})


def repair_forecasts(
    predictions: DataFrame, must_grow: Column | bool = True
) -> DataFrame:
    """Clip negative forecasts, then raise them so that day 0 <= day 8 <= day 100 where ``must_grow`` is true.

    Adds a flag column per repair type. Nulls are preserved, and the day-0 bound is skipped if that column is missing.
    """
    d8, d100 = (col(name) for name in FORECASTS)
    d0 = (
        col("eur_proceeds_d0")
        if "eur_proceeds_d0" in predictions.columns
        else lit(None)
    )
    repaired_df = clip_negative(
        predictions.withColumn("was_clipped", _is_true((d8 < 0) | (d100 < 0)))
    )
    for flag, name, lower_bound in (
        ("raised_d8", FORECASTS[0], d0),
        ("raised_d100", FORECASTS[1], d8),
    ):
        needs_repair = _is_true((col(name) < lower_bound) & must_grow)
        repaired_df = repaired_df.withColumns(
            {
                name: when(needs_repair, lower_bound).otherwise(col(name)),
                flag: needs_repair,
            }
        )
    return repaired_df


def repair_stored_forecasts(predictions: DataFrame) -> DataFrame:
    """Apply ``repair_forecasts`` to a table of mixed segments, enforcing monotonicity only for lag payers."""
    return repair_forecasts(
        predictions, must_grow=col("user_type").isin(*STORED_LAG_LABELS)
    )


def count_repairs(repaired_df: DataFrame) -> DataFrame:
    """Return one row with the total row count and the count for each repair type."""
    return repaired_df.agg(
        count("*").alias("n_rows"),
        *(count_if(flag).alias(flag) for flag in REPAIR_FLAGS)
    )


def _is_true(condition: Column) -> Column:
    return condition.eqNullSafe(True)
