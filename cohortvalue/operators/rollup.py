"""Roll user predictions up to marketing groups, with return on spend and cost per acquisition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, desc, row_number, try_divide

from cohortvalue.columns import ADGROUP_DAY, COUNTRY_GROUP, MEASURES, PROCEEDS, SPEND
from cohortvalue.errors import InputError
from cohortvalue.functions.frames import (
    alias_columns,
    explode_variants,
    require_columns,
)
from cohortvalue.functions.numeric import (
    null_to_zero,
    ratio_or_zero,
    to_number,
    nan_to_null,
)

# Maps each ROI column to the proceeds column that is divided by spend.
ROI_NUMERATORS = {
    "exp_roi_d8": "expected_proceeds_d8",
    "exp_roi_d100": "expected_proceeds_d100",
    "actual_roi_d8": "eur_proceeds_d8",
    "actual_roi_d100": "eur_proceeds_d100",
}
RATIO_COLUMNS = (*ROI_NUMERATORS, "cpa")


def coerce_measures(df: DataFrame) -> DataFrame:
    """Cast any spend, actual and forecast columns to numbers, replacing null, NaN and unparseable strings with 0."""
    return df.withColumns(
        {
            name: null_to_zero(
                to_number(name)
                if dtype == "string"
                else nan_to_null(F.col(name).cast("double"))
            )
            for name, dtype in df.dtypes
            if name in MEASURES
        }
    )


def sum_predictions(
    predictions: DataFrame, keys: Sequence[str], keep_null_keys: bool = False
) -> DataFrame:
    """Aggregate user count, spend and any proceeds columns by ``keys``. The totals are additive across batches."""
    require_columns(predictions, ["user_id", SPEND], "a rollup")
    df = coerce_measures(
        predictions if keep_null_keys else predictions.dropna(subset=list(keys))
    )
    aggregates = {"total_users": count("user_id"), "total_spend": F.sum(SPEND)}
    aggregates |= {name: F.sum(name) for name in PROCEEDS if name in df.columns}
    return df.groupBy(*keys).agg(*alias_columns(aggregates))


def merge_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Re-aggregate the output of ``sum_predictions`` by ``keys``."""
    measure_columns = [
        name
        for name in ("total_users", "total_spend", *PROCEEDS)
        if name in totals.columns
    ]
    return totals.groupBy(*keys).agg(
        *alias_columns({name: F.sum(name) for name in measure_columns})
    )


def with_roi_metrics(totals: DataFrame) -> DataFrame:
    """Add gross ROI columns (0 when there is no spend) and ``cpa`` (total spend when there are no signups)."""
    roi_exprs = {
        name: ratio_or_zero(col, "total_spend")
        for name, col in ROI_NUMERATORS.items()
        if col in totals.columns
    }
    return totals.withColumns(
        {
            **roi_exprs,
            "cpa": coalesce(try_divide("total_spend", "total_users"), "total_spend"),
        }
    )


def roll_up(
    predictions: DataFrame,
    keys: Sequence[str] = ADGROUP_DAY,
    keep_null_keys: bool = False,
) -> DataFrame:
    """Compute totals and ROI by the ``keys`` present in the input. Rows with a null key are dropped by default."""
    group_keys = [key for key in keys if key in predictions.columns]
    if not group_keys:
        raise InputError(
            f"A rollup needs at least one of these columns: {', '.join(keys)}."
        )
    return with_roi_metrics(sum_predictions(predictions, group_keys, keep_null_keys))


def performance_by_run_date(predictions: DataFrame) -> DataFrame:
    """Compute totals and ROI per ``inference_date``: overall, by channel and by country group.

    ``position`` ranks the groups within each ``level`` and date by expected day-100 proceeds.
    """
    base_totals = sum_predictions(
        predictions,
        ["inference_date", "channel_group", COUNTRY_GROUP],
        keep_null_keys=True,
    )
    groups = {
        "date": "all",
        "channel": F.col("channel_group"),
        "country_group": F.col(COUNTRY_GROUP),
    }
    levels = base_totals.select(
        "*",
        explode_variants(
            {"level": name, "group_value": value} for name, value in groups.items()
        ),
    )
    keys = ["level", "inference_date", "group_value"]
    totals = with_roi_metrics(merge_totals(levels.dropna(subset=["group_value"]), keys))
    rank_window = Window.partitionBy("level", "inference_date").orderBy(
        desc("expected_proceeds_d100"), "group_value"
    )
    return totals.select(
        *keys,
        row_number().over(rank_window).alias("position"),
        *totals.columns[len(keys) :],
    )
