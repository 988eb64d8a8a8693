"""Day-8 to day-100 proceeds multipliers for day-0 payers, per cell (product and country group).

The calculations use additive totals and accept ``by`` columns, so a single run and a year of runs share the same code.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    struct,
    try_divide,
    when,
)

from cohortvalue.columns import COUNTRY_GROUP
from cohortvalue.functions.frames import alias_columns
from cohortvalue.functions.numeric import clip_lower, total
from cohortvalue.functions.weights import Weights
from cohortvalue.operators.bounds import clip_negative
from cohortvalue.operators.joins import Lookup

MIN_CELL_ROWS = 100
RATIO = "d100_to_d8_ratio"
CELL_KEYS = ("product_name", COUNTRY_GROUP)


def growth_sums() -> dict[str, Column]:
    """Return the additive aggregates used to compute multipliers."""
    return {
        "n_d8": count("eur_proceeds_d8"),
        "sum_d8": total("eur_proceeds_d8"),
        "sum_d100": total("eur_proceeds_d100"),
    }


def fit_multipliers(
    training: DataFrame, min_cell_rows: int = MIN_CELL_ROWS
) -> DataFrame:
    """Fit multipliers on a training set of matured day-0 payers."""
    return multipliers_from_totals(
        training.groupBy(*CELL_KEYS).agg(*alias_columns(growth_sums())),
        min_cell_rows=min_cell_rows,
    )


def multipliers_from_totals(
    totals: DataFrame, by: Sequence[str] = (), min_cell_rows: int = MIN_CELL_ROWS
) -> DataFrame:
    """Compute one ratio per cell, floored at 1. Cells below ``min_cell_rows`` fall back to the product-level ratio."""
    product_window = Window.partitionBy(*by, "product_name")
    product_ratio = try_divide(
        F.sum("sum_d100").over(product_window), F.sum("sum_d8").over(product_window)
    )
    return (
        totals.withColumn(
            "cell_ratio", clip_lower(try_divide("sum_d100", "sum_d8"), 1.0)
        )
        .withColumn("product_ratio", clip_lower(product_ratio, 1.0))
        .withColumn(
            RATIO,
            when(col("n_d8") < min_cell_rows, col("product_ratio")).otherwise(
                col("cell_ratio")
            ),
        )
        .dropna(subset=list(CELL_KEYS))
    )


def apply_multipliers(
    payers: DataFrame,
    multipliers: Lookup,
    by: Sequence[str] = (),
    base: str = "eur_proceeds_d8",
) -> DataFrame:
    """Forecast day 8 as the observed ``base`` proceeds, and day 100 as ``base`` times the most specific multiplier.

    Use the payer's cell if it exists, even when its ratio is null. Otherwise fall back to the unweighted mean of the
    product's cells, then of all cells. ``ratio_source`` records which level was used.
    """
    table = multipliers.table
    cell_ratios = table.select(*by, *CELL_KEYS, struct(RATIO).alias("_cell"))
    product_ratios = table.groupBy(*by, "product_name").agg(
        struct(avg(RATIO).alias(RATIO)).alias("_product")
    )
    global_ratios = table.groupBy(*by).agg(avg(RATIO).alias("_overall"))
    for ratios, keys in (
        (cell_ratios, CELL_KEYS),
        (product_ratios, ["product_name"]),
        (global_ratios, []),
    ):
        payers = multipliers.narrowed(ratios).attach(payers, [*by, *keys])

    cell, product = col("_cell"), col("_product")
    source = (
        when(cell.isNotNull(), "cell")
        .when(product.isNotNull(), "product")
        .otherwise("global")
    )
    ratio = (
        when(cell.isNotNull(), cell[RATIO])
        .when(product.isNotNull(), product[RATIO])
        .otherwise(col("_overall"))
    )
    forecasts = {
        "expected_proceeds_d8": col(base),
        "expected_proceeds_d100": col(base) * ratio,
    }
    scored = payers.withColumns({"ratio_source": source, RATIO: ratio, **forecasts})
    return clip_negative(scored.drop("_cell", "_product", "_overall"))


def compute_product_growth(
    signups: DataFrame, user_weights: Weights | None = None
) -> DataFrame:
    """Compute the user count, proceeds and unclipped day-100 to day-8 ratio for each non-null product.

    For pre-aggregated signups, ``user_weights`` gives the number of users that each row represents.
    """
    n_users = user_weights.count() if user_weights else count("user_id")
    return (
        signups.dropna(subset=["product_name"])
        .groupBy("product_name")
        .agg(n_users.alias("n_users"), *alias_columns(growth_sums()))
        .select(
            "product_name",
            "n_users",
            "sum_d8",
            "sum_d100",
            try_divide("sum_d100", "sum_d8").alias(RATIO),
        )
    )


def apply_product_ratios(payers: DataFrame, growth: Lookup) -> DataFrame:
    """Add the naive forecast ``calculated_d100``: day-0 proceeds times the product's unclipped ratio (1 if missing)."""
    ratios = growth.narrowed(
        growth.table.select("product_name", col(RATIO).alias("product_ratio"))
    )
    forecast = col("eur_proceeds_d0") * coalesce("product_ratio", lit(1.0))
    return ratios.attach(payers, ["product_name"]).withColumn(
        "calculated_d100", forecast
    )
