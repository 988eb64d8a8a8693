"""Break down matured day-100 revenue by segment, ad group, product and time from signup to purchase.

Every function takes the output of ``cohorts.filter_matured``. Those that only compute sums also accept
pre-aggregated totals.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    datediff,
    desc,
    desc_nulls_last,
    lit,
    row_number,
    when,
)

from cohortvalue.columns import AD_DIMENSIONS, DAY0_PAYER, LAG_PAYER
from cohortvalue.errors import InputError
from cohortvalue.functions.frames import require_columns, stack
from cohortvalue.functions.numeric import total
from cohortvalue.functions.weights import Weights
from cohortvalue.operators.distributions import Distribution
from cohortvalue.operators.multipliers import RATIO, compute_product_growth
from cohortvalue.operators.ordering import asc_nulls_last, get_top_rows
from cohortvalue.operators.profiling import percent_of_total, percent_of_group

REVENUE = "eur_proceeds_d100"


def compute_segment_shares(matured: DataFrame) -> DataFrame:
    """Return revenue per channel and segment, with its percentage of the channel total."""
    totals = matured.dropna(subset=["channel_group"]).groupBy(
        "channel_group", "user_type"
    )
    totals = totals.agg(total(REVENUE).alias(REVENUE))
    return totals.withColumn(
        "proceeds_share", percent_of_group(REVENUE, ["channel_group"])
    )


def compute_marketing_group_shares(matured: DataFrame) -> DataFrame:
    """Return revenue per fully attributed ad group, with its percentage of all fully attributed revenue."""
    require_columns(matured, AD_DIMENSIONS, "marketing groups")
    totals = (
        matured.dropna(subset=list(AD_DIMENSIONS))
        .groupBy(*AD_DIMENSIONS)
        .agg(total(REVENUE).alias(REVENUE))
    )
    return totals.withColumn("proceeds_share", percent_of_total(totals, REVENUE))


def top_marketing_groups(matured: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` ad groups by revenue, with shares computed across all groups."""
    return get_top_rows(
        compute_marketing_group_shares(matured),
        [desc(REVENUE), *asc_nulls_last(*AD_DIMENSIONS)],
        count,
    )


def product_ratios(
    matured: DataFrame,
    min_users: int = 10,
    top_n: int = 15,
    users: Weights | None = None,
) -> DataFrame:
    """Compute day-8 to day-100 growth per product for all users and for day-0 payers, ranking the top ``top_n``."""
    populations = {
        "all": matured,
        DAY0_PAYER: matured.filter(col("user_type") == DAY0_PAYER),
    }
    growth = stack(
        compute_product_growth(df, users).select(lit(name).alias("population"), "*")
        for name, df in populations.items()
    )
    rank = row_number().over(
        Window.partitionBy("population").orderBy(desc_nulls_last(RATIO), "product_name")
    )
    return growth.filter(col("n_users") >= min_users).withColumn(
        "top_position", when(rank <= top_n, rank)
    )


def compute_purchase_delays(matured: DataFrame) -> Distribution:
    """Return the distribution of days from signup to first purchase for lag payers who paid by day 100."""
    if "days_to_purchase" in matured.columns:
        delay = col("days_to_purchase")
    elif "first_purchase_date" in matured.columns:
        delay = datediff("first_purchase_date", "report_date")
    else:
        raise InputError(
            "Purchase delays need a days_to_purchase or a first_purchase_date column."
        )
    return Distribution.of(
        matured.filter((col("user_type") == LAG_PAYER) & (col(REVENUE) > 0)),
        {"days": delay},
    )


def purchase_delay_summary(matured: DataFrame) -> DataFrame:
    """Summarize ``compute_purchase_delays`` in one row: count, mean, standard deviation, range and quartiles."""
    stats = compute_purchase_delays(matured).describe()
    return stats.selectExpr(
        "n_values AS n_rows",
        "mean AS mean_days",
        "std AS std_days",
        "int(min) AS min_days",
        "q1 AS q1_days",
        "median AS median_days",
        "q3 AS q3_days",
        "int(max) AS max_days",
    )
