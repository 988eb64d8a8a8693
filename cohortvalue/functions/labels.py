"""Per-signup labels: user segment, geography, trial conversion and purchased product."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, when

from cohortvalue.columns import DAY0_PAYER, LAG_PAYER, TRIAL, actual

NO_PURCHASE = "no_purchase"
UNKNOWN_PRODUCT = "unknown_product"
US_PREFIX = "US-"


def segment_predicates(day0_proceeds: str = "eur_proceeds_d0") -> dict[str, Column]:
    """Return the filter predicate for each segment.

    Signups with a null trial flag, and non-trial signups with negative or null proceeds, match no segment.
    """
    trial_flag = col("is_trial_subscription")
    proceeds = col(day0_proceeds)
    return {
        TRIAL: trial_flag == 1,
        DAY0_PAYER: (trial_flag == 0) & (proceeds > 0),
        LAG_PAYER: (trial_flag == 0) & (proceeds == 0),
    }


def geo() -> Column:
    """Return ``US-<state>`` for US signups (null if the state is missing), otherwise the country."""
    country = col("signup_country")
    return when(country == "US", concat(lit(US_PREFIX), "us_state")).otherwise(country)


def conversion_label() -> Column:
    """Return 1 if the signup has positive day-8 proceeds, otherwise 0."""
    return when(col("eur_proceeds_d8") > 0, 1).otherwise(0)


def purchase_class(horizon: int) -> Column:
    """Return the class label for the product purchased by ``horizon``.

    A non-null product name counts as a purchase unless proceeds are zero or negative.
    """
    proceeds = col(actual(horizon))
    product = col("product_name")
    return (
        when(proceeds <= 0, NO_PURCHASE)
        .when(product.isNotNull(), product)
        .when(proceeds > 0, UNKNOWN_PRODUCT)
        .otherwise(NO_PURCHASE)
    )
