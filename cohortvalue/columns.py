"""Column names and labels shared by every table and job."""

AD_DIMENSIONS = (
    "channel_group",
    "marketing_network_id",
    "account_id",
    "campaign_name",
    "campaign_id",
    "adgroup_name",
    "adgroup_id",
    "target_market",
)
ADGROUP_DAY = ("report_date", *AD_DIMENSIONS)
COUNTRY_GROUP = "signup_country_group"

HORIZONS = (8, 100)
SPEND = "eur_marketing_spend"
ACTUALS = ("eur_proceeds_d0", "eur_proceeds_d8", "eur_proceeds_d100")
FORECASTS = ("expected_proceeds_d8", "expected_proceeds_d100")
PROCEEDS = (*ACTUALS, *FORECASTS)
MEASURES = (SPEND, *PROCEEDS)

TRIAL = "trial"
DAY0_PAYER = "day0_payer"
LAG_PAYER = "lag_payer"
SEGMENTS = (TRIAL, DAY0_PAYER, LAG_PAYER)
NO_SEGMENT = "none"


def actual(horizon: int) -> str:
    """Return the column name for actual proceeds up to ``horizon`` days after signup."""
    return f"eur_proceeds_d{horizon}"


def expected(horizon: int) -> str:
    """Return the column name for forecast proceeds up to ``horizon`` days after signup."""
    return f"expected_proceeds_d{horizon}"
