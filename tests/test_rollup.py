"""Marketing rollups, the reporting table and the input profile."""

import pytest
from pyspark.sql.functions import lit

from cohortvalue.errors import InputError
from cohortvalue.functions.frames import create_literal_table
from cohortvalue.operators import cohorts, revenue_mix
from cohortvalue.operators.rollup import roll_up
from cohortvalue.plans.exploration import profile_cohorts
from cohortvalue.plans.publishing import refresh_rollup
from tests.support import DAY, assert_rows, days_ago, make_signups


@pytest.fixture
def predictions(spark):
    rows = [
        ("free", "u", 0.0, "8"),
        ("nobody", None, 12.0, "n/a"),
        ("plain", "u", 4.0, " 1e1 "),
        ("plain", "u", float("nan"), "12,50"),
        (None, "u", 1.0, "1"),
    ]
    schema = "adgroup_id string, user_id string, eur_marketing_spend double, expected_proceeds_d8 string"
    return create_literal_table(spark, rows, schema)


def test_rollup_uses_available_columns(predictions):
    totals_df = roll_up(predictions)
    assert totals_df.columns == [
        "adgroup_id",
        "total_users",
        "total_spend",
        "expected_proceeds_d8",
        "exp_roi_d8",
        "cpa",
    ]
    assert_rows(
        totals_df,
        [
            ("free", 1, 0, 8, 0, 0),
            ("nobody", 0, 12, 0, 0, 12),
            ("plain", 2, 4, 10, 2.5, 2),
        ],
    )
    assert roll_up(predictions, keep_null_keys=True).count() == 4


@pytest.mark.parametrize("absent", ["adgroup_id", "eur_marketing_spend"])
def test_rollup_requires_grouping_key_and_spend_columns(predictions, absent):
    with pytest.raises(InputError, match=absent):
        roll_up(predictions.drop(absent))


def test_refresh_overwrites_entire_table(predictions, warehouse):
    refresh_rollup(predictions, warehouse)
    outcome = refresh_rollup(predictions.filter("adgroup_id = 'free'"), warehouse)
    assert_rows(outcome.result, [("free", 1, 0, 8, 0, 0)])
    assert_rows(
        outcome.reports["Missing ratios"], [("exp_roi_d8", 1, 0, 0), ("cpa", 1, 0, 0)]
    )


@pytest.fixture
def late_payer(spark):
    row = {
        "report_date": days_ago(120),
        "first_purchase_date": days_ago(117),
        "eur_proceeds_d100": 9.0,
    }
    return make_signups(
        spark,
        [row],
        is_trial_subscription=0,
        eur_proceeds_d0=0.0,
        channel_group="social",
    )


def test_precomputed_delay_column_takes_precedence(late_payer):
    matured_df = cohorts.filter_matured(late_payer, DAY, 100)
    assert revenue_mix.purchase_delay_summary(matured_df).first().median_days == 3
    assert (
        revenue_mix.purchase_delay_summary(
            matured_df.withColumn("days_to_purchase", lit(40))
        )
        .first()
        .max_days
        == 40
    )
    with pytest.raises(InputError, match="days_to_purchase"):
        revenue_mix.compute_purchase_delays(matured_df.drop("first_purchase_date"))


def test_profile_tolerates_missing_optional_columns(late_payer, caplog):
    outcome = profile_cohorts(late_payer.drop("campaign_id"), DAY)
    assert_rows(outcome.result, [("social", "lag_payer", 9, 100)])
    assert (
        "Top marketing groups" not in outcome.reports and "campaign_id" in caplog.text
    )
