"""Tests that a single-day run counts signups by location only."""

import re

from cohortvalue.columns import COUNTRY_GROUP
from cohortvalue.operators.training_history import DailyCounts
from tests.support import DAY, assert_rows, days_ago, recorded_plans, make_signups


def test_location_only_counts_use_four_grouping_keys_and_match_full_counts(spark):
    rows = [
        {
            "report_date": days_ago(age),
            "signup_country": country,
            "user_id": user,
            "is_trial_subscription": is_trial,
        }
        for age in (0, 150)
        for country in ("FR", "US", None)
        for user in ("u", None)
        for is_trial in (1, None)
    ]
    signups_df = make_signups(spark, rows * 2, us_state="CA", eur_proceeds_d8=3.0)
    with recorded_plans(spark) as plans:
        location_counts_df = DailyCounts.scan(signups_df, [DAY], models=()).table
    assert "Generate" not in plans[0]
    assert {keys.count("#") for keys in re.findall(r"keys=\[(.*?)\]", plans[0])} == {4}
    feature_counts_df = DailyCounts.scan(signups_df, [DAY]).table
    assert (
        location_counts_df.dtypes == feature_counts_df.dtypes
        and location_counts_df.count() == len(rows)
    )
    assert_rows(
        location_counts_df,
        feature_counts_df.filter(f"feature = '{COUNTRY_GROUP}'").collect(),
    )
