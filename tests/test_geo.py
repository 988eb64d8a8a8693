"""Tests for computing revenue tiers and assigning country groups to signups."""

from cohortvalue.columns import COUNTRY_GROUP
from cohortvalue.functions.frames import create_literal_table
from cohortvalue.operators.geo import (
    FIXED_GROUPS,
    compute_revenue_tiers,
    compute_tier_history,
    with_country_group,
)
from tests.support import DAY, assert_rows, days_ago, make_signups


def place(country, state=None, d8=1.0, count=10, **overrides):
    return [
        {
            "signup_country": country,
            "us_state": state,
            "eur_proceeds_d8": d8,
            **overrides,
        }
    ] * count


def collect_learned_tiers(tiers_df):
    return {
        row.geo: row[COUNTRY_GROUP]
        for row in tiers_df.collect()
        if row.geo not in FIXED_GROUPS
    }


def test_tier_upper_bounds_are_inclusive(spark):
    states = {
        "A": (3.0, "us_low"),
        "B": (5.0, "us_med"),
        "C": (6.5, "us_mod"),
        "D": (6.75, "us_high"),
    }
    countries = {
        "V": (1.1, "row_verylow"),
        "W": (2.5, "row_low"),
        "X": (4.0, "row_mod"),
        "Y": (7.0, "row_high"),
    }
    rows = [
        row for state, (mean, _) in states.items() for row in place("US", state, mean)
    ]
    rows += [
        row
        for country, (mean, _) in countries.items()
        for row in place(country, d8=mean, count=30)
    ]
    expected = {f"US-{state}": tier for state, (_, tier) in states.items()}
    expected |= {country: tier for country, (_, tier) in countries.items()} | {
        "Z": "row_veryhigh"
    }
    assert (
        collect_learned_tiers(
            compute_revenue_tiers(make_signups(spark, rows + place("Z", d8=7.01)), DAY)
        )
        == expected
    )


def test_tiers_for_low_volume_unknown_and_placeholder_geos(spark):
    rows = (
        place("US", "VT", count=9)
        + place("US", "unknown")
        + place("US")
        + place("IS", count=9)
        + place("ZZ")
    )
    expected = {"US-VT": "us_other", "US-unknown": "us_other", "IS": "other"}
    assert (
        collect_learned_tiers(compute_revenue_tiers(make_signups(spark, rows), DAY))
        == expected
    )


def test_tiers_exclude_out_of_window_outlier_and_missing_proceeds(spark):
    rows = place("FR", d8=2.0, count=1, report_date=days_ago(179)) + place(
        "FR", d8=-1.0, count=1
    )
    for excluded in (
        {"report_date": days_ago(180)},
        {"report_date": days_ago(-1)},
        {"d8": 1000.0},
        {"d8": None},
    ):
        rows += place("FR", **excluded)
    rows += place("FR", d8=float("nan"))
    assert_rows(
        compute_revenue_tiers(make_signups(spark, rows), DAY).filter("geo = 'FR'"),
        [("FR", 2, 0.5, "other")],
    )


def test_unmatched_geos_default_to_other_only_when_user_id_is_set(spark):
    rows = (
        place("ZZ", count=1)
        + place("ZZ", count=1, user_id=None)
        + place("DE", count=1, user_id=None)
    )
    assigned_df = with_country_group(
        make_signups(spark, rows + place("US", count=1)), DAY
    )
    assert_rows(
        assigned_df.select("signup_country", "user_id", COUNTRY_GROUP),
        [
            ("ZZ", "u", "other"),
            ("ZZ", None, None),
            ("DE", None, "de_at"),
            ("US", "u", "other"),
        ],
    )


def test_tiers_can_be_supplied_or_learned_from_another_dataframe(spark):
    signups = make_signups(spark, place("FR", count=1))
    tiers_df = create_literal_table(
        spark, [("FR", "gold")], f"geo string, {COUNTRY_GROUP} string"
    )
    assigned_df = with_country_group(signups, tiers=tiers_df)
    assert assigned_df.columns == [*signups.columns, COUNTRY_GROUP]
    assert assigned_df.first()[COUNTRY_GROUP] == "gold"
    reassigned_df = with_country_group(
        assigned_df, DAY, learn_from=make_signups(spark, place("FR", d8=9.0))
    )
    assert reassigned_df.columns == assigned_df.columns
    assert reassigned_df.first()[COUNTRY_GROUP] == "row_veryhigh"


def test_tier_history_for_non_contiguous_dates_matches_per_date_tiers(inputs):
    days = [days_ago(200), days_ago(3), DAY]
    signups = inputs.signups()
    expected = [
        (day, *row)
        for day in days
        for row in compute_revenue_tiers(signups, day).collect()
    ]
    assert_rows(compute_tier_history(signups, days), expected)
