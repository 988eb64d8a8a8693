"""Tests for multipliers, conversion values, purchase classes and forecast bounds against hand-computed results."""

import pytest
from pyspark.sql.functions import lit

from cohortvalue.columns import COUNTRY_GROUP, FORECASTS
from cohortvalue.functions.frames import create_literal_table
from cohortvalue.models.day0_payer import Day0PayerModel
from cohortvalue.operators import bounds, multipliers, purchase_classes, trial_values
from cohortvalue.sources import schemas
from tests.support import assert_rows, table


def make_users(product, group=None, d8=None, d100=None, count=1):
    return [
        {
            "product_name": product,
            COUNTRY_GROUP: group,
            "eur_proceeds_d8": d8,
            "eur_proceeds_d100": d100,
        }
    ] * count


@pytest.fixture
def rows(spark):
    return lambda records, **defaults: table(
        spark, schemas.PREDICTIONS, records, **defaults
    )


@pytest.fixture
def growth_history(rows):
    return rows(
        make_users("p", "x", 1.0, 2.0, 100)
        + make_users("p", "y", 2.0, 8.0, 50)
        + make_users("q", "x", 1.0, 0.5, 100)
        + make_users("refunded", "x", 0.0, 3.0, 100)
        + make_users(None, "x", 1.0, 50.0, 100)
    )


def test_low_count_cells_use_product_ratio_and_ratios_are_floored(growth_history):
    ratios_df = multipliers.fit_multipliers(growth_history).select(
        *multipliers.CELL_KEYS, multipliers.RATIO
    )
    assert_rows(
        ratios_df,
        [("p", "x", 2.0), ("p", "y", 3.0), ("q", "x", 1.0), ("refunded", "x", None)],
    )


def test_multipliers_fall_back_from_cell_to_product_to_global(rows, growth_history):
    cells = [
        ("p", "x"),
        ("p", "new"),
        ("p", None),
        ("new", "x"),
        (None, "x"),
        ("refunded", "x"),
        ("refunded", "y"),
    ]
    payers = rows(
        [row for cell in cells for row in make_users(*cell, d8=10.0)]
        + make_users("p", "y", d8=-5.0)
    )
    assert_rows(
        Day0PayerModel()
        .fit(growth_history)
        .predict(payers)
        .select(*multipliers.CELL_KEYS, "ratio_source", *FORECASTS),
        [
            ("p", "x", "cell", 10, 20),
            ("p", "new", "product", 10, 25),
            ("p", None, "product", 10, 25),
            ("new", "x", "global", 10, 20),
            (None, "x", "global", 10, 20),
            ("refunded", "x", "cell", 10, None),
            ("refunded", "y", "product", 10, None),
            ("p", "y", "cell", 0, 0),
        ],
    )


def test_day0_payers_can_be_forecast_from_day0_proceeds_or_without_history(
    rows, growth_history
):
    payers = rows(make_users("p", "x", d8=10.0), eur_proceeds_d0=4.0)
    assert_rows(
        Day0PayerModel(base="eur_proceeds_d0")
        .fit(growth_history)
        .predict(payers)
        .select(*FORECASTS),
        [(4, 8)],
    )
    assert_rows(
        Day0PayerModel().fit(rows([])).predict(payers).select(*FORECASTS), [(10, None)]
    )


def test_conversion_values_fall_back_from_cell_to_product_to_global(rows):
    history = (
        make_users("p", "x", 20.0, count=10)
        + make_users("p", "y", 50.0, count=5)
        + make_users("q", "x", 10.0, count=5)
    )
    totals = trial_values.compute_conversion_totals(
        rows(history + make_users("never", "x", 0.0, count=20))
    )
    trials = rows(
        make_users("p", "x") + make_users("p", "y") + make_users("never", "x")
    )
    trials = trials.withColumn("conversion_probability", lit(0.5))
    forecast_df = trial_values.forecast_trial_proceeds(
        trial_values.with_conversion_value(trials, totals)
    )
    expected = [("cell", 10, 10), ("product", 15, 15), ("global", 12.5, 12.5)]
    assert_rows(forecast_df.select("value_source", *FORECASTS), expected)

    no_product_df = trial_values.with_conversion_value(
        trials.drop("product_name"), totals
    )
    assert_rows(
        no_product_df.select("value_source", "conversion_value").distinct(),
        [("global", 25)],
    )


def test_no_conversions_yields_single_null_global_value(rows):
    totals = trial_values.compute_conversion_totals(rows([]))
    assert_rows(
        trial_values.compute_conversion_values(totals),
        [("global", None, None, 0, None)],
    )
    result_df = trial_values.with_conversion_value(rows(make_users("p", "x")), totals)
    assert_rows(
        result_df.select("value_source", "conversion_value"), [("global", None)]
    )


def test_computes_purchase_classes_and_values(spark, rows):
    purchases = [
        ("p", 10.0),
        ("p", 30.0),
        ("p", 0.0),
        (None, 50.0),
        (None, None),
        ("q", None),
        ("r", None),
        ("p", -1.0),
    ]
    history = rows(
        [row for product, d8 in purchases for row in make_users(product, d8=d8)]
    )
    price_rows = [("q", 9.0), ("q", 7.0), ("q", None), ("p", 1.0)]
    prices = create_literal_table(
        spark, price_rows, "product_name string, price double"
    )
    assert_rows(
        purchase_classes.compute_class_values(
            purchase_classes.compute_class_totals(history, 8), prices
        ).drop("horizon"),
        [
            ("no_purchase", 0, 3, 0.375, 0),
            ("p", 1, 2, 0.25, 20),
            ("q", 2, 1, 0.125, 7),
            ("r", 3, 1, 0.125, 30),
            ("unknown_product", 4, 1, 0.125, 30),
        ],
    )


def test_forecast_repairs_are_flagged_and_idempotent(rows):
    columns = ("user_type", "eur_proceeds_d0", *FORECASTS)
    cases = [("trial", 5.0, -1.0, -2.0), ("other", 5.0, 1.0, 2.0)]
    cases += [("lag_payer", 0.0, 7.0, 6.0), ("other", 5.0, None, 2.0)]
    repaired_df = bounds.repair_stored_forecasts(
        rows([dict(zip(columns, case)) for case in cases])
    )
    assert_rows(
        repaired_df.select(*FORECASTS, *bounds.REPAIR_FLAGS),
        [
            (0, 0, True, False, False),
            (5, 5, False, True, True),
            (7, 7, False, False, True),
            (None, 2, *[False] * 3),
        ],
    )
    assert_rows(bounds.count_repairs(repaired_df), [(4, 1, 1, 2)])
    assert_rows(
        bounds.count_repairs(bounds.repair_stored_forecasts(repaired_df)),
        [(4, 0, 0, 0)],
    )
