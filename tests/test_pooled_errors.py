"""Tests that errors pooled over a coarse join key match a pairwise reference and minimize shuffle count and width."""

import math
import random
import re
from collections import defaultdict
from itertools import product

import pytest

from cohortvalue.functions.frames import create_literal_table
from cohortvalue.operators import gaps
from cohortvalue.operators.pairing import FALLBACK_KEYS, ForecastSides
from tests.support import DAY, days_ago, recorded_plans

KEY_SCHEMA = "report_date date, channel_group string, marketing_network_id string"
KEY = (DAY, "social", "1")


def compute_pooled_errors(spark, challenger, incumbent):
    """Compute pooled errors from challenger rows (*key, actual, forecast) and incumbent rows (*key, forecast)."""
    new_df = create_literal_table(
        spark, challenger, f"{KEY_SCHEMA}, actual_new double, forecast_new double"
    )
    prod_df = create_literal_table(
        spark, incumbent, f"{KEY_SCHEMA}, forecast_prod double"
    )
    sides = ForecastSides(
        new_df.selectExpr("*", "1D AS spend_new"),
        prod_df.selectExpr("*", "1D AS actual_prod"),
    )
    return sides.cleaned().pooled_errors(FALLBACK_KEYS, FALLBACK_KEYS[1:]).collect()


def compute_pairwise_errors(challenger, incumbent):
    errors = defaultdict(list)
    for (*key, actual, new_pred), (*prod_key, prod_pred) in product(
        challenger, incumbent
    ):
        if key == prod_key and not any(
            value is None or math.isnan(value)
            for value in (actual, new_pred, prod_pred)
        ):
            errors[tuple(key[1:])].append(
                [
                    abs((value if value >= 1 else 0) - actual)
                    for value in (new_pred, prod_pred)
                ]
            )
    return {
        group: (
            len(pairs),
            *(math.fsum(model_errors) / len(pairs) for model_errors in zip(*pairs)),
            *(
                math.hypot(*model_errors) / len(pairs) ** 0.5
                for model_errors in zip(*pairs)
            ),
        )
        for group, pairs in errors.items()
    }


def assert_errors(rows, expected):
    assert len(rows) == len(expected)
    for row in rows:
        assert row[2:] == pytest.approx(expected[row[:2]], rel=1e-9, nan_ok=True)


@pytest.mark.parametrize(
    ("crowded_values", "copies"), list(product([gaps.CROWDED_VALUES, 20], [1, 6]))
)
def test_matches_pairwise_errors_with_nulls_zeros_refunds_and_duplicates(
    spark, monkeypatch, crowded_values, copies
):
    monkeypatch.setattr(gaps, "CROWDED_VALUES", crowded_values)
    rng = random.Random(5)

    def sample_amount():
        return rng.choice(
            [
                None,
                math.nan,
                0.0,
                -0.0,
                0.5,
                9.99,
                -9.99,
                *(rng.uniform(-20, 80) for _ in range(6)),
            ]
        )

    keys = list(
        product([DAY, days_ago(1)], ["social", "Social", "", None], ["social", None])
    )
    challenger = [
        (*key, sample_amount(), sample_amount())
        for key in keys
        for _ in range(rng.randrange(30))
    ]
    incumbent = [
        (*key, sample_amount()) for key in keys for _ in range(rng.randrange(30))
    ]
    cases = {
        "only zeros": ([0.0, 0.0], [0.0]),
        "zero actuals": ([0.0], [3.0, 4.0]),
        "zero forecasts": ([-2.0, 5.0], [0.0]),
        "large and close": ([1e6 + 0.25, 1e6 + 0.5, 1e6 + 0.5], [1e6, 1e6 + 1]),
        "no incumbent": (map(float, range(30)), []),
        "no challenger": ([], [0.0, 2.0]),
    }
    for name, (actuals, forecasts) in cases.items():
        challenger += [(DAY, name, "1", actual, 2.0) for actual in actuals]
        incumbent += [(DAY, name, "1", forecast) for forecast in forecasts]
    challenger, incumbent = (
        [row for row in side for _ in range(copies)] for side in (challenger, incumbent)
    )
    assert_errors(
        compute_pooled_errors(spark, challenger, incumbent),
        compute_pairwise_errors(challenger, incumbent),
    )


@pytest.mark.parametrize("crowded_values", [gaps.CROWDED_VALUES, 1])
def test_infinite_amount_affects_only_its_own_group(spark, monkeypatch, crowded_values):
    monkeypatch.setattr(gaps, "CROWDED_VALUES", crowded_values)
    cases = {
        "actual": (-math.inf, 4.0),
        "forecast": (2.0, math.inf),
        "both": (math.inf,) * 2,
        "neither": (2.0, 4.0),
    }
    challenger = [
        (DAY, name, None, value, 2.0)
        for name, (actual, _) in cases.items()
        for value in (actual, 2.0)
    ]
    incumbent = [
        (DAY, name, None, value)
        for name, (_, forecast) in cases.items()
        for value in (forecast, 0.0)
    ]
    expected = {
        ("actual", None): (4, math.inf, math.inf, math.inf, math.nan),
        ("forecast", None): (4, 0, math.inf, 0, math.nan),
        ("both", None): (4, math.inf, math.nan, math.inf, math.nan),
        ("neither", None): (4, 0, 2, 0, 2),
    }
    assert_errors(compute_pooled_errors(spark, challenger, incumbent), expected)


@pytest.mark.parametrize(
    ("challenger", "incumbent"),
    [([], []), ([(*KEY, 1.0, 2.0)], []), ([], [(*KEY, 2.0)])],
)
def test_returns_no_rows_when_either_side_is_empty(spark, challenger, incumbent):
    assert compute_pooled_errors(spark, challenger, incumbent) == []


def test_non_skewed_keys_are_aggregated_without_join_or_extra_shuffle(spark):
    with recorded_plans(spark) as plans:
        compute_pooled_errors(
            spark,
            [(*KEY, actual, 2.0) for actual in (-1.0, 0.0, 3.0)],
            [(*KEY, 0.0), (*KEY, 2.0)],
        )
    assert plans[-1].count("Exchange") == 1
    assert not any("Join" in plan for plan in plans)


def test_map_side_aggregation_excludes_mean_and_variance(spark):
    with recorded_plans(spark) as plans:
        compute_pooled_errors(spark, [(*KEY, 3.0, 2.0)], [(*KEY, 2.0)])
    map_side_plans = " ".join(plan.partition("Exchange")[2] for plan in plans)
    assert "partial_count" in map_side_plans
    assert "avg(" not in map_side_plans and "var_pop(" not in map_side_plans


def test_value_column_precedes_join_key_in_shuffled_rows(spark):
    with recorded_plans(spark) as plans:
        compute_pooled_errors(spark, [(*KEY, 3.0, 2.0)], [(*KEY, 2.0)])
    map_side_plan = next(plan for plan in plans if "Window" in plan).partition("Union")[
        2
    ]
    assert set(
        re.findall(r"(?:Project|LocalTableScan) \[[^#]*?(\w+)#", map_side_plan)
    ) == {"value"}


def test_duplicates_are_aggregated_with_value_as_first_grouping_key(spark):
    with recorded_plans(spark) as plans:
        compute_pooled_errors(spark, [(*KEY, 3.0, 2.0)] * 4, [(*KEY, 2.0)] * 4)
    assert any(
        re.search(r"HashAggregate\(keys=\[value#\d+, report_date#", plan)
        for plan in plans
    )
