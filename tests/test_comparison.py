"""Tests for joining two forecasts, computing accuracy metrics, and running the evaluation jobs."""

import csv
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import concat_ws, lit

from cohortvalue.errors import InputError
from cohortvalue.functions.frames import create_literal_table
from cohortvalue.operators import discrepancies, winners
from cohortvalue.operators.accuracy import compare_models, compute_error_metrics
from cohortvalue.operators.pairing import (
    ADGROUP_KEYS,
    FALLBACK_KEYS,
    STRICT_KEYS,
    ForecastSides,
)
from cohortvalue.plans import evaluation
from cohortvalue.queries.comparison import comparison_pairs
from cohortvalue.sources import schemas
from tests.support import (
    DAY,
    assert_rows,
    days_ago,
    get_physical_plan,
    recorded_plans,
    table,
)


def new(adgroup_id, actual=10.0, forecast=12.0, spend=100.0, **overrides):
    measures = {
        "eur_proceeds_d8": actual,
        "expected_proceeds_d8": forecast,
        "total_spend": spend,
    }
    return {"adgroup_id": adgroup_id, **measures, **overrides}


def prod(adgroup_id, actual=10.0, forecast=15.0, spend=100.0, **overrides):
    measures = {
        "eur_b2c_proceeds_d8": actual,
        "eur_exp_proceeds_d8": forecast,
        "eur_marketing_spend": spend,
    }
    return {"adgroup_id": adgroup_id, **measures, **overrides}


@pytest.fixture
def sides(spark):
    def build_sides(challenger, incumbent):
        return ForecastSides.of(
            table(
                spark,
                schemas.CHALLENGER,
                challenger,
                report_date=datetime(2025, 1, 1, 9),
                channel_group="social",
            ),
            table(
                spark,
                schemas.INCUMBENT,
                incumbent,
                report_date=DAY,
                channel_group="social",
            ),
        )

    return build_sides


def read_exported_rows(folder):
    return [
        row
        for path in sorted(Path(folder).glob("*.csv"))
        for row in csv.DictReader(path.read_text().splitlines())
    ]


def test_join_is_null_safe_and_fans_out_on_duplicate_keys(sides):
    pairs = sides(
        [new(None), new("a"), new("a", 5.0), new("A")],
        [prod(None), prod("a"), prod("a")],
    ).pairs()
    assert_rows(pairs.groupBy("adgroup_id").count(), [(None, 1), ("a", 4)])


def test_percentage_errors_at_zero_and_negative_actuals(sides):
    challenger = [
        new("tiny", 0.0, 0.5),
        new("zero", 0.0, 1.0),
        new("refund", -10.0, 5.0),
        new("unpaid", spend=0.0),
    ]
    pairs = (
        sides(challenger, [prod(row["adgroup_id"], forecast=1.0) for row in challenger])
        .cleaned()
        .pairs()
    )
    assert_rows(
        pairs.select("adgroup_id", "pct_error_new", "better_model"),
        [("tiny", 0, "new"), ("zero", 100, "equal"), ("refund", -150, "production")],
    )


def test_discrepancies_must_exceed_one_percent(sides):
    actuals = {
        "a": (102.0, 100.0),
        "b": (101.0, 100.0),
        "c": (3.0, 0.0),
        "d": (0.0, 0.0),
        "e": (-5.0, -10.0),
    }
    forecasts = sides(
        [new(key, actuals[key][0]) for key in actuals],
        [prod(key, actuals[key][1]) for key in actuals],
    )
    discrepancies_df = discrepancies.find_proceeds_discrepancies(forecasts.pairs())
    assert_rows(
        discrepancies_df.select("adgroup_id", "proceeds_rel_diff"),
        [("a", 2), ("c", 100), ("e", 50)],
    )


def test_roi_at_threshold_or_without_spend_is_not_labeled_winner(sides):
    incumbent = [
        prod("on", 25.0),
        prod("above", 26.0),
        prod("free", 5.0, spend=0.0),
        prod("unknown", spend=None),
    ]
    labeled_df = winners.label_daily_winners(
        sides([new(row["adgroup_id"]) for row in incumbent], incumbent).pairs()
    )
    assert_rows(
        labeled_df.select("adgroup_id", "actual_roi", "actual_winner"),
        [
            ("on", -0.75, False),
            ("above", -0.74, True),
            ("free", None, False),
            ("unknown", None, False),
        ],
    )


def test_error_metrics_and_r_squared_edge_cases(spark):
    cases = {
        "plain": [(0.0, 2.0), (10.0, 10.0), (20.0, 16.0), (99.0, None)],
        "single": [(1.0, 2.0)],
        "constant hit": [(0.1, 0.1)] * 3,
        "constant miss": [(5.0, 6.0)] * 2,
        "unscored": [(None, 1.0)],
    }
    rows = [(name, *pair) for name, pairs in cases.items() for pair in pairs]
    scored_df = create_literal_table(
        spark, rows, "name string, eur_proceeds_d8 double, expected_proceeds_d8 double"
    )
    plain_metrics = (3, (20 / 3) ** 0.5, 2, 0.9, -2 / 3, 0)
    assert_rows(
        compute_error_metrics(scored_df, ["name"]),
        [
            ("plain", *plain_metrics),
            ("single", 1, 1, 1, None, 1, 1),
            ("constant hit", 3, 0, 0, 1, 0, 0),
            ("constant miss", 2, 1, 1, 0, 1, 1),
            ("unscored", 0, *[None] * 5),
        ],
    )
    assert_rows(
        compute_error_metrics(scored_df.where("name = 'plain'")), [plain_metrics]
    )


def test_reports_return_default_rows_when_join_is_empty(sides):
    pairs = sides([new("a")], [prod("b")]).pairs()
    assert_rows(
        compare_models(pairs), [("overall", "all", 0, 0, *[None] * 12, 0, 0, 0, None)]
    )
    assert_rows(
        discrepancies.reconcile(pairs),
        [(name, 0, None, None, 0, None) for name in discrepancies.RECONCILED_MEASURES],
    )
    labeled_df = winners.label_daily_winners(pairs)
    assert [row.n_rows for row in winners.confusion_matrix(labeled_df).collect()] == [
        0
    ] * 8
    assert [row[2:] for row in winners.classification_report(labeled_df).collect()] == [
        (0, 0, 0, 0, 0)
    ] * 8


def test_comparison_uses_fallback_join_keys_and_exports_results(
    sides, warehouse, caplog
):
    challenger = [new("a"), new("b"), new("c", channel_group="search")]
    forecasts = sides(challenger, [prod("x")] * 3 + [prod("y", channel_group="search")])
    outcome = evaluation.compare_forecasts(forecasts, warehouse)
    overall = outcome.result.where("scope = 'overall'").first()
    assert (
        overall.n_rows,
        overall.mae_new,
        overall.mae_prod,
        overall.mae_improvement,
    ) == (7, 2, 5, 60)
    assert "No rows match on report_date, adgroup_id" in caplog.text
    assert_rows(outcome.reports["Keys used"], [(key,) for key in FALLBACK_KEYS])
    assert len(read_exported_rows(outcome.exports["model_comparison"])) == 7
    assert [
        row["channel_group"]
        for row in read_exported_rows(outcome.exports["channel_metrics"])
    ] == ["social", "search"]


def test_matched_rows_with_null_measures_do_not_trigger_fallback(sides, warehouse):
    forecasts = sides([new("a", actual=None), new("b")], [prod("a"), prod("c")])
    assert [
        row.n_rows
        for row in evaluation.compare_forecasts(forecasts, warehouse).result.collect()
    ] == [0]
    strict_df = evaluation.compare_on_strict_keys(forecasts, warehouse).result
    assert_rows(
        strict_df.select("n_pairs", "n_rows", "mae_prod", "mae_improvement"),
        [(1, 0, None, None)] * 2,
    )


@pytest.mark.parametrize(
    ("challenger", "incumbent", "complaint"),
    [
        ([], [prod("a")], "challenger has no rows"),
        ([new("a")], [prod("a", report_date=days_ago(1))], "incumbent has no rows"),
        ([new("a")], [prod("b", channel_group="search")], "share no rows"),
    ],
)
def test_comparison_raises_without_comparable_rows(
    sides, warehouse, challenger, incumbent, complaint
):
    with pytest.raises(InputError, match=complaint):
        evaluation.compare_forecasts(sides(challenger, incumbent), warehouse)


def test_join_keys_missing_from_one_side_are_excluded(sides):
    forecasts = sides([new("a")], [prod("a")])
    pruned_forecasts = ForecastSides(
        forecasts.new, forecasts.prod.drop(*set(STRICT_KEYS) - set(ADGROUP_KEYS))
    )
    assert pruned_forecasts.choose_keys(STRICT_KEYS, FALLBACK_KEYS) == list(
        ADGROUP_KEYS
    )


def test_audit_exports_daily_statistics_rounded_to_two_decimals(sides, warehouse):
    outcome = evaluation.audit_proceeds(
        sides([new("a", 10.125), new("b")], [prod("a"), prod("b")]), warehouse
    )
    assert_rows(outcome.reports["Pairs whose proceeds differ"], [(2, 1, 50)])
    assert [
        row["mean_diff"]
        for row in read_exported_rows(outcome.exports["daily_differences"])
    ] == ["0.12"]


def test_amount_and_date_filters_are_pushed_down(spark, data_dir):
    plan = get_physical_plan(comparison_pairs(spark, data_dir))
    pushed_filters = " ".join(line for line in plan.splitlines() if "Pushed" in line)
    assert "GreaterThan(total_spend,0.0)" in pushed_filters
    assert (
        "IsNotNull(eur_exp_proceeds_d8)" in pushed_filters
        and "In(report_date" in pushed_filters
    )


def test_full_tables_without_matching_adgroups_join_on_fallback_keys(
    spark, inputs, warehouse
):
    rekeyed_df = inputs.challenger().withColumn(
        "adgroup_id", concat_ws("-", lit("new"), "adgroup_id")
    )
    forecasts = ForecastSides.of(rekeyed_df, inputs.incumbent())
    outcome = evaluation.compare_forecasts(forecasts, warehouse)
    assert_rows(outcome.reports["Keys used"], [(key,) for key in FALLBACK_KEYS])

    cleaned = forecasts.cleaned()
    pairs = cleaned.new.toPandas().merge(cleaned.prod.toPandas(), on=FALLBACK_KEYS)
    errors = [
        (pairs[f"forecast_{model}"] - pairs.actual_new).abs()
        for model in ("new", "prod")
    ]
    overall = outcome.result.where("scope = 'overall'").select(
        "n_rows", "mae_new", "mae_prod", "n_new_better"
    )
    assert_rows(
        overall,
        [
            (
                len(pairs),
                errors[0].mean(),
                errors[1].mean(),
                int((errors[0] < errors[1]).sum()),
            )
        ],
    )
    assert len(read_exported_rows(outcome.exports["model_comparison"])) == len(pairs)


def test_metrics_reconciliation_and_export_use_bucketed_joins_without_shuffle(
    spark, inputs, warehouse
):
    with recorded_plans(spark) as plans:
        evaluation.compare_forecasts(
            ForecastSides.of(inputs.challenger(), inputs.incumbent()), warehouse
        )
    join_subplans = [
        plan.partition("SortMergeJoin")[2] for plan in plans if "Join" in plan
    ]
    assert len(join_subplans) == 3
    assert all(
        plan.count("Bucketed: true") == 2 and "Exchange" not in plan
        for plan in join_subplans
    )
