"""Tests that queries with reference SQL match DuckDB's results and use only scalable physical operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cohortvalue.operators.pairing import ForecastSides
from cohortvalue.plans.benchmarks import WalkForward
from cohortvalue.queries import (
    SQL_FOLDER,
    comparison,
    features,
    predictions,
    revenue,
    signups,
    load_sql,
    valuation,
)
from cohortvalue.runtime import checkpoint
from cohortvalue.sources.readers import Inputs
from tests.support import (
    RESULT_SHAPES,
    TABLES,
    run_and_validate_query,
    get_physical_plan,
    recorded_plans,
)

MODULES = (comparison, features, predictions, revenue, signups, valuation)
QUERIES = {
    path.stem: next(
        getattr(module, path.stem) for module in MODULES if hasattr(module, path.stem)
    )
    for path in sorted(SQL_FOLDER.glob("*.sql"))
}
FAIL_ON_EMPTY_QUERIES = {"forecast_comparison", "strict_key_comparison"}
NON_NULLABLE_COLUMNS = {
    "report_date",
    "inference_date",
    "predicted_at",
    "user_type",
    "total_spend",
    "total_users",
}
QUERIES_WITHOUT_SQL = [
    getattr(module, name)
    for module in MODULES
    for name in sorted(RESULT_SHAPES.keys() - QUERIES)
    if hasattr(module, name)
]


def inject_nulls_and_skew(
    table: pa.Table, rng: np.random.Generator, add_duplicates: bool
) -> pa.Table:
    """Inject random nulls and NaNs, and optionally duplicate rows so that one row makes up a third of the table."""
    for index, field in enumerate(table.schema):
        if field.name not in NON_NULLABLE_COLUMNS:
            values = pc.if_else(
                rng.random(len(table)) < 0.04, pa.scalar(None, field.type), table[index]
            )
            if pa.types.is_floating(field.type):
                values = pc.if_else(rng.random(len(table)) < 0.02, np.nan, values)
            table = table.set_column(index, field, values)
    if not add_duplicates:
        return table
    non_null_rows = table.drop_null()
    hot_key_rows = non_null_rows.take([2 * len(non_null_rows) // 3] * (len(table) // 2))
    return pa.concat_tables(
        [
            table,
            table.take(rng.integers(len(table), size=len(table) // 20)),
            hot_key_rows,
        ]
    )


@pytest.fixture(scope="module")
def rough_dir(data_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(7)
    for name in TABLES:
        table = inject_nulls_and_skew(
            pq.read_table(f"{data_dir}/{name}.parquet"),
            rng,
            name != "challenger_forecasts",
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def crowded_dir(data_dir, tmp_path_factory):
    """Write skewed inputs: a third of forecast rows share one date and a null ad group, many with duplicate values."""
    folder = tmp_path_factory.mktemp("crowded")
    for name in TABLES:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        if name.endswith("_forecasts"):
            table = table.filter(
                pc.greater_equal(pc.year(table["report_date"]), 2024)
            ).sort_by("report_date")[:400]
            hot_key_data = table.take(np.arange(200) % 130).to_pydict()
            hot_key_data |= {
                "adgroup_id": [None] * 200,
                "report_date": hot_key_data["report_date"][:1] * 200,
            }
            table = pa.concat_tables([table, pa.table(hot_key_data, table.schema)])
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def empty_dir(data_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        pq.write_table(
            pq.read_table(f"{data_dir}/{name}.parquet")[:0], folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_query_without_reference_sql_returns_expected_shape(spark, data_root, query):
    assert run_and_validate_query(spark, query, f"{data_root}/sf0.001")


def test_recorded_plans_include_checkpointed_queries(spark):
    with recorded_plans(spark) as plans:
        checkpoint(
            spark.range(2).selectExpr("id AS other").crossJoin(spark.range(2))
        ).collect()
    assert ["NestedLoop" in plan for plan in plans] == [True, False]


def test_hot_key_matches_are_aggregated_into_weighted_pairs(spark, crowded_dir):
    inputs = Inputs(spark, crowded_dir)
    pairs_df = ForecastSides.of(inputs.challenger(), inputs.incumbent()).weighted_pairs(
        ["actual_new", "actual_prod"]
    )
    n_rows, n_matches = pairs_df.selectExpr("count(*)", "sum(weight)").first()
    assert n_matches > 200 * 200 > 4 * n_rows


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("day0_multipliers", "GreaterThan(eur_proceeds_d0,0.0)"),
        ("lag_class_values", "EqualTo(eur_proceeds_d0,0.0)"),
    ],
)
def test_segment_proceeds_filter_is_pushed_down(spark, data_dir, name, pushed):
    assert pushed in get_physical_plan(QUERIES[name](spark, data_dir))


def test_walk_forward_scans_input_once(spark, inputs):
    with recorded_plans(spark) as plans:
        walk_forward = WalkForward.over(inputs.signups(), ["2024-12-01", "2025-01-01"])
        walk_forward.trials()
        walk_forward.day0_payers()
        walk_forward.late_payers(None)
    assert sum(plan.count("FileScan") for plan in plans) == 1
