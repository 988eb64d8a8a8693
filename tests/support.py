"""Helpers for building test DataFrames and comparing results."""

import contextlib
import io
import math
import tomllib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path
from unittest import mock

import duckdb
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from cohortvalue.functions.frames import create_literal_table
from cohortvalue.sources import schemas

DAY = date(2025, 1, 1)
TABLES = (
    "signups",
    "product_dim",
    "stored_predictions",
    "challenger_forecasts",
    "incumbent_forecasts",
)
RESULT_SHAPES = tomllib.loads(
    Path(__file__).with_name("result_shapes.toml").read_text()
)
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "percentile(",
    "collect_list",
)

# These queries use collect_list, but only to collect the k nearest neighbours of each point.
BOUNDED_COLLECT_QUERIES = (
    "minority_neighbours",
    "neighbour_search_recall",
    "trial_class_balancing",
    "model_family_screening",
    "model_family_halving",
)


def table(
    spark: SparkSession, schema: schemas.Schema, rows: Iterable[Mapping], **defaults
) -> DataFrame:
    """Build a DataFrame conforming to ``schema`` from dicts. Missing columns fall back to ``defaults``, then null."""
    records = [tuple({**defaults, **row}.get(name) for name in schema) for row in rows]
    return schemas.conform(
        create_literal_table(spark, records, schemas.ddl(schema)), schema
    )


def make_signups(spark: SparkSession, rows: Iterable[Mapping], **defaults) -> DataFrame:
    """Build a signups DataFrame, defaulting ``user_id`` to a placeholder and ``report_date`` to ``DAY``."""
    return table(
        spark, schemas.SIGNUPS, rows, **{"user_id": "u", "report_date": DAY, **defaults}
    )


def write_signups(spark: SparkSession, output_dir: Path) -> DataFrame:
    """Write and read back a Parquet table with four signups per segment on both ``DAY`` and 150 days earlier.

    Every signup has proceeds of 10 EUR at day 8 and 20 EUR at day 100.
    """
    rows = [
        {
            "report_date": day,
            "is_trial_subscription": is_trial,
            "eur_proceeds_d0": d0_proceeds,
        }
        for day in (DAY, days_ago(150))
        for is_trial, d0_proceeds in ((1, 0.0), (0, 5.0), (0, 0.0))
    ]
    defaults = {
        "signup_country": "DE",
        "product_name": "yearly",
        "eur_proceeds_d8": 10.0,
        "eur_proceeds_d100": 20.0,
    }
    make_signups(spark, rows * 4, **defaults).coalesce(1).write.parquet(
        f"{output_dir}/signups.parquet"
    )
    return spark.read.parquet(f"{output_dir}/signups.parquet")


def days_ago(days: int) -> date:
    """Return the date ``days`` days before ``DAY``."""
    return DAY - timedelta(days)


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            # Use a table instead of a view: Parquet statistics exclude NaN, and DuckDB would rely on them.
            conn.execute(
                f"CREATE TABLE {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = conn.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order, including duplicates, within a relative or absolute ``tolerance``."""
    actual_rows = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:10]}"
    for left, right in zip(actual_rows, expected_rows):
        assert all(
            _is_close(a, b, tolerance) for a, b in zip(left, right, strict=True)
        ), f"{left} != {right}"


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as the result of a DuckDB statement."""
    columns, rows = run_sql(statement, data_dir)
    assert df.columns == columns
    assert_rows(df, rows)


def run_and_validate_query(
    spark: SparkSession, query: Callable, data_dir: str, shapes: Mapping = RESULT_SHAPES
) -> list[Row]:
    """Run a query, validate its schema, key uniqueness and physical plans, and return its rows."""
    with recorded_plans(spark) as plans:
        result = query(spark, data_dir)
        rows = result.collect()
    unscalable_ops = [
        op for op in UNSCALABLE_OPERATORS if any(op in plan for plan in plans)
    ]
    assert unscalable_ops == (
        ["collect_list"] if query.__name__ in BOUNDED_COLLECT_QUERIES else []
    )
    shape = shapes[query.__name__]
    assert (
        result.schema.simpleString()
        == StructType.fromDDL(shape["columns"]).simpleString()
    )
    if key_columns := shape.get("key", "").replace(",", " ").split():
        assert len({tuple(row[name] for name in key_columns) for row in rows}) == len(
            rows
        )
    return rows


def _is_number(value: object) -> bool:
    return isinstance(value, (int, float))


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if _is_number(left) and _is_number(right):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def _sort_key(row: tuple) -> tuple:
    """Sort by non-numeric values, then rounded numbers, so floating-point noise does not reorder rows."""
    non_numeric = tuple("" if _is_number(value) else repr(value) for value in row)
    return non_numeric, tuple(
        float(f"{value + math.pi:.7g}") for value in row if _is_number(value)
    )


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle output and cached blocks to simulate losing every executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs().keySet()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def get_job_count(spark: SparkSession) -> int:
    """Return the number of Spark jobs the session has started."""
    return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextlib.contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame checkpointed, collected or written within the context.

    These intermediate plans do not appear in the plan of the final result.
    """
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(method):
        def wrapper(df, *args, **kwargs):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return method(df, *args, **kwargs)

        return wrapper

    patches = {
        name: with_plan_capture(getattr(df_class, name))
        for name in ("checkpoint", "collect")
    }
    with mock.patch.multiple(
        df_class, write=property(with_plan_capture(df_class.write.fget)), **patches
    ):
        yield plans
