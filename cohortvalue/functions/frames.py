"""Helpers for building and transforming DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array,
    bround,
    col,
    from_json,
    inline,
    lit,
    struct,
    unwrap_udt,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortvalue.errors import InputError


def alias_columns(columns: Mapping[str, Any]) -> list[Column]:
    """Convert ``{name: column or literal}`` to aliased columns for ``select`` or ``agg``."""
    return [lit(value).alias(name) for name, value in columns.items()]


def with_nominal_metadata(value: Column, name: str, n_values: int) -> Column:
    """Mark a column of category indices below ``n_values`` as nominal, which saves MLlib a pass over the data."""
    return value.cast("double").alias(
        name, metadata={"ml_attr": {"type": "nominal", "num_vals": n_values}}
    )


def vector_to_struct(df: DataFrame, name: str) -> Column:
    """Unwrap an MLlib vector column to its underlying struct. A struct column is returned unchanged."""
    return (
        col(name)
        if isinstance(df.schema[name].dataType, StructType)
        else unwrap_udt(name)
    )


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM as a single JSON string, regardless of length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def sql_text(value: str | None) -> str:
    """Escape and quote a string as a SQL literal, for statements that cannot be parameterized."""
    return (
        "NULL"
        if value is None
        else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def explode_variants(variants: Iterable[Mapping[str, Any]]) -> Column:
    """Explode each row into one row per variant, so that several breakdowns of a table share one scan."""
    return inline(array(*(struct(*alias_columns(variant)) for variant in variants)))


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a local relation of values such as run dates or grid points, so the optimizer knows its size."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type)


def empty_like(df: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the schema of ``df``, which may be a streaming DataFrame."""
    return create_literal_table(df.sparkSession, [], df.schema)


def select_existing_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the columns of ``df`` listed in ``names``, ignoring missing and duplicate names."""
    return df.select(*(name for name in df.columns if name in names))


def require_columns(df: DataFrame, names: Iterable[str], purpose: str) -> None:
    """Raise ``InputError`` if ``df`` is missing any of the named columns."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise InputError(
            f"Columns needed for {purpose} are missing: {', '.join(missing)}."
        )


def partitioned_writer(df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    """Return a writer partitioned by the given columns, if any.

    Rebalancing compacts a small partition into one file and splits a large one across tasks.
    """
    if not partition_by:
        return df.write
    return df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)


def round_double_columns(df: DataFrame, scale: int = 2) -> DataFrame:
    """Round every double column for display, using half-even rounding."""
    return df.withColumns(
        {name: bround(name, scale) for name, dtype in df.dtypes if dtype == "double"}
    )
