"""General-purpose data profiling: missing values, value counts and percentages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr

from cohortvalue.functions.frames import explode_variants
from cohortvalue.functions.numeric import percent, nan_to_null
from cohortvalue.functions.weights import UNWEIGHTED, Weights


def audit_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute the count and percentage of null or NaN values per column in one pass."""
    dtypes = dict(df.dtypes)
    columns = df.columns if columns is None else columns
    non_null_counts = [
        count(nan_to_null(name) if dtypes[name] in ("float", "double") else name)
        for name in columns
    ]
    counts = df.agg(
        count("*").alias("n_rows"), array(*non_null_counts).alias("present")
    )
    missing_counts = explode_variants(
        {"column_name": name, "n_missing": expr(f"n_rows - present[{index}]")}
        for index, name in enumerate(columns)
    )
    return counts.select("n_rows", missing_counts).select(
        "column_name",
        "n_rows",
        "n_missing",
        percent("n_missing", "n_rows").alias("missing_pct"),
    )


def percent_of_group(column: str, by: Sequence[str]) -> Column:
    """Return ``column`` as a percentage of its group total. Intended for small groups, such as per-segment totals."""
    return percent(column, F.sum(column).over(Window.partitionBy(*by)))


def percent_of_total(totals: DataFrame, column: str) -> Column:
    """Return ``column`` as a percentage of the grand total, using a scalar subquery to scale to large tables."""
    return percent(column, totals.select(F.sum(column)).scalar())


def compute_value_shares(
    df: DataFrame, column: str, by: Sequence[str] = (), weights: Weights = UNWEIGHTED
) -> DataFrame:
    """Compute ``n_rows`` and ``share_pct`` for each non-null value of a categorical column, overall or per group."""
    counts = (
        df.dropna(subset=[column])
        .groupBy(*by, column)
        .agg(weights.count().alias("n_rows"))
    )
    return counts.withColumn(
        "share_pct",
        percent_of_group("n_rows", by) if by else percent_of_total(counts, "n_rows"),
    )
