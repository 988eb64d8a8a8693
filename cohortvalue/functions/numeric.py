"""Arithmetic on monetary columns, with consistent handling of nulls and division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    nanvl,
    pmod,
    try_divide,
    when,
    xxhash64,
)

DECIMAL_PATTERN = r"\A *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``. A ``Column`` is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, so it would pass filters such as ``> 0``."""
    return nanvl(value, lit(None))


def to_number(text: Column | str) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces; return null if invalid."""
    text = as_column(text)
    number = text.try_cast("double")
    return when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with a zero of the same type."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return null_to_zero(F.sum(value))


def weighted_sum_of_squares(value: Column, weight: Column) -> Column:
    """Compute the sum of ``weight * (value - mean) ** 2``, using covariances for numerical stability."""
    mean = try_divide(F.sum(weight * value), F.sum(weight))
    return greatest(
        count(weight * value)
        * (covar_pop(weight * value, value) - mean * covar_pop(weight, value)),
        lit(0.0),
    )


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if either is null or the denominator is 0."""
    return null_to_zero(try_divide(numerator, denominator))


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return ``part`` as a percentage of ``whole``, or null if ``whole`` is 0."""
    return try_divide(as_column(part) * 100.0, whole)


def gap_percent(diff: Column, baseline: Column) -> Column:
    """Return ``diff`` as a percentage of ``baseline``. A zero baseline gives 0 if ``diff`` is 0 and 100 if nonzero."""
    return (
        when(baseline != 0, diff / baseline * 100)
        .when(diff == 0, 0.0)
        .when(diff != 0, 100.0)
    )


def clip_lower(value: Column | str, lower_bound: Column | float) -> Column:
    """Clip values to a lower bound. Unlike ``greatest``, this preserves nulls."""
    value = as_column(value)
    return when(value < lower_bound, lower_bound).otherwise(value)


def clip(value: Column | str, low: float, high: float) -> Column:
    """Clip values to ``[low, high]``, preserving nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def hash_bucket(n_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash ``keys`` uniformly into ``0 .. n_buckets - 1``. The result is deterministic across task retries."""
    return pmod(xxhash64(*keys), lit(n_buckets))


def hash_fraction(*keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic, uniformly distributed value in ``[0, 1)``."""
    return hash_bucket(2**53, *keys) / float(2**53)
