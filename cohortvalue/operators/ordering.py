"""Top-k selection, running totals and row numbering that avoid shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    least,
    lit,
    row_number,
    sequence,
    struct,
)

from cohortvalue.functions.numeric import hash_bucket, null_to_zero

NUMBERING_BUCKETS = 2**14
REPEATS_PER_CHUNK = 100_000


def asc_nulls_last(*names: str) -> list[Column]:
    """Return ascending sort keys with nulls last, the project's standard tie-breaking order."""
    return [F.asc_nulls_last(name) for name in names]


def get_top_rows(
    df: DataFrame, order_by: Sequence[Column], count: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``count`` rows sorted by ``order_by``, overall or per group, with a 1-based ``position``.

    In both cases each task applies the limit locally before the shuffle.
    """
    candidates = df if by else df.orderBy(*order_by).limit(count)
    position = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    other_cols = [name for name in df.columns if name not in by]
    return candidates.select(*by, position.alias("position"), *other_cols).filter(
        col("position") <= count
    )


def value_bucket(column: str) -> Column:
    """Map any double to an order-preserving log-scale bucket: 256 per power of two, about a million in total."""
    magnitude = f"rint((least(log2(abs(`{column}`)), 1024) + 1075) * 256)"
    return expr(f"coalesce(int(signum(`{column}`) * {magnitude}), 0)")


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    bucket: Column,
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``<name>_before`` (sum of the group's preceding rows) and ``<name>_total`` (group sum) per value column.

    Rows are sorted by ``bucket``, then by ``order_by``. Each bucket is summed independently and offset by the totals
    of the preceding buckets, so a group of any size can be distributed across as many tasks as it has buckets.
    """
    df = df.withColumn("_slice", struct(*by, bucket.alias("_bucket")))
    bucket_window = Window.partitionBy(*(f"_slice.{key}" for key in by)).orderBy(
        "_slice._bucket"
    )
    preceding_buckets = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    all_buckets = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        df.groupBy("_slice")
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            "*",
            *(
                null_to_zero(F.sum(name).over(preceding_buckets)).alias(
                    f"{name}_before"
                )
                for name in value_cols
            ),
            *(
                F.sum(name).over(all_buckets).alias(f"{name}_total")
                for name in value_cols
            ),
        )
        .drop(*value_cols)
    )
    preceding_rows = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = {
        f"{name}_before": col(f"{name}_before")
        + null_to_zero(F.sum(name).over(preceding_rows))
        for name in value_cols
    }
    return df.join(offsets, "_slice").withColumns(running_totals).drop("_slice")


def repeat_rows(df: DataFrame, count_col: str, index: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, numbering the copies from 0 in ``index``.

    Copies are generated in chunks that are repartitioned first, so a very large count does not overload a single task.
    """
    last_index = col(count_col) - 1
    chunks = df.filter(last_index >= 0).withColumn(
        "_first",
        explode(sequence(lit(0).cast("long"), last_index, lit(REPEATS_PER_CHUNK))),
    )
    chunks = chunks.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *chunks.columns
    )
    indices = sequence(
        "_first", least(col("_first") + (REPEATS_PER_CHUNK - 1), last_index)
    )
    return chunks.withColumn(index, explode(indices)).drop("_first")


def number_rows(
    df: DataFrame, by: Sequence[str], name: str, seed: int = 0
) -> DataFrame:
    """Number each group's rows consecutively from 0, in a pseudorandom order based only on row values and ``seed``.

    Exact duplicates get consecutive numbers. The result is deterministic across task retries and file layouts.
    """
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    bucket = hash_bucket(NUMBERING_BUCKETS, lit(seed), *df.columns)
    numbered = repeat_rows(
        with_running_totals(row_counts, by, bucket, df.columns, ["_copies"]),
        "_copies",
        "_copy",
    )
    return numbered.select(
        *df.columns, (col("_copies_before") + col("_copy")).alias(name)
    )
