"""Exact quantiles, box plot statistics, histograms and density curves for groups of any size.

Spark's exact ``percentile`` holds all values of a group in one task's memory. This module uses a frequency table
instead, which aggregates duplicate values before the first shuffle. Quantiles are computed by counting that table in
range buckets (the ``cell`` column) and sorting only the few small buckets that contain a target rank.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
    width_bucket,
)

from cohortvalue.functions.frames import alias_columns, explode_variants, stack
from cohortvalue.functions.numeric import (
    null_to_zero,
    weighted_sum_of_squares,
    nan_to_null,
)
from cohortvalue.functions.weights import UNWEIGHTED, Weights
from cohortvalue.operators.joins import Lookup
from cohortvalue.operators.ordering import value_bucket
from cohortvalue.runtime import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Prevents floating-point error from assigning a value on a bin edge to the lower bin.
_EDGE_TOLERANCE = 1e-9

# Merging values within 1/64 of a bandwidth changes a density curve by well under one percent of its peak.
_CELLS_PER_BANDWIDTH = 64

_RANGES_PER_PASS = 20_000
MAX_SORTED_VALUES = 1_000_000


@dataclass(frozen=True)
class Distribution:
    """A frequency table: ``table`` has the ``by`` columns, ``measure``, ``value`` and its count ``n``.

    Nulls get a separate row, counted in ``n_missing`` instead, so that all-null groups still appear in summaries.
    """

    table: DataFrame
    by: tuple[str, ...] = ()
    is_checkpointed: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        measures: Sequence[str] | Mapping[str, Column],
        by: Sequence[str] = (),
        weights: Weights = UNWEIGHTED,
    ) -> "Distribution":
        """Build the frequency table for several columns or named expressions in one pass."""
        if not isinstance(measures, Mapping):
            measures = {name: col(name) for name in measures}
        variants = explode_variants(
            {"measure": name, "value": nan_to_null(value.cast("double"))}
            for name, value in measures.items()
        )
        values_df = df.select(*by, weights.column.cast("long").alias("n"), variants)
        if not by:
            placeholders = explode_variants(
                {"n": 0, "measure": name, "value": None} for name in measures
            )
            values_df = values_df.union(
                df.sparkSession.range(1, numPartitions=1).select(placeholders)
            )
        count_exprs = (
            expr("if(value IS NULL, 0, sum(n)) AS n"),
            expr("if(value IS NULL, sum(n), 0) AS n_missing"),
        )
        return cls(
            values_df.groupBy(*by, "measure", "value").agg(*count_exprs), tuple(by)
        )

    @property
    def keys(self) -> list[str]:
        """The grouping columns that identify one series of values."""
        return [*self.by, "measure"]

    def checkpointed(self) -> "Distribution":
        """Checkpoint the frequency table so that multi-pass statistics do not recompute it."""
        return (
            self
            if self.is_checkpointed
            else Distribution(checkpoint(self.table), self.by, is_checkpointed=True)
        )

    def quantiles(self, levels: Mapping[str, float]) -> DataFrame:
        """Compute exact quantiles per series, interpolating level ``p`` linearly at rank ``p * (n - 1)``."""
        ranked_df = self.checkpointed().ranked_near(levels.values())
        return ranked_df.groupBy(*self.keys).agg(
            *alias_columns(
                {name: _quantile_expr(level) for name, level in levels.items()}
            )
        )

    def describe(self) -> DataFrame:
        """Return per-series ``n_values``, ``n_missing``, ``mean``, sample ``std``, ``min``, exact quartiles and ``max``."""
        distribution = self.checkpointed()
        value, n = col("value"), col("n")
        mean = try_divide(F.sum(n * value), F.sum(n))
        is_constant = F.min(value) == F.max(value)
        variance = when(is_constant, 0.0).otherwise(
            weighted_sum_of_squares(value, n) / (F.sum(n) - 1)
        )
        agg_exprs = {
            "n_values": F.sum(n),
            "n_missing": F.sum("n_missing"),
            "mean": when(is_constant, F.min(value)).otherwise(mean),
            "std": when(F.sum(n) > 1, sqrt(variance)),
            "min": F.min(value),
            **{name: _quantile_expr(level) for name, level in QUARTILES.items()},
            "max": F.max(value),
        }
        ranked_df = distribution.ranked_near(QUARTILES.values())
        return (
            stack([distribution.table, ranked_df])
            .groupBy(*self.keys)
            .agg(*alias_columns(agg_exprs))
        )

    def ranked_near(self, levels: Iterable[float]) -> DataFrame:
        """Return the values near the given quantiles, with their ``cell`` and per-series ``n_before`` and ``n_total``.

        Buckets are split repeatedly until none has more than ``MAX_SORTED_VALUES`` distinct values.
        """
        rank_filter = " OR ".join(
            f"{level!r}D * (n_total - 1) BETWEEN n_before - 1 AND n_before + n"
            for level in levels
        )
        bucket_keys = [*self.keys, "offset", "cell"]
        values_df = self.table.withColumns(
            {
                "offset": lit(0),
                "cell": value_bucket("value"),
                "n_total": lit(None).cast("long"),
            }
        )
        while True:
            bucket_lookup = Lookup.of(
                self._cells(values_df).filter(rank_filter).drop("n")
            )
            values_df = bucket_lookup.attach(
                values_df, bucket_keys, "inner", match_nulls=True
            )
            if bucket_lookup.table.filter(
                col("n_distinct") > MAX_SORTED_VALUES
            ).isEmpty():
                break
            sub_bucket = null_to_zero(
                width_bucket("value", "low", "high", _RANGES_PER_PASS)
            )
            values_df = checkpoint(
                values_df.withColumns({"offset": col("n_before"), "cell": sub_bucket})
            )
        preceding_window = (
            Window.partitionBy(*bucket_keys)
            .orderBy("value")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        n_before = col("n_before") + null_to_zero(F.sum("n").over(preceding_window))
        return values_df.select(
            *bucket_keys, "value", n_before.alias("n_before"), "n_total"
        )

    def box_stats(self) -> DataFrame:
        """Extend ``describe`` with whiskers (the furthest values within 1.5 IQR of the box) and an outlier count."""
        distribution = self.checkpointed()
        summary_df = distribution.describe()
        value = col("value")
        fence_distance = 1.5 * (col("q3") - col("q1"))
        is_inlier = value.between(
            col("q1") - fence_distance, col("q3") + fence_distance
        )
        return (
            self._beside(distribution.table, summary_df)
            .groupBy(*summary_df.columns)
            .agg(
                F.min(when(is_inlier, value)).alias("whisker_low"),
                F.max(when(is_inlier, value)).alias("whisker_high"),
                F.sum(when(is_inlier, 0).otherwise(col("n"))).alias("n_outliers"),
            )
        )

    def capped_at_quantile(
        self, level: float, measures: Sequence[str]
    ) -> "Distribution":
        """Cap the values of ``measures`` at the given quantile of their series."""
        distribution = self.checkpointed()
        caps_df = replace(
            distribution,
            table=distribution.table.filter(col("measure").isin(*measures)),
        ).quantiles({"cap": level})
        value = when(col("value") > col("cap"), col("cap")).otherwise(col("value"))
        grouped = self._beside(distribution.table, caps_df, "left").groupBy(
            *self.keys, value.alias("value")
        )
        return Distribution(
            grouped.agg(F.sum("n").alias("n"), F.sum("n_missing").alias("n_missing")),
            self.by,
        )

    def histogram(self, bins: int = 50, keep_empty_bins: bool = True) -> DataFrame:
        """Count values in equal-width bins between each series' min and max. A constant series falls in bin 0."""
        counts_df = self.checkpointed().table.filter("n > 0")
        bounds_df = counts_df.groupBy(*self.keys).agg(
            F.min("value").alias("low"), F.max("value").alias("high")
        )
        low = col("low")
        span = col("high") - col("low")
        bin_index = floor(
            null_to_zero(try_divide(bins * (col("value") - low), span))
            + _EDGE_TOLERANCE
        )
        binned_df = (
            self._beside(counts_df, bounds_df)
            .groupBy(
                *bounds_df.columns,
                least(bin_index, lit(bins - 1)).cast("int").alias("bin"),
            )
            .agg(F.sum("n").alias("n_rows"))
        )
        if keep_empty_bins:
            empty_bins_df = bounds_df.select(
                "*", explode(sequence(lit(0), lit(bins - 1))), lit(0)
            )
            binned_df = (
                binned_df.union(empty_bins_df)
                .groupBy(*bounds_df.columns, "bin")
                .agg(F.sum("n_rows").alias("n_rows"))
            )
        edges = {
            "bin_low": low + col("bin") * span / bins,
            "bin_high": low + (col("bin") + 1) * span / bins,
        }
        return binned_df.select(*self.keys, "bin", *alias_columns(edges), "n_rows")

    def density(self, n_points: int = 200, exact: bool = True) -> DataFrame:
        """Evaluate a Gaussian kernel density (Scott's bandwidth) at evenly spaced points across each series' range.

        Series with fewer than two distinct values are omitted. With ``exact=False``, nearby values are binned first,
        so that the number of kernels to evaluate barely grows with the data.
        """
        counts_df = self.checkpointed().table.filter("n > 0")
        value = col("value")
        n = col("n")
        bandwidth = col("bandwidth")
        stats_df = counts_df.groupBy(*self.keys).agg(
            F.sum(n).alias("n_rows"),
            (F.sum(n * value) / F.sum(n)).alias("mean"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
        std = sqrt(F.sum(n * (value - col("mean")) ** 2) / (col("n_rows") - 1))
        bandwidths_df = (
            self._beside(counts_df, stats_df.filter("low < high"))
            .groupBy(*self.keys, "n_rows", "low", "high")
            .agg((std * col("n_rows") ** -0.2).alias("bandwidth"))
        )
        kernels_df = self._beside(counts_df, bandwidths_df)
        if not exact:
            bucket = floor((value - col("low")) / bandwidth * _CELLS_PER_BANDWIDTH)
            kernels_df = kernels_df.groupBy(
                *bandwidths_df.columns, bucket.alias("cell")
            ).agg((F.sum(n * value) / F.sum(n)).alias("value"), F.sum(n).alias("n"))
        grid_value = col("low") + (col("high") - col("low")) * col("point") / (
            n_points - 1
        )
        scaled_distance = (grid_value - value) / bandwidth
        normalizer = col("n_rows") * bandwidth * math.sqrt(2 * math.pi)
        return (
            kernels_df.withColumn("point", explode(sequence(lit(0), lit(n_points - 1))))
            .groupBy(*bandwidths_df.columns, "point")
            .agg(
                (
                    F.sum(n * exp(-scaled_distance * scaled_distance / 2)) / normalizer
                ).alias("density")
            )
            .select(
                *self.keys,
                "point",
                "n_rows",
                "bandwidth",
                grid_value.alias("value"),
                "density",
            )
        )

    def _beside(
        self, counts_df: DataFrame, stats_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join per-series statistics to each value without shuffling by series, which may be heavily skewed."""
        return Lookup.of(stats_df).attach(counts_df, self.keys, how, match_nulls=True)

    def _cells(self, values: DataFrame) -> DataFrame:
        """Compute each bucket's size, bounds and rank. ``offset`` is the starting rank of its parent bucket."""
        agg_exprs = {
            "n": F.sum("n"),
            "n_distinct": count("value"),
            "low": F.min("value"),
            "high": F.max("value"),
        }
        buckets_df = values.groupBy(*self.keys, "offset", "cell", "n_total").agg(
            *alias_columns(agg_exprs)
        )
        parent_window = Window.partitionBy(*self.keys, "offset").orderBy("cell")
        preceding_count, total_count = (
            F.sum("n").over(parent_window.rowsBetween(Window.unboundedPreceding, end))
            for end in (-1, Window.unboundedFollowing)
        )
        return buckets_df.withColumns(
            {
                "n_before": col("offset") + null_to_zero(preceding_count),
                "n_total": coalesce("n_total", total_count),
            }
        )


def exact_quantile(df: DataFrame, column: str, level: float) -> float | None:
    """Return an exact quantile of a column as a float, or None if the column has no values.

    Intended for repeated calls on a cached DataFrame. Each pass counts the values in a bounded number of buckets and
    filters to the bucket containing the target rank. Two passes usually suffice, and only the counts are shuffled.
    """
    df, bucket_expr, rank = (
        df.withColumn(column, nan_to_null(column)),
        value_bucket(column),
        None,
    )
    while True:
        counts_df = df.groupBy(bucket_expr).agg(
            *alias_columns(
                {"low": F.min(column), "high": F.max(column), "n": count(column)}
            )
        )
        buckets = sorted(
            (bucket for bucket in counts_df.collect() if bucket.n),
            key=lambda bucket: bucket.low,
        )
        if not buckets:
            return None
        cumulative_counts = list(accumulate(bucket.n for bucket in buckets))
        rank = level * (cumulative_counts[-1] - 1) if rank is None else rank
        lower_idx, upper_idx = (
            bisect_right(cumulative_counts, round_fn(rank))
            for round_fn in (math.floor, math.ceil)
        )
        lower_bucket = buckets[lower_idx]
        upper_bucket = buckets[upper_idx]
        if lower_idx != upper_idx or lower_bucket.low == lower_bucket.high:
            return lower_bucket.high + (upper_bucket.low - lower_bucket.high) * (
                rank % 1
            )
        rank -= cumulative_counts[lower_idx] - lower_bucket.n
        df = df.filter(col(column).between(lower_bucket.low, lower_bucket.high))
        bucket_expr = width_bucket(
            column, lit(lower_bucket.low), lit(lower_bucket.high), _RANGES_PER_PASS
        )


def _quantile_expr(level: float) -> Column:
    """Build an interpolated quantile aggregate. The value at rank ``k`` is the largest with ``n_before <= k``."""
    rank = f"{level!r}D * (n_total - 1)"
    lower, upper = (
        f"max(if(n_before <= {round_fn}({rank}), value, null))"
        for round_fn in ("floor", "ceil")
    )
    return expr(f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))")
