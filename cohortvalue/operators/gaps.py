"""Sum the absolute differences between two sides over all pairs that share a key, without materializing the pairs.

Each value is added once for every smaller value on the other side and subtracted once for every larger one; the
difference between those counts is its net rank (the ``*_lead`` columns). Each key is a single bucket unless it is
skewed, in which case it is split into buckets by value range. Buckets are sorted and aggregated independently, and
cross-bucket differences are derived from bucket totals, so no row-level join is needed.

Input rows must have a ``value`` that is neither null nor NaN, and a 1 in the column for their side, ``new`` or
``prod``. The other side's column is null.
"""

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    desc,
    expr,
    lit,
    signum,
    try_divide,
    when,
    xxhash64,
)

from cohortvalue.functions.frames import alias_columns, stack
from cohortvalue.functions.numeric import null_to_zero, total, weighted_sum_of_squares
from cohortvalue.operators.ordering import with_running_totals, value_bucket
from cohortvalue.runtime import checkpoint, get_partition_count

# A key with more values than this is treated as skewed: too large to sort in a single task.
CROWDED_VALUES = 50_000
MAX_SKEWED_KEYS = 10_000

_SIDES = ("new", "prod")
_KEY_TOTALS = (*_SIDES, "prod_mass")


def value_counts() -> dict[str, Column]:
    """Return aggregates for each side's zero count, and the count and approximate distinct count of nonzero values."""
    value = col("value")
    nonzero = when(value != 0, value)
    zero_counts = {
        f"{side}_zeros": total(when(value == 0, col(side))) for side in _SIDES
    }
    return zero_counts | {
        "n_values": count(nonzero),
        "n_distinct": approx_count_distinct(nonzero, 0.2),
    }


def sum_pairwise_differences(
    values: DataFrame, counts_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row of partial sums per bucket for each key present on both sides.

    Summing ``gaps`` and ``squares`` by key gives the total absolute and squared differences over all of its pairs.
    ``counts_df`` holds the ``value_counts`` per key and should be materialized, as it is read several times. Only the
    buckets of skewed keys are shuffled again to be combined; every other bucket already covers a whole key.
    """
    is_skewed = _is_skewed_key(counts_df, keys)
    buckets_df = checkpoint(
        _aggregate_buckets(_bucket_values(values, counts_df, keys, is_skewed), keys)
    )
    unskewed_df = buckets_df.filter(~is_skewed).withColumns(
        {f"{name}_total": col(name) for name in _KEY_TOTALS}
    )
    skewed_df = with_running_totals(
        buckets_df.filter(is_skewed),
        keys,
        expr("bucket div 256"),
        ["bucket"],
        _KEY_TOTALS,
    )
    # Replace a net rank of 0 with null, since an infinite value times 0 would be NaN.
    net_ranks = {
        f"{side}_lead": expr(f"nullif(2 * {side}_before + {side} - {side}_total, 0)")
        for side in _SIDES
    }
    matched_df = stack([unskewed_df, skewed_df.withColumns(net_ranks)]).filter(
        "new_total > 0 AND prod_total > 0"
    )
    return matched_df.select(
        *keys,
        *alias_columns(
            {
                "gaps": null_to_zero("gaps_within")
                + _absolute_difference_contribution(),
                "squares": _squared_difference_contribution(),
            }
        ),
    )


def _is_skewed_key(counts_df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate that matches rows with a skewed key.

    Only the ``MAX_SKEWED_KEYS`` largest keys can qualify, which bounds the list collected to the driver; any other key
    has a negligible share of the rows.
    """
    key_hash = xxhash64(*keys)
    skewed_keys_df = (
        counts_df.filter(col("n_values") > CROWDED_VALUES)
        .orderBy(desc("n_values"))
        .select(key_hash)
    )
    return key_hash.isin([row[0] for row in skewed_keys_df.take(MAX_SKEWED_KEYS)])


def _bucket_values(
    values: DataFrame, counts_df: DataFrame, keys: Sequence[str], is_skewed: Column
) -> DataFrame:
    """Assign each value a ``bucket``: its ``value_bucket`` if the key is skewed, otherwise 0.

    A key's zeros become one row, taken from ``counts_df``. Pre-aggregating other duplicate values costs an extra
    shuffle, so it is done for skewed keys, where a frequent value would produce an oversized bucket, and for all keys
    only if it would at least halve the row count.
    """
    n_values, n_distinct = counts_df.agg(total("n_values"), total("n_distinct")).first()
    should_aggregate = is_skewed | lit(n_values >= 2 * n_distinct)

    zero_exprs = {"value": 0.0} | {side: col(f"{side}_zeros") for side in _SIDES}
    zeros_df = counts_df.filter("new_zeros + prod_zeros > 0").select(
        *keys, *alias_columns(zero_exprs)
    )
    nonzero_df = values.filter("value != 0")
    # Spark stores strings at the end of a row. With the value first, the key bytes are contiguous and compress better.
    aggregated_df = (
        nonzero_df.filter(should_aggregate)
        .groupBy("value", *keys)
        .agg(*alias_columns({side: F.sum(side) for side in _SIDES}))
    )
    bucket = when(is_skewed, value_bucket("value")).otherwise(0)
    return stack(
        [nonzero_df.filter(~should_aggregate), aggregated_df, zeros_df]
    ).select("value", *keys, *_SIDES, bucket.alias("bucket"))


def _aggregate_buckets(bucketed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each side's count, sum and sum of squared deviations per bucket, plus the within-bucket differences."""
    window = Window.partitionBy(*keys, "bucket", "sign").orderBy("value")

    def compute_net_rank(side: str) -> Column:
        n_at_or_below = null_to_zero(
            F.sum(side).over(
                window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
            )
        )
        n_tied = null_to_zero(
            F.sum(side).over(window.rangeBetween(Window.currentRow, Window.currentRow))
        )
        n_total = F.sum(side).over(
            window.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        return (n_at_or_below - n_tied) - (n_total - n_at_or_below)

    weighted_values = {f"{side}_mass": col(side) * col("value") for side in _SIDES}
    net_ranks = {f"{side}_lead": compute_net_rank(side) for side in _SIDES}
    agg_exprs = {name: total(name) for name in (*_SIDES, *weighted_values)} | {
        "gaps_within": F.sum(_absolute_difference_contribution())
        + _cross_sign_differences()
    }
    agg_exprs |= {
        f"{side}_spread": weighted_sum_of_squares(col("value"), col(side))
        for side in _SIDES
    }
    # AQE sizes partitions by shuffle bytes, and these rows compress so well that it would assign too many per task.
    partitioned_df = bucketed_df.repartition(
        get_partition_count(bucketed_df.sparkSession), *keys, "bucket"
    )
    ranked_df = partitioned_df.withColumn("sign", signum("value")).withColumns(
        net_ranks
    )
    return (
        ranked_df.withColumns(weighted_values)
        .groupBy(*keys, "bucket")
        .agg(*alias_columns(agg_exprs))
    )


def _cross_sign_differences() -> Column:
    """Sum the absolute differences of pairs that differ in sign. Each equals ``|a| + |b|``, so no sort is needed."""

    def sum_magnitudes(side: str, other_side: str, has_sign: Column) -> Column:
        n_others = F.sum(when(~has_sign & (col(other_side) > 0), col(other_side)))
        return null_to_zero(F.sum(when(has_sign, F.abs(f"{side}_mass"))) * n_others)

    sign_conditions = (col("value") < 0, col("value") > 0)
    return sum(
        sum_magnitudes(side, other_side, has_sign)
        for side, other_side in permutations(_SIDES)
        for has_sign in sign_conditions
    )


def _absolute_difference_contribution() -> Column:
    """Return a value's or bucket's absolute-difference term: each side's sum times its net rank in the other side."""
    return null_to_zero(col("new_mass") * col("prod_lead")) + null_to_zero(
        col("prod_mass") * col("new_lead")
    )


def _squared_difference_contribution() -> Column:
    """Return a bucket's squared-difference term: squared deviations from the key's ``prod`` mean, counted per pair."""
    prod_mean = col("prod_mass_total") / col("prod_total")

    def sum_squared_deviations(side: str) -> Column:
        return col(f"{side}_spread") + null_to_zero(
            col(side) * (try_divide(f"{side}_mass", side) - prod_mean) ** 2
        )

    return sum_squared_deviations("new") * col("prod_total") + sum_squared_deviations(
        "prod"
    ) * col("new_total")
