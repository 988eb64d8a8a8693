"""Join utilities that handle data skew."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sha2,
    spark_partition_id,
    struct,
    substring,
    to_json,
    unhex,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from cohortvalue.functions.frames import create_literal_table
from cohortvalue.functions.numeric import hash_bucket
from cohortvalue.functions.weights import WEIGHT
from cohortvalue.runtime import (
    checkpoint,
    map_concurrently,
    new_shared_path,
    checkpoint_with_metrics,
    get_partition_count,
)

MAX_BROADCAST_BYTES = 64 * 2**20
PAIRS_PER_TILE = 10_000
MAX_PARTS_PER_SIDE = 4096
MAX_TILED_KEYS = 10_000


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table whose estimated size determines the join strategy.

    Small tables are broadcast; larger ones are shuffled with ``skew_join``.
    """

    table: DataFrame
    is_small: bool

    @classmethod
    def of(
        cls, table: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> "Lookup":
        """Checkpoint ``table`` and estimate its size by summing ``estimate_row_bytes`` during the write."""
        table, metrics = checkpoint_with_metrics(
            table, {"size": F.sum(estimate_row_bytes(table))}
        )
        return cls(table, (metrics["size"] or 0) <= max_broadcast_bytes)

    def narrowed(self, table: DataFrame) -> "Lookup":
        """Wrap a filter, projection or aggregate of this table, re-estimating size only if the original is large."""
        return Lookup(table, is_small=True) if self.is_small else Lookup.of(table)

    def attach(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        match_nulls: bool = False,
    ) -> DataFrame:
        """Join the lookup's non-key columns onto ``df``. Null keys match only if ``match_nulls`` is set.

        If ``keys`` is empty, the lookup must have at most one row, and its values are added to every row.
        """
        value_cols = [name for name in self.table.columns if name not in keys]
        if not keys:
            return df.withColumns(
                {name: self.table.select(name).scalar() for name in value_cols}
            )
        df = df.drop(*value_cols)
        if not self.is_small:
            return skew_join(
                df,
                self.table if match_nulls else self.table.dropna(subset=list(keys)),
                keys,
                how,
            )
        if match_nulls:
            return null_safe_join(df, broadcast(self.table), keys, how)
        return df.join(broadcast(self.table), list(keys), how).select(
            *df.columns, *value_cols
        )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate in-memory row size: 16 bytes per value, including nested values, plus string and binary lengths."""

    def build_size_expr(expr: str, data_type: DataType) -> str:
        if isinstance(data_type, StructType):
            return " + ".join(
                [
                    "16L",
                    *(
                        build_size_expr(f"{expr}.`{field.name}`", field.dataType)
                        for field in data_type
                    ),
                ]
            )
        if isinstance(data_type, ArrayType):
            return f"coalesce(aggregate({expr}, 16L, (sum, item) -> sum + {build_size_expr('item', data_type.elementType)}), 16L)"
        return (
            f"16L + coalesce(octet_length({expr}), 0)"
            if isinstance(data_type, StringType | BinaryType)
            else "16L"
        )

    return F.expr(
        " + ".join(
            build_size_expr(f"`{field.name}`", field.dataType) for field in df.schema
        )
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join. The join keys appear once in the result."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def count_rows_per_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count rows per key on each side as ``n_left`` and ``n_right``, giving the join cardinality without joining."""
    combined = left.select(*keys, lit(True).alias("_is_left")).union(
        right.select(*keys, lit(False))
    )
    is_left = col("_is_left")
    return combined.groupBy(*keys).agg(
        count_if(is_left).alias("n_left"), count_if(~is_left).alias("n_right")
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    pairs_per_tile: int = PAIRS_PER_TILE,
) -> DataFrame:
    """Perform a ``null_safe_join``, salting skewed keys to distribute their output across tasks.

    Adaptive query execution splits partitions by input size, so it misses keys where a few thousand rows per side
    produce millions of output rows. These keys are detected by counting rows per key, and each side is split into salt
    buckets. Each combination of left and right salt forms one tile, so every matching pair is produced exactly once.

    Only the ``MAX_TILED_KEYS`` most skewed keys are salted, which bounds the size of the broadcast key list. Any other
    key has a negligible share of the output and is joined without salting.
    """
    skewed_keys = _find_skewed_keys(
        left, right, keys, pairs_per_tile, split_right=how == "inner"
    )
    if not skewed_keys:
        return null_safe_join(left, right, keys, how)
    num_partitions = get_partition_count(left.sparkSession)
    salted_left, salted_right = (
        side.repartition(num_partitions, "_tile")
        for side in _salt_both_sides(left, right, keys, skewed_keys)
    )
    return salted_left.join(salted_right.drop(*keys), "_tile", how).drop("_tile")


def bucketed_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    database: str | None = None,
    num_buckets: int | None = None,
) -> DataFrame:
    """Perform the equivalent of an inner ``skew_join`` on bucketed tables, so consumers can reuse it without a shuffle.

    Both sides are written once to the shared directory with the same bucketing and sort order. The sort-merge join's
    output, which can be far larger than its inputs, is never stored. The bucket column is a hash of the keys, because
    a null-safe join would not use the bucketing. The hash includes the salts, so a skewed key spans many buckets. Spark
    keeps bucketing metadata only in its catalog, so each side is temporarily registered in ``database``.
    """
    spark = left.sparkSession
    if skewed_keys := _find_skewed_keys(
        left, right, keys, PAIRS_PER_TILE, split_right=True
    ):
        left, right = _salt_both_sides(left, right, keys, skewed_keys)
    else:
        left, right = (
            side.withColumn("_tile", struct(*keys)) for side in (left, right)
        )
    digest, num_buckets = substring(
        unhex(sha2(to_json("_tile"), 256)), 1, 16
    ), num_buckets or get_partition_count(spark)

    def write_bucketed_table(side: DataFrame) -> DataFrame:
        table_name = ".".join(filter(None, (database, f"colocated_{uuid.uuid4().hex}")))
        writer = (
            side.withColumn("_tile", digest)
            .repartition(num_buckets, "_tile")
            .write.format("parquet")
        )
        writer.bucketBy(num_buckets, "_tile").sortBy("_tile").saveAsTable(
            table_name, path=new_shared_path(spark, "colocated")
        )
        try:
            return spark.table(table_name)
        finally:
            spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": table_name})

    left, right = map_concurrently(
        spark, write_bucketed_table, (left, right.drop(*keys))
    )
    return left.join(right.hint("merge"), "_tile").drop("_tile")


def weighted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform an inner ``skew_join`` for aggregation, where each row represents ``weight`` identical matches.

    If any key is skewed, both sides are deduplicated and counted before the join, so duplicates increase the weight
    instead of the row count. Otherwise deduplication is skipped to avoid a shuffle.
    """
    if not _find_skewed_keys(left, right, keys, PAIRS_PER_TILE, split_right=True):
        return null_safe_join(left, right, keys).withColumn(WEIGHT, lit(1).cast("long"))
    deduplicated = (
        checkpoint(side.groupBy(*side.columns).agg(count("*").alias(count_col)))
        for side, count_col in ((left, "_left_copies"), (right, "_right_copies"))
    )
    joined = skew_join(*deduplicated, keys).withColumn(
        WEIGHT, col("_left_copies") * col("_right_copies")
    )
    return joined.drop("_left_copies", "_right_copies")


def _with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.withColumn("_key", xxhash64(*keys))


def _find_skewed_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    pairs_per_tile: int,
    split_right: bool,
) -> list[tuple[int, int, int]]:
    """Return the key hash and each side's salt count for keys with more than ``pairs_per_tile`` matches."""
    key_counts = count_rows_per_key(
        _with_key_hash(left, keys), _with_key_hash(right, keys), ["_key"]
    )
    n_left, n_right = (
        greatest(name, lit(1)).cast("double") for name in ("n_left", "n_right")
    )

    def compute_salt_count(own: Column, other: Column) -> Column:
        rows_per_salt = greatest(lit(pairs_per_tile**0.5), pairs_per_tile / other)
        return least(ceil(own / rows_per_salt), lit(MAX_PARTS_PER_SIDE))

    skewed_keys = key_counts.filter(n_left * n_right > pairs_per_tile).orderBy(
        (n_left * n_right).desc(), "_key"
    )
    right_salt_count = compute_salt_count(n_right, n_left) if split_right else lit(1)
    return skewed_keys.select(
        "_key", compute_salt_count(n_left, n_right), right_salt_count
    ).take(MAX_TILED_KEYS)


def _salt_both_sides(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    skewed_keys: Sequence[tuple[int, int, int]],
) -> tuple[DataFrame, DataFrame]:
    salt_counts = broadcast(
        create_literal_table(
            left.sparkSession,
            skewed_keys,
            "_key bigint, _left_parts int, _right_parts int",
        )
    )
    left, right = (
        _with_key_hash(side, keys).join(salt_counts, "_key", "left")
        for side in (left, right)
    )
    return _tile(left, keys, own="_left", other="_right"), _tile(
        right, keys, own="_right", other="_left"
    )


def _tile(df: DataFrame, keys: Sequence[str], own: str, other: str) -> DataFrame:
    """Salt each row, replicate it for every salt of the other side, and add the salted join key ``_tile``.

    The salt is a hash of the row and its input partition ID, so exact duplicates are spread out and task retries are
    deterministic.
    """
    own_salt_count, other_salt_count = (
        coalesce(f"{side}_parts", lit(1)) for side in (own, other)
    )
    salt = hash_bucket(own_salt_count, *df.columns, spark_partition_id()).cast("int")
    salted = (
        df.withColumn(f"{own}_part", salt)
        .withColumn(f"{other}_part", explode(sequence(lit(0), other_salt_count - 1)))
        .withColumn("_tile", struct(*keys, "_left_part", "_right_part"))
        .drop("_key", "_left_parts", "_right_parts", "_left_part", "_right_part")
    )
    # The join reuses the partitioning only if _tile has an identical type on both sides, including nullability.
    nullable_tile = col("_tile").cast(salted.schema["_tile"].dataType.toNullable())
    return salted.withColumn("_tile", nullable_tile)
