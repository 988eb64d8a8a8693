"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    regexp_count,
    struct,
    xxhash64,
)

from cohortvalue.operators.joins import Lookup
from cohortvalue.runtime import checkpoint, new_shared_path
from cohortvalue.sources.folders import list_names, qualify_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
HOT_KEY_ROWS = 256
MAX_HOT_KEYS = 10_000
MAX_SUMMARY_BYTES = 8 * 2**20
DISTRIBUTED_ROW_GROUP_BYTES = 8 * 2**20
ROW_GROUPS_PER_FILE = 16


def utf8_bytes(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return coalesce(
        (col(text) if isinstance(text, str) else text).cast("binary"), lit(b"")
    )


def word_count(text: str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("long")


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expression once per row. The optimizer may otherwise inline it into every loop that uses it."""
    return explode(array(expr))


def nest_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add working columns alongside it, avoiding name collisions."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unnest_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the columns nested by ``nest_rows`` and append ``result_cols``, replacing columns of the same name."""
    input_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in input_cols), *result_cols
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Compute a struct once per row and add its fields as columns."""
    df = nest_rows(df, record=struct_col)
    return unnest_rows(
        df.select("row", "record.*"), *df.schema["record"].dataType.names
    )


def materialize_to_storage(
    df: DataFrame, options: Mapping[str, str | int] | None = None
) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back. Unlike a checkpoint, this allows column pruning."""
    path = new_shared_path(df.sparkSession, "corpus")
    df.write.options(**options or {}).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def distribute_to_executors(df: DataFrame, rows_per_group: int) -> list[str]:
    """Distribute query rows to each executor's disk and return the file names for ``tasks.read_distributed_batches``.

    Executors, including replacements for lost ones, fetch the files from shared storage. Unlike a broadcast, this
    never loads the full dataset into memory: tasks read one row group at a time.
    """
    spark = df.sparkSession
    output_dir = new_shared_path(df.sparkSession, "queries")
    options = {
        "parquet.block.size": DISTRIBUTED_ROW_GROUP_BYTES,
        "parquet.block.row.count.limit": rows_per_group,
    }
    df = checkpoint(df)
    df.repartition(
        1 + df.count() // (rows_per_group * ROW_GROUPS_PER_FILE)
    ).write.options(**options).parquet(output_dir)
    file_names = [
        name for name in list_names(spark, output_dir) if name.endswith(".parquet")
    ]
    for name in file_names:
        spark.sparkContext.addFile(qualify_path(spark, f"{output_dir}/{name}"))
    return file_names


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter ``df`` without shuffling it, ahead of a join with the single-column ``keys_df``.

    Matching rows are always retained. Unmatched rows are dropped only if the measured size of the key hashes is small
    enough to broadcast.
    """
    (key,) = keys_df.columns
    key_hashes = Lookup.of(keys_df.select(xxhash64(key).alias("_wanted")).distinct())
    if not key_hashes.is_small:
        return df
    return df.join(
        broadcast(key_hashes.table), xxhash64(key) == col("_wanted"), "left_semi"
    )


def get_hot_keys(summary_df: DataFrame, key: str) -> DataFrame:
    """Return the top ``MAX_HOT_KEYS`` summary rows with ``n_rows`` above ``HOT_KEY_ROWS``, with a broadcast hint."""
    hot_keys_df = summary_df.filter(col("n_rows") > HOT_KEY_ROWS)
    return broadcast(hot_keys_df.orderBy(desc("n_rows"), key).limit(MAX_HOT_KEYS))


def join_summary(
    df: DataFrame, summary_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run a skew-aware join against a narrow summary with one row per key and that key's row count in ``n_rows``.

    The hottest keys use a broadcast join. Only the remaining rows are shuffled, and none of their keys can account for
    a significant share of the data. Both inputs are scanned twice, so they should be cheap to read.
    """
    hot_keys_df = get_hot_keys(summary_df, key)
    return df.join(hot_keys_df, key).unionByName(
        shuffle_join(df.join(hot_keys_df, key, "left_anti"), summary_df, key, how)
    )


def split_by_summary(
    df: DataFrame, summary: Lookup, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return the joined and unmatched rows for a summary that covers only some keys.

    A small summary is broadcast to avoid a shuffle; a larger one uses ``join_summary``.
    """
    if summary.is_small:
        broadcast_df = broadcast(summary.table)
        return df.join(broadcast_df, key), df.join(broadcast_df, key, "left_anti")
    non_skewed_df = df.join(get_hot_keys(summary.table, key), key, "left_anti")
    return join_summary(df, summary.table, key), shuffle_join(
        non_skewed_df, summary.table, key, "left_anti"
    )


def shuffle_join(
    left: DataFrame, right: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Use a sort-merge join to avoid broadcasting tables that grow with the corpus.

    Spark's size estimates ignore the extra rows from an explode, so it could otherwise broadcast a table many times
    larger than its broadcast threshold.
    """
    return left.join(right.hint("merge"), keys, how)
