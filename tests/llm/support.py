"""Test helpers for building small corpora and checking results. All generated text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortvalue.functions.frames import create_literal_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names the operators use internally, plus one that requires quoting.
INTERNAL_COLUMN_NAMES = (
    "row record key content id position n_rows first stop number offset found member root cell arc blocks packed "
    "weight digest a.b"
).split()


def generate_text(n_words: int, seed: int, vocabulary: int = 5000) -> str:
    """Generate text by sampling words uniformly at random, with replacement."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def make_corpus(
    spark: SparkSession,
    texts: Iterable[str | None],
    sources: Iterable[str | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    texts = list(texts)
    indexed_texts = enumerate(zip(texts, sources or ["web"] * len(texts)))
    rows = [
        (doc_id, text, None, source, len(text or ""))
        for doc_id, (text, source) in indexed_texts
    ]
    return create_literal_table(spark, rows, DOCUMENTS_SCHEMA)


def benchmark(
    spark: SparkSession, items: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a benchmark DataFrame from (item ID, text) pairs."""
    return create_literal_table(spark, items, "item_id long, text string")


def add_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names conflict with internal columns and the given output columns."""
    return df.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in (*INTERNAL_COLUMN_NAMES, *output_columns)
        ),
    )


def assert_extra_columns_preserved(result: DataFrame) -> None:
    """Assert that column names are unique and internal-name columns from ``add_conflicting_columns`` are unchanged."""
    assert len(set(map(str.lower, result.columns))) == len(result.columns)
    rows = result.select(*(f"`{name}`" for name in INTERNAL_COLUMN_NAMES)).collect()
    assert rows and {value for row in rows for value in row} == {"mine"}


def get_broadcast_subplans(plan: str) -> list[str]:
    """Return the physical plan subtree rooted at each BroadcastExchange."""
    lines, subplans = plan.splitlines(), []
    depths = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    for start, line in enumerate(lines):
        if "BroadcastExchange" in line:
            stop = next(
                (i for i in range(start + 1, len(lines)) if depths[i] <= depths[start]),
                len(lines),
            )
            subplans.append("\n".join(lines[start:stop]))
    return subplans


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a sample Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
