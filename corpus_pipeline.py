"""Build balanced training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output and the input table directory. Stages preserve their
input columns regardless of name, except that the last adds or overwrites ``shard`` and ``slot``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, to_json, when, xxhash64

from cohortvalue.llm.decontamination import decontaminate
from cohortvalue.llm.frames import (
    nest_rows,
    materialize_to_storage,
    unnest_rows,
    word_count,
)
from cohortvalue.llm.mixing import mix_sources
from cohortvalue.llm.quality import assess_quality
from cohortvalue.llm.queries import SOURCE_WEIGHTS, TRAINING_MIX, read_table
from cohortvalue.llm.sharding import assign_shards
from cohortvalue.llm.simhash import group_near_duplicates, with_fingerprints
from cohortvalue.operators.joins import skew_join
from cohortvalue.operators.ordering import repeat_rows
from cohortvalue.runtime import checkpoint


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are repetitive or too short, including those with null or empty text.

    Long texts are assessed in full. Duplicate rows are all kept or all dropped. Empty input yields empty output.
    """
    return unnest_rows(assess_quality(_beside(docs, "text")).filter("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, which has the smallest id, of each group of copies, repeated rows and near copies.

    Null and empty texts form one group. A very long text is fingerprinted whole, and an empty table stays empty.
    """
    fingerprinted_df = with_fingerprints(_beside(docs, "doc_id", "text")).drop("text")
    return unnest_rows(
        group_near_duplicates(fingerprinted_df).filter("is_representative")
    )


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages from contaminated documents. All others, including null or empty ones, are unchanged.

    A contaminated document is dropped if no words remain or if the removal creates a new benchmark match. Long texts
    are searched in full. Duplicate rows are cleaned identically. Empty input yields empty output.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    first_pass_df = decontaminate(_beside(docs, "text"), benchmark_df).filter(
        "NOT contaminated OR n_hit < n_words"
    )
    cleaned_df = first_pass_df.selectExpr(
        "row", "clean_text AS text", "if(contaminated, clean_text, NULL) AS changed"
    )
    return _replace_text(
        decontaminate(cleaned_df, benchmark_df, text="changed").filter(
            "NOT contaminated"
        )
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return one row per sampled document and epoch, trimmed to the sampled words. Null or empty text is never sampled.

    A null source is treated as its own source. Long texts span many blocks and may be partially sampled. Duplicate rows
    count as separate documents. Empty input yields empty output.
    """
    mixture = mix_sources(docs, word_count("text"), SOURCE_WEIGHTS, TRAINING_MIX)
    return _replace_text(mixture.excerpts())


def assign_training_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Assign each row a ``shard`` and ``slot``. The 16 shards differ in size by at most one row.

    Duplicate rows, such as two epochs of one document, are salted with a copy index to get independent positions on the
    hash ring, so they are adjacent in training only by chance. Null, empty and long texts get no special handling.
    Empty input yields empty output.
    """
    row = col("row")
    doc_hash = xxhash64("doc_id", "text")
    digest = sha2(to_json(row.withField("text", xxhash64(row["text"]))), 256)
    nested_df = nest_rows(docs, place=doc_hash).withColumn("digest", digest)
    copies_df = repeat_rows(
        checkpoint(nested_df.groupBy("digest", "place").count()), "count", "copy"
    )
    keyed_df = checkpoint(
        copies_df.select("digest", xxhash64("place", "copy").alias("key"))
    )
    sharded_df = assign_shards(keyed_df, key="key", doc_id="digest")
    distinct_df = nested_df.select("digest", "row").dropDuplicates(["digest"])
    return unnest_rows(
        skew_join(checkpoint(sharded_df), distinct_df, ["digest"]), "shard", "slot"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("source_mixing", mix_to_target_weights),
    ("sharding", assign_training_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_storage(stage(spark, docs, sf_dir))
    return docs


def _beside(docs: DataFrame, *columns: str) -> DataFrame:
    """Nest each row in a struct and expose only ``columns``, so operator outputs cannot overwrite document columns."""
    return nest_rows(docs, **{name: col(name) for name in columns})


def _replace_text(nested_df: DataFrame) -> DataFrame:
    """Unnest documents, replacing their text with the top-level ``text`` and updating ``n_chars`` where it changed."""
    row, text = col("row"), col("text")
    updated_row = row.withField("text", text)
    if "n_chars" in nested_df.schema["row"].dataType.names:
        length = when(text.eqNullSafe(row["text"]), row["n_chars"]).otherwise(
            F.length(text)
        )
        updated_row = updated_row.withField("n_chars", length)
    return unnest_rows(nested_df.select(updated_row.alias("row")))
