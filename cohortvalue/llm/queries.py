"""Predefined queries that run each corpus operator with production settings on a full table read from a folder.

Queries expressible in plain SQL have a reference implementation in ``sql/<query>.sql``, which tests compare against.
"""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    octet_length,
    sha2,
    size,
    xxhash64,
)

from cohortvalue.llm import warc
from cohortvalue.llm.decontamination import decontaminate
from cohortvalue.llm.frames import utf8_bytes, word_count
from cohortvalue.llm.html_text import extract_main_text
from cohortvalue.llm.jaccard import JaccardJoin, JoinSettings
from cohortvalue.llm.language import fit_language_model
from cohortvalue.llm.lexical_search import LexicalIndex
from cohortvalue.llm.licenses import scan_licenses
from cohortvalue.llm.mixing import MixSettings, cycling_weights, mix_sources
from cohortvalue.llm.quality import assess_quality
from cohortvalue.llm.repeats import RepeatSettings, remove_repeats
from cohortvalue.llm.sharding import assign_shards
from cohortvalue.llm.simhash import group_near_duplicates, with_fingerprints
from cohortvalue.runtime import checkpoint, new_shared_path

SOURCE_WEIGHTS = cycling_weights((3, 1, 2))
TRAINING_MIX = MixSettings(budget=1.5, max_epochs=2)
NEAR_DUPLICATE_SETTINGS = JoinSettings(shingle_words=3, min_similarity=0.9)
LANGUAGE_FOLDS = 4
HELD_OUT_FOLD = 2
SQL_FOLDER = Path(__file__).parent / "sql"


def get_query_sql(name: str) -> str:
    """Return a query's reference DuckDB SQL, which reads views of the corpus tables. Intended for small tables."""
    return (SQL_FOLDER / f"{name}.sql").read_text()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from ``folder``: ``documents``, ``pages``, ``benchmark`` or ``conversations``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each document's licences, from full licence texts or notices, and their most restrictive category."""
    matches = scan_licenses(read_table(spark, folder, "documents"))
    return matches.withColumns(
        {
            "licenses": array_join("licenses", ","),
            "n_licenses": size("licenses").cast("long"),
        }
    )


def ring_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 shards whose row counts differ by at most one, co-locating identical texts where they fit.

    ``size`` is the text length in bytes plus one for a separator. ``law`` names the balancing strategy. ``grown_shard``
    is null because this strategy makes a row's shard depend on the other rows.
    """
    text_bytes = utf8_bytes("text")
    doc_metadata = read_table(spark, folder, "documents").select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        xxhash64(text_bytes).alias("text_hash"),
    )
    return assign_shards(checkpoint(doc_metadata), key="text_hash").select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "hops",
    )


def repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 400-byte substrings duplicated in the corpus, returning removal statistics and the remaining ``text``.

    Duplicate passages of over 50 words are also counted, since they can be under 400 bytes and so escape removal.
    ``has_repeats`` flags either kind of duplicate. In ``text``, a character split by a removal becomes U+FFFD.
    """
    deduplicated = remove_repeats(
        _read_document_texts(spark, folder), RepeatSettings(min_words=51)
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        "n_passage_words",
        expr("n_removed + n_passage_words > 0 AS has_repeats"),
        make_valid_utf8(col("kept_bytes").cast("string")).alias("text"),
    )


def language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language. The quarter of documents marked ``held_out`` is excluded from training."""
    is_held_out = (
        crc32(utf8_bytes(col("doc_id").cast("string"))) % LANGUAGE_FOLDS
        == HELD_OUT_FOLD
    )
    model = fit_language_model(
        read_table(spark, folder, "documents").filter(~is_held_out)
    )
    return model.predict(_read_document_texts(spark, folder)).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def main_text_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main content as plain text, with its length in code points."""
    extracted = extract_main_text(
        read_table(spark, folder, "pages").select("page_id", "url", "html")
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC files to a new folder under ``spark.checkpoint.dir``, then read and index them."""
    pages = read_table(spark, folder, "pages")
    archive_path = new_shared_path(spark, "archives")
    warc.write_archives(pages, archive_path)
    page_index = warc.build_page_index(
        warc.read_archives(spark, archive_path, with_payloads=False),
        dict(pages.dtypes)["page_id"],
    )
    return page_index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and hash the ids of the matched items."""
    contamination = decontaminate(
        _read_document_texts(spark, folder), read_table(spark, folder, "benchmark")
    )
    n_items = size("item_ids").cast("long")
    digest = sha2(array_join("item_ids", ","), 256)
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items.alias("n_items"),
        digest.alias("items_sha256"),
        "contaminated",
    )


def repetition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    base_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    return assess_quality(_read_document_texts(spark, folder)).select(
        "doc_id", *base_cols, "kept", "covered_fraction", "longest_repeat"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus, with at most two epochs per source."""
    doc_sizes = read_table(spark, folder, "documents").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    usage = mix_sources(doc_sizes, col("size"), SOURCE_WEIGHTS, TRAINING_MIX).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its near-duplicate group.

    Documents within Hamming distance 4 are linked. ``component_id`` is the smallest id in the connected component.
    """
    grouped = group_near_duplicates(
        with_fingerprints(_read_document_texts(spark, folder)).drop("text")
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return grouped.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of distinct 3-word shingles and its near-duplicate group.

    Documents with Jaccard similarity >= 0.9 are linked. ``component_id`` is the smallest id in the connected component.
    """
    return (
        JaccardJoin.of(_read_document_texts(spark, folder), NEAR_DUPLICATE_SETTINGS)
        .groups()
        .select("doc_id", "n_shingles", "component_id")
    )


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 documents per benchmark item, ranked by integer-arithmetic BM25 with k1 = 0.8 and b = 0.75."""
    return LexicalIndex.build(_read_document_texts(spark, folder)).search(
        read_table(spark, folder, "benchmark")
    )


def _read_document_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")
