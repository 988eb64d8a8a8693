"""Detects licences by hashing their normalised text, loosely following the SPDX matching guidelines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    when,
)

from cohortvalue.functions.frames import create_literal_table, stack
from cohortvalue.llm import known_licenses
from cohortvalue.llm.frames import evaluate_once
from cohortvalue.operators.joins import Lookup

# Maps spelling variants and equivalent licence terms to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "centre": "center",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "noderivs": "noderivatives",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# A copyright line starts with the copyright symbol, or with "copyright" followed by a symbol, year or placeholder.
# Licence text may follow on the same line. Other lines starting with the word ("copyright notice") are licence text.
COPYRIGHT_PATTERN = (
    r"(?:©|\(c\) *\d{4}|copyright:? *(?:©|\(c\)|\d{4}|[<\[{]))[^\n]*?"
    r"(?=all rights reserved|permission is hereby|permission to use|redistribution and use|spdx-license"
    r"|this \w+ is |(?:licensed|released|distributed|available) under|$)"
)
# GNU copyright statements also include the publisher's address, which varies between copies of the licence.
GNU_COPYRIGHT_PATTERN = r"copyright (?:©|\(c\))[\d, ]{5,40}free\W+software[\s\S]{0,160}?(?=everyone\W+is\W+permitted)"
COPYRIGHT_LINE_PATTERN = rf"(?md)^[^\p{{L}}\p{{N}}\n]{{0,40}}?(?:{GNU_COPYRIGHT_PATTERN}|{COPYRIGHT_PATTERN})"

# A copyright paragraph between an optional title and the licence's opening words is treated as a single statement,
# even if it has no year or lists its holders over several lines.
LICENSE_START_PATTERN = "permission is hereby|permission to use|redistribution and use|licensed under|released under"
LEADING_COPYRIGHT_PATTERN = (
    r"\A((?:[^\n]{0,60}\n){0,4}?)[^\p{L}\p{N}\n]{0,40}?(?:©|\(c\)|copyright\b)(?:(?!\n[^\w\n]*\n)[\s\S]){0,400}?"
    r"(?=\W*(?:all\W+rights\W+reserved\W*)?(?:"
    + LICENSE_START_PATTERN.replace(" ", r"\W+")
    + "))"
)

# Match list markers anywhere in a line, since their position depends on line wrapping. They are tagged with uppercase
# delimiters, which cannot occur in the lowercased text.
LIST_MARKER_PATTERN = r"(?=[\da-i]\w{0,2}[.)]\s)(?<![\p{L}\p{N}.])(?<!version[\s*#/]{1,40})(\d{1,2}|[a-h]|i{1,3}|iv)[.)]"
MARKER_START, MARKER_END = "A", "Z"
PUNCTUATION_AND_SPACE_PATTERN = r"[^a-z\n\p{L}\p{N}]+"
RIGHTS_RESERVED = "allrightsreserved"


def builtin_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in licence catalogue.

    Each row has a ``license_id`` and either ``text`` (short licences, headers, notices) or ``digest`` (long licences).
    """
    texts = create_literal_table(
        spark, known_licenses.iter_license_texts(), "license_id string, text string"
    )
    return stack(
        [
            texts,
            create_literal_table(
                spark, known_licenses.DIGESTS, "license_id string, digest string"
            ),
        ]
    )


def read_license_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalogue from a folder of ``<license_id>.txt`` files, the layout used by the SPDX licence list."""
    license_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return spark.read.text(folder, wholetext=True).select(
        license_id.alias("license_id"), col("value").alias("text")
    )


def canonical_lines(text: Column) -> Column:
    """Lowercase the text, normalise its spelling and keep only letters, digits and newlines.

    Copyright statements at the start of a line are removed, including those after a comment prefix. List markers are
    tagged for ``canonical_digest``.
    """
    text = lower(coalesce(text, lit("")))
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    text = regexp_replace(text, LEADING_COPYRIGHT_PATTERN, "$1")
    text = regexp_replace(
        regexp_replace(text, COPYRIGHT_LINE_PATTERN, ""),
        LIST_MARKER_PATTERN,
        f"{MARKER_START}$1{MARKER_END}",
    )
    return regexp_replace(text, PUNCTUATION_AND_SPACE_PATTERN, "")


def canonical_digest(lines: Column) -> Column:
    """Return the SHA-256 digest of ``canonical_lines`` output, ignoring line wrapping.

    List markers are removed unless they end the text, so "GPL 2." and "GPL 3." stay distinct. A leading "All rights
    reserved" is part of a copyright line and is removed unless it is the only content.
    """
    unwrapped = concat_ws("", split(lines, "\n"))
    without_markers = regexp_replace(
        unwrapped,
        rf"{MARKER_START}(?:([\da-z]+){MARKER_END}\z|[\da-z]+{MARKER_END})",
        "$1",
    )
    return sha2(regexp_replace(without_markers, rf"\A{RIGHTS_RESERVED}(?=.)", ""), 256)


def scan_licenses(
    documents: DataFrame,
    catalogue: DataFrame | None = None,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Detect licences by matching canonical digests against a ``catalogue`` (``license_id``, ``text``).

    The catalogue may also have a ``digest`` column with a precomputed ``text_digest`` for entries without text.

    Most documents contain a licence notice rather than being a licence, so each paragraph and line is looked up as well
    as the full text. Matching is exact after normalisation: one changed word prevents a match. Returns one row per id:

    - ``text_digest``: the digest of the full text, shared by texts with the same canonical form.
    - ``is_license_text``: whether the full text is in the catalogue.
    - ``licenses``: the sorted ids of all matched licences. A full-text match overrides paragraph and line matches.
    - ``category``: the most restrictive match in ``known_licenses.CATEGORIES``, or ``other``; null if nothing matched.

    Null or empty text gets the digest of the empty string and no licence. Text listed under several licence ids matches
    all of them. Rows with the same id, including null, are merged into one document with the minimum digest. Other
    columns are dropped, and empty input gives empty output. Long texts are not chunked, so a task holds a few full
    copies in memory. Only ids and matches are shuffled, unless the catalogue's measured size is too large to broadcast.
    """
    license_lookup = Lookup.of(
        _get_catalogue_digests(
            builtin_catalogue(documents.sparkSession)
            if catalogue is None
            else catalogue
        )
    )
    segments = documents.select(
        col(id_col).alias("id"),
        evaluate_once(canonical_lines(col(text_col))).alias("lines"),
    )
    paragraphs = split("lines", "\n\n+")
    parts = concat(
        when(size(paragraphs) > 1, paragraphs).otherwise(array()), split("lines", "\n")
    )
    segments = segments.select(
        "id", posexplode(concat(array("lines"), parts)).alias("number", "unit")
    )
    segments = segments.select(
        "id", "number", canonical_digest(col("unit")).alias("digest")
    )

    is_full_text = col("number") == 0
    license_id = col("license_id")
    matches = license_lookup.attach(segments, ["digest"]).filter(
        is_full_text | license_id.isNotNull()
    )
    matches_by_doc = matches.groupBy("id").agg(
        F.min(when(is_full_text, col("digest"))).alias("text_digest"),
        collect_set(when(is_full_text, license_id)).alias("as_a_whole"),
        collect_set(license_id).alias("anywhere"),
    )
    is_license_text = size("as_a_whole") > 0
    licenses = sort_array(
        when(is_license_text, col("as_a_whole")).otherwise(col("anywhere"))
    )
    return matches_by_doc.select(
        col("id").alias(id_col),
        "text_digest",
        is_license_text.alias("is_license_text"),
        licenses.alias("licenses"),
        _strictest_category(licenses).alias("category"),
    )


def _get_catalogue_digests(catalogue: DataFrame) -> DataFrame:
    entries = catalogue.select(
        "license_id", canonical_lines(col("text")).alias("lines")
    )
    non_empty_entries = entries.filter(col("lines").rlike(r"[^\n]"))
    digests = non_empty_entries.select(
        canonical_digest(col("lines")).alias("digest"), "license_id"
    )
    if "digest" in catalogue.columns:
        digests = digests.union(catalogue.select("digest", "license_id"))
    return digests.dropna().distinct()


def _strictest_category(licenses: Column) -> Column:
    joined_ids = concat_ws(" ", licenses)
    categories = (
        when(joined_ids.rlike(f"(^| )({'|'.join(prefixes)})"), category)
        for category, prefixes in known_licenses.CATEGORIES.items()
    )
    return coalesce(*categories, when(size(licenses) > 0, "other"))
