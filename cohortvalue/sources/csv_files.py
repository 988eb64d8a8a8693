"""Union CSV files whose headers differ in order, case and columns.

Spark's CSV reader aligns all files in a folder by position. This module resolves columns from each file's own header,
so any number of layouts can be read in one plan. The files can be stored in a folder or archived in a table.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    bool_or,
    col,
    concat,
    explode,
    expr,
    from_csv,
    get,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    when,
)

from cohortvalue.functions.frames import create_literal_table
from cohortvalue.operators.joins import Lookup
from cohortvalue.runtime import map_concurrently
from cohortvalue.sources.folders import first_line
from cohortvalue.sources.quoted_lines import join_records

LARGE_FILE_BYTES = 64 * 2**20
MAX_CONCURRENT_HEADER_READS = 32

_LISTING_OPTIONS = {"pathGlobFilter": "*.csv", "recursiveFileLookup": "true"}
_FILE_PATH_COLUMN = "_metadata.file_path"
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_DATE_AND_OPTIONAL_TIME = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})( [0-9]{1,2}:[0-9]{2}(:[0-9.]+)?(Z|[+-][0-9:]+)?)?\z"


@dataclass(frozen=True)
class CsvFiles:
    """Parsed CSV input: ``files`` lists each ``file_name``; ``records`` has it plus the requested columns as strings."""

    files: DataFrame
    records: DataFrame


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str],
    multiline: bool = True,
    large_file_bytes: int = LARGE_FILE_BYTES,
) -> CsvFiles:
    """Read ``columns`` from every ``*.csv`` file under ``folder``, recursively.

    Files are streamed, never fully loaded into memory. For files over ``large_file_bytes``, only the first line is read
    to get the header, and the file is then scanned once in parallel splits. Pass ``multiline=False`` if no field
    contains a line break, to avoid shuffling those files. Fields are read by position, so Spark's warnings that a
    header does not conform to the schema can be ignored.
    """
    layouts = Lookup.of(_read_header_layouts(spark, folder, columns, large_file_bytes))
    max_fields, has_large_files = layouts.table.agg(
        F.max("width"), bool_or("is_large")
    ).first()
    positional_columns = [f"field_{position}" for position in range(max_fields or 1)]
    schema = ", ".join(f"{field} string" for field in positional_columns)

    scan = (
        spark.read.schema(schema)
        .options(**_LISTING_OPTIONS)
        .csv(folder, header=True, escape='"', multiLine=multiline)
    )
    if multiline and has_large_files:
        is_large = col("_metadata.file_size") > large_file_bytes
        reassembled = join_records(
            spark.read.options(**_LISTING_OPTIONS)
            .text(folder, lineSep="\n")
            .filter(is_large)
        )
        parsed = reassembled.withColumn(
            "record", from_csv("record", schema, {"escape": '"'})
        )
        records = (
            scan.filter(~is_large)
            .select(_FILE_PATH_COLUMN, *positional_columns)
            .union(parsed.select("file_path", "record.*"))
        )
    else:
        records = scan.select(_FILE_PATH_COLUMN, *positional_columns)
    records = layouts.attach(
        records.select("file_path", array(*positional_columns).alias("fields")),
        ["file_path"],
        "inner",
    )
    values = [nullif(_get_field(column), lit("")).alias(column) for column in columns]
    return CsvFiles(
        layouts.table.select("file_name"), records.select("file_name", *values)
    )


def read_csv_archive(archive: DataFrame, columns: Sequence[str]) -> CsvFiles:
    """Read ``columns`` from every ``*.csv`` file in a table of ``file_name`` and ``file_text``."""
    files = archive.filter(col("file_name").endswith(".csv"))
    lines = array_remove(regexp_extract_all("file_text", lit(_RECORD_PATTERN), 0), "")
    records = (
        files.select("file_name", lines.alias("lines"))
        .withColumn("header", _parse_header_names(get("lines", 0)))
        .select("file_name", "lines", *_find_column_positions("header", columns))
        .withColumn("line", explode(F.slice("lines", 2, size("lines"))))
        .drop("lines")
        .hint("rebalance")
        .withColumn("fields", _split_fields(col("line")))
    )
    values = [
        nullif(_unquote(_get_field(column)), lit("")).alias(column)
        for column in columns
    ]
    return CsvFiles(files.select("file_name"), records.select("file_name", *values))


def parse_date(text: Column | str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, optionally followed by a time. Return null for anything else."""
    return regexp_extract(text, _DATE_AND_OPTIONAL_TIME, 1).try_cast("date")


def _read_header_layouts(
    spark: SparkSession, folder: str, columns: Sequence[str], large_file_bytes: int
) -> DataFrame:
    """Return each file's ``width`` and column positions. Executors read the small files, as there may be millions."""
    file_name = expr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"
    )
    is_large = col("_metadata.file_size") > large_file_bytes
    line_position = struct(
        col("_metadata.file_block_start"), monotonically_increasing_id()
    ).alias("place")
    lines = (
        spark.read.options(**_LISTING_OPTIONS)
        .text(folder)
        .filter(~is_large & (col("value") != ""))
    )
    small_file_lines = lines.select(
        _FILE_PATH_COLUMN, file_name, "value", line_position
    ).groupBy("file_path", "file_name")

    def read_header(file: Row) -> tuple:
        return file.file_path, file.file_name, first_line(spark, file.path), True

    large_files = (
        spark.read.format("binaryFile")
        .options(**_LISTING_OPTIONS)
        .load(folder)
        .filter(is_large)
    )
    large_file_headers = map_concurrently(
        spark,
        read_header,
        large_files.select("path", _FILE_PATH_COLUMN, file_name).collect(),
        MAX_CONCURRENT_HEADER_READS,
    )
    headers = create_literal_table(
        spark,
        large_file_headers,
        "file_path string, file_name string, line string, is_large boolean",
    ).dropna()
    headers = headers.union(small_file_lines.agg(min_by("value", "place"), lit(False)))
    return headers.withColumn("header", _parse_header_names(col("line"))).select(
        "file_path",
        "file_name",
        "is_large",
        size("header").alias("width"),
        *_find_column_positions("header", columns),
    )


def _split_fields(line: Column) -> Column:
    return regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})"), 1)


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)


def _parse_header_names(line: Column) -> Column:
    fields = _split_fields(regexp_replace(line, _BYTE_ORDER_MARK, ""))
    return transform(fields, lambda field: lower(_unquote(field)))


def _find_column_positions(header_column: str, columns: Sequence[str]) -> list[Column]:
    """Return the zero-based index of each requested column in the header, or -1 if it is missing."""
    return [
        (array_position(header_column, column) - 1).cast("int").alias(f"{column}_at")
        for column in columns
    ]


def _get_field(column: str) -> Column:
    return get("fields", f"{column}_at")
