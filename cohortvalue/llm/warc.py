"""Read and write ``.warc.zst`` web archives on any file system that Spark supports."""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    nullif,
    octet_length,
    sha2,
    struct,
    url_decode,
    when,
)

from cohortvalue.llm.frames import join_summary, utf8_bytes
from cohortvalue.llm.kernels import warc_format
from cohortvalue.llm.kernels.file_bytes import SEEKABLE_URI, open_bytes
from cohortvalue.llm.tasks import batch_by_size, map_records
from cohortvalue.operators.joins import Lookup
from cohortvalue.runtime import checkpoint, map_concurrently, get_partition_count
from cohortvalue.sources.folders import list_names, rename
from cohortvalue.sources.warehouse import utc_now

EXTENSION = ".warc.zst"
PAGE_ID_HEADER = "Page-ID"
PLACEHOLDER_URL = "about:blank"
URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]~"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
SAMPLE_BYTES_PER_DICTIONARY_BYTE = 32
MAX_CONCURRENT_RENAMES = 32
RANGE_BYTES = 64 * 2**20
RANGE_SCHEMA = "path string, uri string, first long, stop long, dictionary_at long"
RECORD_SCHEMA = (
    "path string, offset long, frame_bytes long, error string, record_type string, record_id string, "
    "target_uri string, refers_to string, headers map<string, string>, payload_bytes long, payload_digest string, "
    "payload binary"
)


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for writing archives.

    Payloads of at least ``min_revisit_bytes`` are deduplicated. The writer rolls over to a new archive after the
    record that reaches ``archive_bytes``, which bounds its memory use.
    """

    min_revisit_bytes: int = 0
    archive_bytes: int = 32 * 2**20
    dictionary_bytes: int = 32 * 2**10
    level: int = 3


def write_archives(
    pages: DataFrame,
    folder: str,
    settings: ArchiveSettings = ArchiveSettings(),
    captured_at: datetime | None = None,
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to archives in ``folder``, which must not exist.

    Among pages with identical payloads, the one with the largest id is written as a ``response`` and the rest as
    ``revisit`` records. The id is stored in the ``Page-ID`` header, and every record is dated ``captured_at`` (UTC).

    Null HTML gives an empty payload. A null or empty URL becomes ``about:blank``, and characters that are invalid in a
    header are percent-encoded. Null ids sort first, ties on id go to the larger URL, and exact duplicate rows produce
    duplicate records. Other columns are ignored, and empty input produces no records.
    """
    url = coalesce(nullif("url", lit("")), lit(PLACEHOLDER_URL))
    rows = pages.select(
        col("page_id").alias("id"),
        url.alias("url"),
        utf8_bytes("html").alias("payload"),
    )
    rows = rows.withColumn("content_key", sha2("payload", 256))
    groups = rows.filter(octet_length("payload") >= settings.min_revisit_bytes).groupBy(
        "content_key"
    )
    duplicates = groups.agg(
        F.max(struct("id", "url")).alias("last"), count("*").alias("n_rows")
    ).filter("n_rows > 1")
    originals = Lookup.of(
        duplicates.selectExpr(
            "content_key", "last.id AS original_id", "last.url AS original_url"
        )
    )

    date = f"{captured_at or utc_now():%Y-%m-%dT%H:%M:%SZ}"
    joined = originals.attach(rows, ["content_key"])
    archives = map_records(
        joined, partial(_build_archives, date=date, settings=settings), "archive binary"
    )

    # Spark's text sink writes bytes unchanged and commits each task once. It always appends a line separator, so use
    # an empty skippable frame, which every Zstandard decoder ignores.
    closing_frame = warc_format.skippable_frame(
        warc_format.SKIPPABLE_FRAME_MAGICS[0]
    ).decode()
    writer = archives.select(col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(folder, compression="none", lineSep=closing_frame)
    _rename_archives(pages.sparkSession, folder)


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    with_payloads: bool = True,
    max_record_bytes: int | None = None,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read the ``.warc.zst`` files at ``path`` into a DataFrame with ``RECORD_SCHEMA``, one row per record.

    The optional dictionary is read from the leading skippable frame and may be compressed. Each subsequent frame must
    hold exactly one record with a known version, the mandatory fields, the correct length, and matching digests.
    ``payload_bytes`` and ``payload_digest`` are computed from the record's own payload, which is empty for a revisit.

    A corrupt frame fails the job. With ``strict=False`` it yields a row with only its location and the ``error``, and
    reading continues. Record size is unlimited unless ``max_record_bytes`` is set to guard against untrusted archives.
    An empty file yields no rows.

    Archives larger than ``range_bytes`` are indexed by frame offset and read in parallel in ranges of that size, with
    each task holding one record at a time. This requires local disk, HDFS, S3, Google Cloud Storage or Azure, which
    tasks open through Arrow. On other stores each archive is loaded whole by one task, with a 2 GB limit.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{EXTENSION}")
        .load(path)
    )
    read = partial(
        _parse_records,
        strict=strict,
        with_payloads=with_payloads,
        max_record_bytes=max_record_bytes,
    )
    should_split = (col("_metadata.file_size") > range_bytes) & col(
        "_metadata.file_path"
    ).rlike(SEEKABLE_URI)
    records = map_records(
        files.filter(~should_split).select("path", "content"),
        partial(_read_whole_archives, read=read),
        RECORD_SCHEMA,
    )
    large_files = files.filter(should_split).select("path", "_metadata.file_path")
    n_partitions = get_partition_count(spark)
    if large_files.isEmpty():
        return records
    index_fn = partial(_index_archives, range_bytes=range_bytes)
    ranges = map_records(large_files.repartition(n_partitions), index_fn, RANGE_SCHEMA)
    return records.union(
        map_records(
            checkpoint(ranges).repartition(n_partitions),
            partial(_read_ranges, read=read),
            RECORD_SCHEMA,
        )
    )


def build_page_index(records: DataFrame, id_type: str = "long") -> DataFrame:
    """Return ``page_id``, ``url``, ``record_type`` and ``refers_to`` (a page id) for each response or revisit.

    A revisit gets the ``payload_bytes`` and ``payload_digest`` of its response, or nulls if that response is missing
    from ``records``.
    """
    pages = checkpoint(
        records.filter(col("record_type").isin("response", "revisit")).select(
            url_decode(col("headers")[PAGE_ID_HEADER.lower()])
            .cast(id_type)
            .alias("page_id"),
            col("target_uri").alias("url"),
            coalesce("refers_to", "record_id").alias("response_id"),
            struct("payload_bytes", "payload_digest").alias("content"),
            "record_type",
        )
    )
    is_response = col("record_type") == "response"
    responses = pages.groupBy("response_id").agg(
        F.max(when(is_response, struct("page_id", "content"))).alias("response"),
        count("*").alias("n_rows"),
    )
    refers_to = when(~is_response, col("response.page_id"))
    resolved = join_summary(pages.drop("content"), checkpoint(responses), "response_id")
    return resolved.select(
        "page_id",
        "url",
        "response.content.*",
        "record_type",
        refers_to.alias("refers_to"),
    )


def _rename_archives(spark: SparkSession, folder: str) -> None:
    """Rename the ``.txt`` output files to ``.warc.zst`` concurrently, since each rename blocks on the file system."""
    paths = [
        f"{folder}/{name}"
        for name in list_names(spark, folder)
        if name.endswith(".txt")
    ]

    def rename_batch(start: int) -> None:
        for path in paths[start::MAX_CONCURRENT_RENAMES]:
            rename(spark, path, path.removesuffix(".txt") + EXTENSION)

    map_concurrently(
        spark,
        rename_batch,
        range(min(len(paths), MAX_CONCURRENT_RENAMES)),
        MAX_CONCURRENT_RENAMES,
    )


def _build_archives(
    pages: Iterator[tuple], date: str, settings: ArchiveSettings
) -> Iterator[tuple[bytes]]:
    """Yield the archives for one partition, sharing a compression dictionary trained on its first records."""
    records = (_format_page_record(page, date) for page in pages)
    samples = next(
        batch_by_size(
            records, len, SAMPLE_BYTES_PER_DICTIONARY_BYTE * settings.dictionary_bytes
        ),
        [],
    )
    if samples:
        leading_frame, compressor = warc_format.start_archive(
            samples, settings.dictionary_bytes, settings.level
        )
        for frames in batch_by_size(
            map(compressor.compress, chain(samples, records)),
            len,
            settings.archive_bytes,
        ):
            yield (b"".join([leading_frame, *frames]),)


def _format_page_record(page: tuple, date: str) -> bytes:
    page_id, url, payload, content_key, original_id, original_url = page
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page_id, url, content_key),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, URL_SAFE_CHARS),
        "WARC-Payload-Digest": warc_format.sha1_label(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        headers[PAGE_ID_HEADER] = quote(str(page_id))
    http_header = HTTP_HEADER.format(len(payload)).encode()
    if original_url is None or (original_id, original_url) == (page_id, url):
        return warc_format.format_record(headers, http_header + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _make_record_id(original_id, original_url, content_key),
        "WARC-Refers-To-Target-URI": quote(original_url, URL_SAFE_CHARS),
        "WARC-Refers-To-Date": date,
    }
    return warc_format.format_record(headers | revisit_headers, http_header)


def _make_record_id(page_id: object, url: str, content_key: str) -> str:
    """Build a deterministic record id, so that a revisit can reference a response written by another task."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{content_key} {page_id!r} {url}')}>"


def _read_whole_archives(files: Iterator[tuple], read: Callable) -> Iterator[tuple]:
    for path, archive in files:
        yield from read(path, archive, None)


def _index_archives(files: Iterator[tuple], range_bytes: int) -> Iterator[tuple]:
    for path, uri in files:
        with open_bytes(uri) as archive:
            yield from (
                (path, uri, *part)
                for part in warc_format.split_frame_ranges(archive, range_bytes)
            )


def _read_ranges(ranges: Iterator[tuple], read: Callable) -> Iterator[tuple]:
    for path, uri, *part in ranges:
        with open_bytes(uri) as archive:
            yield from read(path, archive, warc_format.ByteRange(*part))


def _parse_records(
    path: str,
    archive: warc_format.Archive,
    part: warc_format.ByteRange | None,
    strict: bool,
    with_payloads: bool,
    max_record_bytes: int | None,
) -> Iterator[tuple]:
    for offset, size, record, error in warc_format.read_archive(
        archive, max_record_bytes, part
    ):
        if record:
            headers, payload = record
            fields = map(
                headers.get,
                ("warc-type", "warc-record-id", "warc-target-uri", "warc-refers-to"),
            )
            digest = warc_format.sha1_label(payload).removeprefix("sha1:")
            yield path, offset, size, None, *fields, headers, len(payload), digest, (
                payload if with_payloads else None
            )
        elif strict:
            raise warc_format.WarcError(f"{path}, byte {offset}: {error}")
        else:
            yield path, offset, size, error, *[None] * 8
