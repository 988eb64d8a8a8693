"""Tests for WARC round trips, decoder compatibility and corruption handling. All records are synthetic."""

import base64
import hashlib
import io
import struct

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id

from cohortvalue.functions.frames import create_literal_table
from cohortvalue.llm import warc
from cohortvalue.llm.kernels import warc_format
from cohortvalue.llm.kernels.file_bytes import FileBytes
from cohortvalue.llm.queries import archive_round_trip, read_table
from tests.llm.support import add_conflicting_columns, generate_text, read_rows
from tests.support import assert_rows

HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:example:1>",
    "WARC-Date": "2030-01-02T03:04:05Z",
    "WARC-Target-URI": "https://example.org/",
}
RECORD = warc_format.format_record(HEADERS, b"hello")
FRAME = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)
PAGES_SCHEMA = "page_id long, url string, html string"


def content(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_payloads_or_errors(archive, max_record_bytes=10_000):
    return [
        frame.error or frame.record.payload
        for frame in warc_format.read_archive(archive, max_record_bytes)
    ]


def test_sample_pages_round_trip(spark, data_dir):
    rows = read_rows(data_dir, "pages")
    max_ids = {
        row["html"]: row["page_id"]
        for row in sorted(rows, key=lambda row: row["page_id"])
    }
    expected = [
        (
            page_id,
            *content(html),
            *(
                ("response", None)
                if max_ids[html] == page_id
                else ("revisit", max_ids[html])
            ),
        )
        for page_id, _, html in map(dict.values, rows)
    ]
    assert_rows(archive_round_trip(spark, data_dir), expected)


def test_archives_are_size_bounded_and_readable_by_standard_zstd_decoder(
    spark, data_dir, tmp_path
):
    pages = read_table(spark, data_dir, "pages")
    warc.write_archives(
        pages, str(tmp_path / "out"), warc.ArchiveSettings(archive_bytes=50_000)
    )
    archives = [path.read_bytes() for path in (tmp_path / "out").glob("*.warc.zst")]
    n_records = 0
    for archive in archives:
        magic, size = struct.unpack_from("<II", archive)
        assert magic == 0x184D2A5D and len(archive) - size < 80_000
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + size])
        )
        reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
            io.BytesIO(archive), read_across_frames=True
        )
        n_records += reader.read().count(b"WARC/1.1\r\n")
    assert len(archives) > 2 and n_records == pages.count()
    records = warc.read_archives(spark, str(tmp_path / "out"))
    assert_rows(
        records.selectExpr("bigint(headers['page-id'])", "string(payload)"),
        pages.drop("url").collect(),
    )


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_deduplicates_edge_case_payloads_as_revisit_records(
    spark, tmp_path, min_revisit_bytes
):
    special_text = "é\r\n\r\nWARC/1.1\r\n\0"
    long_text = generate_text(400_000, 1)
    rows = [
        (1, None, None),
        (2, "a\r\nb: c", ""),
        (3, "", long_text),
        (3, "", long_text),
        (None, "u", special_text),
    ]
    rows += [(page_id, f"u{page_id}", special_text) for page_id in range(10, 400)]
    pages = add_conflicting_columns(
        create_literal_table(spark, rows, PAGES_SCHEMA), "payload"
    )
    output_dir = str(tmp_path / "out")
    warc.write_archives(pages, output_dir, warc.ArchiveSettings(min_revisit_bytes))
    expected = [
        (
            1,
            *content(""),
            *(("response", None) if min_revisit_bytes else ("revisit", 2)),
        )
    ]
    responses = ((2, ""), (3, long_text), (3, long_text), (399, special_text))
    expected += [
        (page_id, *content(html), "response", None) for page_id, html in responses
    ]
    expected += [
        (page_id, *content(special_text), "revisit", 399)
        for page_id in (None, *range(10, 399))
    ]
    assert_rows(
        warc.build_page_index(warc.read_archives(spark, output_dir)).drop("url"),
        expected,
    )


def test_large_archive_is_split_into_byte_ranges_across_tasks(
    spark, data_dir, tmp_path
):
    output_dir = str(tmp_path / "a crawl")
    warc.write_archives(read_table(spark, data_dir, "pages").coalesce(1), output_dir)
    rows = (
        warc.read_archives(spark, output_dir, range_bytes=10_000)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert len({row.path for row in rows}) == 1 and len({row.task for row in rows}) > 4
    assert sorted(row[:-1] for row in rows) == sorted(
        map(tuple, warc.read_archives(spark, output_dir).collect())
    )


def test_reads_archive_larger_than_2_gib(spark, tmp_path):
    padding = 2**31 + 5
    with open(tmp_path / "sparse.warc.zst", "wb") as archive:
        archive.write(
            FRAME + struct.pack("<II", warc_format.SKIPPABLE_FRAME_MAGICS[0], padding)
        )
        archive.seek(padding, io.SEEK_CUR)
        archive.write(FRAME)
    records = warc.read_archives(spark, str(tmp_path)).selectExpr(
        "offset", "string(payload)"
    )
    assert_rows(
        records, [(0, "hello"), (len(FRAME) + 8 + padding, "hello")], tolerance=0
    )


def test_range_reads_with_small_buffer_match_full_read():
    archive = (FRAME + b"junk" * 30 + FRAME * 3 + FRAME[:40]) * 3
    view = FileBytes(pa.BufferReader(archive), window_bytes=16)
    byte_ranges = list(warc_format.split_frame_ranges(view, 300))
    frames = [
        frame
        for byte_range in byte_ranges
        for frame in warc_format.read_archive(view, None, byte_range)
    ]
    assert len(byte_ranges) > 3 and frames == list(
        warc_format.read_archive(archive, None)
    )
    assert sum(frame.record is not None for frame in frames) == 12


def test_empty_table_produces_no_records(spark, tmp_path):
    warc.write_archives(
        create_literal_table(spark, [], PAGES_SCHEMA), str(tmp_path / "out")
    )
    assert warc.build_page_index(
        warc.read_archives(spark, str(tmp_path / "out"))
    ).isEmpty()


def test_reads_uncompressed_dictionary_folded_headers_and_frame_without_content_size():
    dictionary = zstandard.train_dictionary(
        1024, [RECORD + generate_text(20, seed).encode() for seed in range(200)]
    )
    folded_record = RECORD.replace(
        b"WARC/1.1\r\n", b"WARC/1.0\r\nX-Note: one\r\n\ttwo\r\n"
    )
    frame = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    ).compress(folded_record)
    archive = (
        warc_format.skippable_frame(
            warc_format.DICTIONARY_FRAME_MAGIC, dictionary.as_bytes()
        )
        + frame
    )
    (parsed,) = warc_format.read_archive(archive, 10_000)
    assert (parsed.offset, parsed.size, parsed.record.headers["x-note"]) == (
        len(archive) - len(frame),
        len(frame),
        "one two",
    )
    assert read_payloads_or_errors(frame) != [b"hello"]


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (RECORD.replace(b"WARC/1.1", b"WARC/9"), "known version"),
        (RECORD.replace(b"WARC-Date", b"Date"), "warc-date is missing"),
        (RECORD.replace(b"WARC-Target-URI", b"URI"), "warc-target-uri is missing"),
        (RECORD.replace(b"2030-01-02", b"2.1.2030"), "warc-date is malformed"),
        (RECORD.replace(b"Length: 5", b"Length: -5"), "content-length is malformed"),
        (RECORD.replace(b"Length: 5", b"Length: 4"), "Content-Length does not match"),
        (
            RECORD.replace(b"Length: 5", b"Length: 5\r\ncontent-length: 5"),
            "given twice",
        ),
        (RECORD.replace(b"WARC-Type:", b"WARC Type"), "not a field"),
        (RECORD.replace(b"hello", b"jello"), "warc-block-digest does not match"),
        (RECORD * 2, "Content-Length does not match"),
        (RECORD[:30], "does not end"),
        (bytes(20_000), "more than 10000 bytes"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_malformed_record_and_reads_adjacent_records(damaged, complaint):
    before, error, after = read_payloads_or_errors(
        FRAME + zstandard.compress(damaged) + FRAME
    )
    assert before == after == b"hello" and complaint in error


@pytest.mark.parametrize(
    "damaged", [FRAME[:-1] + b"?", FRAME[:40], FRAME[:5], b"junk"], ids=len
)
def test_reader_resyncs_after_corrupt_frame(damaged):
    assert [
        type(result)
        for result in read_payloads_or_errors(FRAME + damaged + FRAME + damaged)
    ] == [bytes, str, bytes, str]


def test_truncated_archive_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes(FRAME + FRAME[:-9])
    permissive_df = warc.read_archives(spark, str(tmp_path), strict=False)
    assert_rows(
        permissive_df.select("offset", "error"),
        [(0, None), (len(FRAME), "the archive ends inside a frame")],
    )
    with pytest.raises(PythonException, match=f"byte {len(FRAME)}: the archive ends"):
        warc.read_archives(spark, str(tmp_path)).collect()
