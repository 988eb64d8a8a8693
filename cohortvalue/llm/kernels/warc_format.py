"""Read and write WARC 1.1 Zstandard archives: a dictionary in a leading skippable frame, then one frame per record."""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress
from typing import NamedTuple

import zstandard

from cohortvalue.llm.kernels.file_bytes import FileBytes

# Zstandard frame magic numbers, and the header fields and record types defined by the WARC specification.
RECORD_FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_FRAME_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
TYPES_WITH_TARGET = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)

BLANK_LINE = b"\r\n\r\n"
HEADER_FIELD_PATTERN = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):([^\r\n]*)")
LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
RUN_LENGTH_BLOCK = 1

Archive = bytes | FileBytes


class WarcError(ValueError):
    """Raised when part of an archive is malformed."""


class Record(NamedTuple):
    """A parsed WARC record: headers keyed by lowercase name, and the content block without any HTTP header."""

    headers: dict[str, str]
    payload: bytes


class Frame(NamedTuple):
    """A byte span of an archive, with either its parsed record or an error message."""

    offset: int
    size: int
    record: Record | None
    error: str | None


class ByteRange(NamedTuple):
    """A frame-aligned byte range, with the offset of the earlier dictionary frame it depends on, if any."""

    first: int
    stop: int
    dictionary_at: int | None


def sha1_label(content: bytes) -> str:
    """Return the SHA-1 digest in WARC header format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block's length and digest to the headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": sha1_label(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        [VERSIONS[-1], *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header_text.encode(), BLANK_LINE, block, BLANK_LINE])


def skippable_frame(magic: int, content: bytes = b"") -> bytes:
    """Build a skippable frame, which standard Zstandard decoders ignore."""
    return struct.pack("<II", magic, len(content)) + content


def start_archive(
    samples: Sequence[bytes], dictionary_bytes: int, level: int
) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Return an archive's dictionary frame and record compressor. With too few samples, no dictionary is used."""
    try:
        dictionary = zstandard.train_dictionary(
            dictionary_bytes, list(samples), k=256, d=8, f=16, level=level
        )
    except zstandard.ZstdError:
        return b"", zstandard.ZstdCompressor(level, write_checksum=True)
    dictionary_frame = skippable_frame(
        DICTIONARY_FRAME_MAGIC, zstandard.compress(dictionary.as_bytes(), level)
    )
    return dictionary_frame, zstandard.ZstdCompressor(
        level, dictionary, write_checksum=True
    )


def parse_record(content: bytes) -> Record:
    """Parse exactly one record, validating its version, header fields, length, terminator and digests."""
    raw_headers, separator, body = content.partition(BLANK_LINE)
    if not separator:
        raise WarcError("the header does not end")
    headers = _parse_headers(raw_headers)
    length = int(headers["content-length"])
    if body[length:] != BLANK_LINE:
        raise WarcError("Content-Length does not match the frame")
    block = body[:length]
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block

    _check_digest(headers, "warc-block-digest", block)
    is_partial = (
        headers["warc-type"] == "revisit"
        or "warc-truncated" in headers
        or "warc-segment-number" in headers
    )
    if not is_partial:
        _check_digest(headers, "warc-payload-digest", payload)
    return Record(headers, payload)


def split_frame_ranges(archive: Archive, range_bytes: int) -> Iterator[ByteRange]:
    """Split an archive at record boundaries into ranges of about ``range_bytes``, parsing only the frames' headers."""
    start = offset = 0
    dictionary_offset = range_dictionary_offset = None
    while offset < len(archive):
        magic = _read_uint_le(archive, offset, 4)
        if magic == RECORD_FRAME_MAGIC and offset - start >= range_bytes:
            yield ByteRange(start, offset, range_dictionary_offset)
            start = offset
            range_dictionary_offset = dictionary_offset
        try:
            frame_end = _find_frame_end(archive, offset)
            dictionary_offset = (
                offset if magic == DICTIONARY_FRAME_MAGIC else dictionary_offset
            )
        except (WarcError, zstandard.ZstdError):
            frame_end = _find_next_frame(archive, offset, magic)
        offset = frame_end
    yield ByteRange(start, offset, range_dictionary_offset)


def read_archive(
    archive: Archive, max_record_bytes: int | None, split: ByteRange | None = None
) -> Iterator[Frame]:
    """Decode an archive, or one ``split`` of it, frame by frame. Report corrupt frames and resume at the next one."""
    offset, end, dictionary_offset = split or (0, len(archive), None)
    decompressor = zstandard.ZstdDecompressor()
    if dictionary_offset is not None:
        # A corrupt dictionary is reported by the split that contains it.
        with suppress(WarcError, zstandard.ZstdError):
            content = archive[
                dictionary_offset + 8 : _find_frame_end(archive, dictionary_offset)
            ]
            decompressor = _create_dict_decompressor(content, max_record_bytes)
    while offset < end:
        magic = _read_uint_le(archive, offset, 4)
        frame_end = None
        try:
            frame_end = _find_frame_end(archive, offset)
            if magic == RECORD_FRAME_MAGIC:
                record = parse_record(
                    _decompress(
                        decompressor, archive[offset:frame_end], max_record_bytes
                    )
                )
                yield Frame(offset, frame_end - offset, record, None)
            elif magic == DICTIONARY_FRAME_MAGIC:
                decompressor = _create_dict_decompressor(
                    archive[offset + 8 : frame_end], max_record_bytes
                )
        except (WarcError, zstandard.ZstdError) as error:
            if frame_end is None or isinstance(error, zstandard.ZstdError):
                frame_end = _find_next_frame(archive, offset, magic)
            yield Frame(offset, frame_end - offset, None, str(error))
        offset = frame_end


def _read_uint_le(archive: Archive, offset: int, size: int) -> int:
    return int.from_bytes(archive[offset : offset + size], "little")


def _find_frame_end(archive: Archive, offset: int) -> int:
    """Compute a frame's end offset from the sizes in its frame header and block headers."""
    magic = _read_uint_le(archive, offset, 4)
    if magic in SKIPPABLE_FRAME_MAGICS:
        end = offset + 8 + _read_uint_le(archive, offset + 4, 4)
    elif magic == RECORD_FRAME_MAGIC:
        frame_header = archive[offset : offset + 18]
        end = offset + zstandard.frame_header_size(frame_header)
        is_last = False
        while not is_last and end <= len(archive):
            block_header = _read_uint_le(archive, end, 3)
            is_last = block_header & 1
            block_type = block_header >> 1 & 3
            block_size = block_header >> 3
            end += 3 + (1 if block_type == RUN_LENGTH_BLOCK else block_size)
        end += 4 * zstandard.get_frame_parameters(frame_header).has_checksum
    else:
        raise WarcError("no Zstandard frame starts here")
    if end > len(archive):
        raise WarcError("the archive ends inside a frame")
    return end


def _find_next_frame(archive: Archive, offset: int, magic: int) -> int:
    """Find the next candidate record frame, skipping a compressed dictionary, which has the same magic number."""
    next_offset = archive.find(
        zstandard.FRAME_HEADER, offset + (9 if magic == DICTIONARY_FRAME_MAGIC else 1)
    )
    return len(archive) if next_offset < 0 else next_offset


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int | None
) -> bytes:
    if max_bytes is None:
        return decompressor.decompressobj().decompress(frame)
    if zstandard.frame_content_size(frame) > max_bytes:
        raise WarcError(f"the frame holds more than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _create_dict_decompressor(
    content: bytes, max_bytes: int | None
) -> zstandard.ZstdDecompressor:
    if content.startswith(zstandard.FRAME_HEADER):
        content = _decompress(zstandard.ZstdDecompressor(), content, max_bytes)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    version, *lines = LINE_FOLD_PATTERN.sub(
        " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    if version not in VERSIONS:
        raise WarcError("the record does not start with a known version")
    headers: dict[str, str] = {}
    for line in lines:
        if not (field := HEADER_FIELD_PATTERN.fullmatch(line)):
            raise WarcError("a header line is not a field")
        name = field[1].lower()
        value = field[2].strip(" \t")
        if name in headers and name in MANDATORY_FIELDS:
            raise WarcError(f"{name} is given twice")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value

    record_type = headers.get("warc-type")
    required = {
        "warc-target-uri": record_type in TYPES_WITH_TARGET,
        "warc-profile": record_type == "revisit",
    }
    for name in (*MANDATORY_FIELDS, *filter(required.get, required)):
        if not headers.get(name):
            raise WarcError(f"{name} is missing")
    for name, pattern in (
        ("content-length", CONTENT_LENGTH_PATTERN),
        ("warc-date", DATE_PATTERN),
    ):
        if not pattern.fullmatch(headers[name]):
            raise WarcError(f"{name} is malformed")
    return headers


def _check_digest(headers: Mapping[str, str], field: str, content: bytes) -> None:
    """Verify a Base32 or hex digest. Missing digests and unknown algorithms are skipped."""
    algorithm, _, expected = headers.get(field, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        ):
            raise WarcError(f"{field} does not match")
