"""Slice and search files of any size like ``bytes``, buffering only one window in memory."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.fs

WINDOW_BYTES = 2**20

# URI schemes that support range reads directly from a task.
SEEKABLE_URI = r"^(file|hdfs|s3a?|gs|abfss?):"


class FileBytes:
    """A buffered, random-access view of a file. Slices require a start and a stop; steps are not supported."""

    def __init__(self, file: pa.NativeFile, window_bytes: int = WINDOW_BYTES) -> None:
        self.file = file
        self.size = file.size()
        self.window_bytes = window_bytes
        self.first, self.window = 0, b""

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, byte_range: slice) -> bytes:
        start = min(byte_range.start, self.size)
        stop = min(byte_range.stop, self.size)
        if start < self.first or stop > self.first + len(self.window):
            self.first, self.window = start, self.file.read_at(
                max(stop - start, self.window_bytes), start
            )
        return self.window[start - self.first : stop - self.first]

    def find(self, pattern: bytes, start: int) -> int:
        """Return the offset of the first occurrence of ``pattern`` at or after ``start``, or -1 if not found."""
        for offset in range(start, self.size, self.window_bytes):
            if (
                match_idx := self[
                    offset : offset + self.window_bytes + len(pattern) - 1
                ].find(pattern)
            ) >= 0:
                return offset + match_idx
        return -1


@contextmanager
def open_bytes(uri: str) -> Iterator[FileBytes]:
    """Open a file whose URI matches ``SEEKABLE_URI``."""
    file_system, path = pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
    with file_system.open_input_file(path) as file:
        yield FileBytes(file)
