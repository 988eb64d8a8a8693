"""Word tokenization: encode a batch as word ids without a Python object per word, or hash the words of one text."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from cohortvalue.llm.kernels.arrays import sizes_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


class Words(NamedTuple):
    """The flattened words of a batch of texts. Text ``t`` has words ``offsets[t]:offsets[t + 1]``."""

    ids: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray
    text_index: np.ndarray
    first_bytes: np.ndarray
    byte_lengths: np.ndarray


def split_words(texts: Sequence[bytes], separators: bytes) -> Words:
    """Split texts on the separator bytes and dictionary-encode the words. A word's id is its vocabulary index."""
    delimiter = separators[:1]
    joined = delimiter.join([b"", *texts, b""])
    is_word_byte = np.frombuffer(
        joined.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    word_starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(lengths)),
        pa.py_buffer(joined.translate(None, separators)),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(word_starts), buffers
    ).dictionary_encode()

    text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
    offsets = np.searchsorted(word_starts, text_starts)
    text_index = np.repeat(np.arange(len(texts)), np.diff(offsets))
    relative_starts = word_starts - text_starts[text_index]
    return Words(
        encoded.indices.to_numpy(),
        encoded.dictionary,
        offsets,
        text_index,
        relative_starts,
        lengths,
    )


def word_hashes(content: bytes) -> np.ndarray:
    """Split on ASCII whitespace and return a 64-bit hash per word. Unlike word ids, hashes are stable across tasks."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, content.split()), np.uint64)
