"""Detect and remove benchmark passages from training documents using one FM-index per shard."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from cohortvalue.llm.frames import (
    nest_rows,
    distribute_to_executors,
    unnest_rows,
    utf8_bytes,
)
from cohortvalue.llm.kernels.arrays import (
    expand_ranges,
    merge_spans,
    sizes_to_offsets,
    remove_spans,
)
from cohortvalue.llm.kernels.fm_index import NO_SYMBOL, FMIndex
from cohortvalue.llm.kernels.words import NOT_ALPHANUMERIC, Words, split_words
from cohortvalue.llm.tasks import (
    make_batch_udf,
    batch_by_size,
    map_records,
    read_distributed_batches,
)

DOCUMENT_END = 1
FIRST_WORD_SYMBOL = 2
PHRASES_SCHEMA = "vocabulary array<binary>, windows binary, offsets binary, owners binary, item_ids array<string>"
FINDINGS_SCHEMA = (
    "struct<n_words: long, n_hit: long, item_ids: array<string>, remainder: binary, "
    "spans: array<struct<first_word: long, stop_word: long, first_byte: long, stop_byte: long>>>"
)


@dataclass(frozen=True)
class SearchSettings:
    """Match window size and per-task memory settings. Only ``window_words`` affects the result.

    A shard holds ``shard_bytes`` of consecutive documents, or a single larger document. Its index samples the position
    of every ``sample_rate``-th word. The benchmark is read in blocks of ``block_bytes`` plus at most one item.
    """

    window_words: int = 10
    shard_bytes: int = 2 * 2**20
    sample_rate: int = 8
    block_bytes: int = 8 * 2**20


class Phrases(NamedTuple):
    """Distinct benchmark windows as word IDs. Window ``w`` occurs in items ``owners[offsets[w]:offsets[w + 1]]``."""

    vocabulary: pa.Array
    windows: np.ndarray
    offsets: np.ndarray
    owners: np.ndarray
    item_ids: pa.Array


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: SearchSettings = SearchSettings(),
    text: str = "text",
) -> DataFrame:
    """Find and remove all word n-grams of ``benchmark`` (``item_id``, ``text``) in the full text of each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item shorter than the
    window size is treated as a single window. Documents are indexed in their existing partitions without a shuffle.
    They are read and indexed once, regardless of benchmark size. Adds these columns:

    - ``n_words``, ``n_hit``, ``contaminated``: the word count, the matched word count, and whether any word matched.
    - ``item_ids``: the distinct IDs of matching items, as sorted strings.
    - ``spans``: the merged matches, as zero-based, end-exclusive word and UTF-8 byte offsets.
    - ``clean_text``: the text with those spans removed.

    Null or empty text in either input has no words and matches nothing; null text stays null. A null item ID is
    treated as an empty string. Duplicate documents get the same result, and duplicate items count once. An empty
    benchmark leaves every document uncontaminated, and an empty corpus produces an empty result.
    """
    search_fn = partial(
        _search_shard,
        files=_distribute_benchmark(benchmark, settings),
        settings=settings,
    )
    nested_df = nest_rows(
        documents,
        text=col(text),
        found=make_batch_udf(search_fn, FINDINGS_SCHEMA, settings.shard_bytes)(
            utf8_bytes(text)
        ),
    )
    result_df = nested_df.select("row", "text", "found.*").withColumns(
        {
            "contaminated": col("n_hit") > 0,
            "clean_text": coalesce(col("remainder").cast("string"), "text"),
        }
    )
    return unnest_rows(
        result_df, "n_words", "n_hit", "contaminated", "item_ids", "spans", "clean_text"
    )


def _distribute_benchmark(benchmark: DataFrame, settings: SearchSettings) -> list[str]:
    """Build one ``Phrases`` row per benchmark block and distribute the rows to executors as files."""
    items = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")), utf8_bytes("text")
    )
    items = items.toDF("item_id", "content").hint("rebalance")
    return distribute_to_executors(
        map_records(
            items, partial(_build_phrase_blocks, settings=settings), PHRASES_SCHEMA
        ),
        rows_per_group=1,
    )


def _build_phrase_blocks(
    items: Iterator[tuple], settings: SearchSettings
) -> Iterator[tuple]:
    for block in batch_by_size(
        items, lambda item: len(item[0]) + len(item[1]) + 16, settings.block_bytes
    ):
        phrases = _build_phrases(*zip(*block), settings.window_words)
        buffers = (values.astype(np.int32).tobytes() for values in phrases[1:4])
        yield phrases.vocabulary.to_pylist(), *buffers, phrases.item_ids.to_pylist()


def _read_distributed_phrases(
    files: Sequence[str], window_words: int
) -> Iterator[Phrases]:
    for block in read_distributed_batches(files, 1):
        vocabulary, *buffers, item_ids = (column[0] for column in block.columns)
        windows, offsets, item_indices = (
            np.frombuffer(values.as_buffer(), np.int32) for values in buffers
        )
        yield Phrases(
            vocabulary.values,
            windows.reshape(-1, window_words),
            offsets,
            item_indices,
            item_ids.values,
        )


def _words(texts: Sequence[bytes]) -> Words:
    return split_words([text.lower() for text in texts], NOT_ALPHANUMERIC)


def _build_phrases(
    item_ids: Sequence[str], contents: Sequence[bytes], window_words: int
) -> Phrases:
    words = _words(contents)
    word_counts = np.diff(words.offsets)
    starts = expand_ranges(
        words.offsets[:-1], np.maximum(word_counts - window_words + 1, word_counts > 0)
    )
    item_indices = words.text_index[starts]
    n_remaining = words.offsets[item_indices + 1] - starts
    columns = [
        np.where(i < n_remaining, words.ids.take(starts + i, mode="clip"), NO_SYMBOL)
        for i in range(window_words)
    ]
    windows, inverse, counts = np.unique(
        np.stack(columns, axis=1), axis=0, return_inverse=True, return_counts=True
    )
    return Phrases(
        words.vocabulary,
        windows,
        sizes_to_offsets(counts),
        item_indices[np.argsort(inverse)],
        pa.array(item_ids),
    )


def _find_occurrences(
    index: FMIndex, words: Words, phrases: Phrases
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word position and window index of each match in a shard, in text order."""
    # Words missing from the shard map to 0. Padding (-1) indexes the appended sentinel.
    shard_word_ids = (
        pc.index_in(phrases.vocabulary, words.vocabulary)
        .fill_null(-FIRST_WORD_SYMBOL)
        .to_numpy()
    )
    patterns = np.append(shard_word_ids + FIRST_WORD_SYMBOL, np.int32(NO_SYMBOL))[
        phrases.windows
    ]
    candidates = np.flatnonzero(patterns.all(axis=1))
    start_rows, counts = index.search(patterns[candidates])

    positions = index.locate(expand_ranges(start_rows, counts))
    positions -= np.searchsorted(
        words.offsets[1:] + np.arange(len(words.offsets) - 1), positions
    )
    order = np.argsort(positions)
    return positions[order], np.repeat(candidates, counts)[order]


def _search_shard(
    texts: Sequence[bytes], files: Sequence[str], settings: SearchSettings
) -> list[tuple]:
    """Index the texts once, then query the index with one benchmark block at a time."""
    words = _words(texts)
    index = FMIndex(
        np.insert(words.ids + FIRST_WORD_SYMBOL, words.offsets[1:], DOCUMENT_END),
        settings.sample_rate,
    )
    max_match_lengths = np.zeros(len(words.ids), np.int64)
    item_ids_by_doc = defaultdict(set)
    for phrases in _read_distributed_phrases(files, settings.window_words):
        positions, window_indices = _find_occurrences(index, words, phrases)
        np.maximum.at(
            max_match_lengths,
            positions,
            (phrases.windows[window_indices] != NO_SYMBOL).sum(axis=1),
        )
        bounds = np.searchsorted(positions, words.offsets)
        for doc_idx in np.flatnonzero(np.diff(bounds)):
            item_ids_by_doc[doc_idx].update(
                _get_matching_item_ids(
                    window_indices[bounds[doc_idx] : bounds[doc_idx + 1]], phrases
                )
            )

    results = [
        (n_words, 0, [], None, []) for n_words in np.diff(words.offsets).tolist()
    ]
    for doc_idx, item_ids in item_ids_by_doc.items():
        doc_slice = slice(*words.offsets[doc_idx : doc_idx + 2])
        starts = np.flatnonzero(max_match_lengths[doc_slice])
        starts, stops = merge_spans(
            starts, starts + max_match_lengths[doc_slice][starts]
        )
        start_bytes = words.first_bytes[doc_slice][starts]
        stop_bytes = (
            words.first_bytes[doc_slice][stops - 1]
            + words.byte_lengths[doc_slice][stops - 1]
        )
        clean_text = remove_spans(texts[doc_idx], start_bytes, stop_bytes)
        spans = list(zip(starts, stops, start_bytes, stop_bytes))
        results[doc_idx] = (
            doc_slice.stop - doc_slice.start,
            (stops - starts).sum(),
            sorted(item_ids),
            clean_text,
            spans,
        )
    return results


def _get_matching_item_ids(window_indices: np.ndarray, phrases: Phrases) -> list[str]:
    window_indices = np.unique(window_indices)
    starts = phrases.offsets[window_indices]
    item_indices = phrases.owners[
        expand_ranges(starts, phrases.offsets[window_indices + 1] - starts)
    ]
    return phrases.item_ids.take(np.unique(item_indices)).to_pylist()
