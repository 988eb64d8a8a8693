"""Remove long duplicate byte substrings from a corpus, using suffix arrays built from a prefix-free parse.

A global suffix sort would shuffle many times the corpus size, and only adjacent suffixes that share a full window of
``min_bytes`` matter. Suffixes are therefore partitioned into buckets that colocate identical windows:

1. A window's *anchor* (minimizer) is the minimum rolling hash of its fixed-length substrings. Identical windows share
   an anchor and adjacent windows usually do, so a text splits into a few *excerpts*: runs of windows with one anchor.
2. An anchor that occurs only once in the corpus cannot be part of a repeat, so its excerpts are filtered out. The
   remaining excerpts are deduplicated and counted.
3. Each bucket of excerpts is parsed into phrases, and its windows are sorted using the suffix arrays of the dictionary
   and the parse. A window is a repeat if it equals a neighbour in sort order or its excerpt has duplicates.
4. A skewed anchor with too many distinct excerpts, such as the boundary of a passage quoted by a third of all
   documents, would overload one task. Its excerpts restart at step 1 with a longer anchor, up to the full window.

Anchors are only used for partitioning, so hash collisions affect performance but not the result.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    expr,
    get,
    inline,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    xxhash64,
)

from cohortvalue.functions.frames import stack
from cohortvalue.functions.numeric import null_to_zero
from cohortvalue.llm.frames import (
    HOT_KEY_ROWS,
    nest_rows,
    prefilter_by_keys,
    join_summary,
    split_by_summary,
    materialize_to_storage,
    unnest_rows,
    utf8_bytes,
)
from cohortvalue.llm.kernels import prefix_free
from cohortvalue.llm.kernels.arrays import (
    expand_ranges,
    merge_spans,
    sizes_to_offsets,
    run_start_mask,
    remove_spans,
)
from cohortvalue.llm.kernels.words import word_hashes
from cohortvalue.llm.tasks import batch_by_size, map_records, make_row_udf
from cohortvalue.operators.joins import Lookup, skew_join
from cohortvalue.runtime import checkpoint

HASH_BATCH_WINDOWS = 2**17
MAX_EXCERPT_WINDOWS = 1024
BUCKET_BYTES = 2**18
BYTES_PER_WORD = 6
SPANS_SCHEMA = "array<struct<first: long, stop: long>>"
EXCERPTS_SCHEMA = "array<struct<first: int, size: int, anchor: long, recurs: boolean>>"


@dataclass(frozen=True)
class RepeatSettings:
    """Minimum length of repeats to remove (``min_bytes``) and, optionally, of passages to report (``min_words``).

    The other settings only affect performance. About one in ``trigger_modulus`` substrings of length ``trigger_bytes``
    ends a phrase. Anchors with more than ``max_excerpts`` distinct excerpts are split further.
    """

    min_bytes: int = 400
    trigger_bytes: int = 10
    trigger_modulus: int = 48
    max_excerpts: int = 256
    min_words: int | None = None


@dataclass(frozen=True)
class _Search:
    """Parameters for finding repeated runs of ``window`` symbols. ``transcribe`` converts row content to symbols."""

    window: int
    transcribe: Callable[[bytes], np.ndarray]
    symbol_type: type
    trigger_length: int
    trigger_modulus: int
    max_excerpts: int

    @classmethod
    def for_bytes(cls, settings: RepeatSettings) -> "_Search":
        trigger_params = settings.trigger_bytes, settings.trigger_modulus
        return cls(
            settings.min_bytes,
            _byte_symbols,
            np.uint8,
            *trigger_params,
            settings.max_excerpts,
        )

    @classmethod
    def for_words(cls, settings: RepeatSettings) -> "_Search":
        trigger_params = (
            math.ceil(size / BYTES_PER_WORD)
            for size in (settings.trigger_bytes, settings.trigger_modulus)
        )
        return cls(
            settings.min_words,
            _word_symbols,
            np.uint32,
            *trigger_params,
            settings.max_excerpts,
        )

    def in_excerpts(self) -> "_Search":
        """Return a copy for searching excerpts, whose content is already encoded as symbols."""
        return replace(self, transcribe=partial(np.frombuffer, dtype=self.symbol_type))


def remove_repeats(
    documents: DataFrame,
    settings: RepeatSettings = RepeatSettings(),
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Remove every byte covered by a window of ``min_bytes`` that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes. Windows never cross document boundaries, but occurrences may be in the same
    document and may overlap. All occurrences are removed. Repeats are detected on the original input only.

    - ``n_bytes``, ``n_removed``: the original text size and the number of bytes removed.
    - ``spans``: the maximal removed ranges, as zero-based, end-exclusive byte offsets.
    - ``kept_bytes``: the remaining content, replacing the text column. Binary, because a span can split a character.
    - ``n_passage_words`` (only with ``min_words``): the number of words in repeated runs of at least that length.
      Fifty short words take less than 400 bytes, so this reveals shared passages that are not removed. It uses the
      same search, on 32-bit hashes of whitespace-delimited words instead of bytes.

    Null text is treated as empty, and texts shorter than a window are unchanged. Very long texts are searched in
    excerpts, but a single task loads the full text to slice it. Duplicate rows count as repeats and lose their text.
    IDs only distribute the work and may be null or non-unique. Empty input produces empty output.
    """
    content = utf8_bytes(text)
    key = _digest(
        concat(utf8_bytes(xxhash64(doc_id).cast("string")), lit(b":"), content)
    )
    rows = nest_rows(documents, key=key, content=content)
    texts = rows.select("key", "content", lit(1).cast("long").alias("n_rows"))

    def find_spans(search: _Search) -> DataFrame:
        eligible_texts = texts.filter(length("content") >= search.window)
        return checkpoint(
            _find_repeated_spans(eligible_texts, search, max(1, search.window // 4))
        )

    compressed = rows.select(
        col("row").dropFields(text).alias("row"), "key", _compress("content")
    )
    joined = compressed.join(find_spans(_Search.for_bytes(settings)), "key", "left")
    passage_cols = []
    if settings.min_words:
        n_words = expr(
            "aggregate(spans, 0L, (so_far, span) -> so_far + span.stop - span.first) AS n_words"
        )
        joined = joined.join(
            find_spans(_Search.for_words(settings)).select("key", n_words),
            "key",
            "left",
        )
        passage_cols = [null_to_zero("n_words").alias("n_passage_words")]
    remove_spans_udf = make_row_udf(
        _remove_spans,
        f"n_bytes long, n_removed long, spans {SPANS_SCHEMA}, kept_bytes binary",
    )
    results = joined.withColumn("cut", remove_spans_udf("packed", "spans")).select(
        "row", "cut.*", *passage_cols
    )
    return unnest_rows(results, *results.columns[1:])


def _digest(content: Column | str) -> Column:
    return substring(unhex(sha2(content, 256)), 1, 16)


def _compress(content: str) -> Column:
    """Compress full texts with Zstandard before a shuffle, which shrinks them far more than the shuffle codec does."""
    return make_row_udf(partial(zstandard.compress, level=1), "binary")(content).alias(
        "packed"
    )


def _find_repeated_spans(
    texts: DataFrame, search: _Search, anchor_length: int
) -> DataFrame:
    """Return ``spans`` for each text with repeats. Expects ``key``, ``content`` and ``n_rows`` (occurrence count)."""
    excerpts = materialize_to_storage(
        _find_shared_excerpts(texts, search, anchor_length)
    )
    if anchor_length == search.window or not (
        skewed_anchors := _find_skewed_anchors(excerpts, search.max_excerpts)
    ):
        excerpt_spans = _sort_buckets(_deduplicate_by_anchor(excerpts), search)
    else:
        skewed, non_skewed = split_by_summary(excerpts, skewed_anchors, "anchor")
        next_length = search.window - (search.window - anchor_length) // 8
        refined = skewed.groupBy(col("digest").alias("key"), "content")
        refined = _find_repeated_spans(
            materialize_to_storage(refined.agg(F.sum("copies").alias("n_rows"))),
            search.in_excerpts(),
            next_length,
        )
        excerpt_spans = _sort_buckets(_deduplicate_by_anchor(non_skewed), search).union(
            refined
        )
    occurrences = excerpts.select("key", "offset", "digest")
    joined = skew_join(
        occurrences, checkpoint(excerpt_spans), ["digest"], pairs_per_tile=HOT_KEY_ROWS
    )
    absolute_span = struct(
        *((col(bound) + col("offset")).alias(bound) for bound in ("first", "stop"))
    )
    spans = joined.select("key", "offset", inline("spans"))
    return _merge_spans_by_key(
        spans.groupBy("key").agg(collect_set(absolute_span).alias("spans"))
    )


def _find_skewed_anchors(excerpts: DataFrame, max_excerpts: int) -> Lookup | None:
    """Return anchors with more than ``max_excerpts`` distinct excerpts and their counts, or None if there are none."""
    anchor_counts = excerpts.groupBy("anchor").agg(
        count_distinct("digest").alias("variety"), count("*").alias("n_rows")
    )
    skewed_anchors = Lookup.of(anchor_counts.filter(col("variety") > max_excerpts))
    return None if skewed_anchors.table.isEmpty() else skewed_anchors


def _merge_spans_by_key(df: DataFrame) -> DataFrame:
    """Merge ``spans`` per key. With starts and stops sorted separately, a start past the previous stop marks a gap."""
    bounds = df.select(
        "key",
        sort_array("spans.first").alias("firsts"),
        sort_array("spans.stop").alias("stops"),
    )
    starts = F.filter(
        "firsts", lambda start, i: ~(start <= get("stops", i - 1)).eqNullSafe(True)
    )
    stops = F.filter(
        "stops", lambda stop, i: ~(stop >= get("firsts", i + 1)).eqNullSafe(True)
    )
    return bounds.select(
        "key", arrays_zip(starts, stops).cast(SPANS_SCHEMA).alias("spans")
    )


def _find_shared_excerpts(
    texts: DataFrame, search: _Search, anchor_length: int
) -> DataFrame:
    """Return excerpts whose anchor occurs more than once. Anchors are counted before any text is shuffled."""
    locate_udf = make_row_udf(
        partial(_locate_excerpts, search=search, anchor_length=anchor_length),
        EXCERPTS_SCHEMA,
    )
    located = materialize_to_storage(
        texts.select(
            "key",
            col("n_rows").alias("copies"),
            locate_udf("content").alias("excerpts"),
        )
    )
    occurrences = located.select("key", "copies", inline("excerpts"))
    anchor_counts = occurrences.groupBy("anchor").agg(
        F.sum(col("copies") + col("recurs").cast("long")).alias("n_rows")
    )
    shared = join_summary(
        occurrences, checkpoint(anchor_counts.filter("n_rows > 1")), "anchor"
    )
    sorted_ranges = sort_array(collect_set(struct("first", "size", "anchor")))
    ranges_by_key = checkpoint(shared.groupBy("key").agg(sorted_ranges.alias("wanted")))
    excerpts = map_records(
        prefilter_by_keys(texts, ranges_by_key.select("key"))
        .select("key", "n_rows", _compress("content"))
        .join(ranges_by_key, "key"),
        partial(_extract_excerpts, search=search),
        "key binary, copies long, offset int, anchor long, content binary",
    )
    return excerpts.withColumn("digest", _digest("content"))


def _deduplicate_by_anchor(excerpts: DataFrame) -> DataFrame:
    """Deduplicate excerpts of non-skewed anchors and add ``has_copies``, keeping each anchor's rows contiguous.

    Duplicates are counted by digest alone, so the content is shuffled only once and never joined.
    """
    duplicates = (
        excerpts.groupBy("anchor", "digest")
        .agg(F.sum("copies").alias("n_rows"))
        .filter("n_rows > 1")
    )
    contents = excerpts.select("anchor", struct("digest", "content").alias("excerpt"))
    grouped = stack(
        [contents, duplicates.select("anchor", col("digest").alias("copied"))]
    ).groupBy("anchor")
    aggregated = grouped.agg(
        collect_set("excerpt").alias("excerpts"), collect_list("copied").alias("copied")
    )
    exploded = aggregated.select("anchor", "copied", inline("excerpts"))
    return exploded.selectExpr(
        "anchor",
        "digest",
        "content",
        "array_contains(copied, digest) IS TRUE AS has_copies",
    )


def _sort_buckets(excerpts: DataFrame, search: _Search) -> DataFrame:
    return map_records(
        excerpts,
        partial(_find_duplicate_spans, search=search),
        f"digest binary, spans {SPANS_SCHEMA}",
    )


def _byte_symbols(content: bytes) -> np.ndarray:
    return np.frombuffer(content, np.uint8)


def _word_symbols(content: bytes) -> np.ndarray:
    return word_hashes(content).astype(np.uint32)


def _locate_excerpts(
    content: bytes, search: _Search, anchor_length: int
) -> list[tuple]:
    """Return each excerpt's offset, size and anchor, and whether the anchor ``recurs`` in the same chunk of text."""
    symbols = search.transcribe(content)
    hashes_per_window = search.window - anchor_length + 1
    excerpts = []
    for chunk_start in range(0, len(symbols) - search.window + 1, HASH_BATCH_WINDOWS):
        chunk = symbols[
            chunk_start : chunk_start + HASH_BATCH_WINDOWS + search.window - 1
        ]
        hashes = prefix_free.rolling_hashes(chunk, anchor_length).view(np.int64)
        anchors = _sliding_minimum(hashes, hashes_per_window)
        run_starts = np.flatnonzero(run_start_mask(anchors))
        anchors, run_stops = anchors[run_starts], [
            *run_starts[1:].tolist(),
            len(anchors),
        ]
        hashes = np.sort(hashes)
        recurring = (
            hashes.searchsorted(anchors, "right") - hashes.searchsorted(anchors) > 1
        )
        excerpts += [
            (
                chunk_start + start,
                min(run_stop - start, MAX_EXCERPT_WINDOWS) + search.window - 1,
                anchor,
                recurs,
            )
            for run_start, run_stop, anchor, recurs in zip(
                run_starts.tolist(), run_stops, anchors.tolist(), recurring.tolist()
            )
            for start in range(run_start, run_stop, MAX_EXCERPT_WINDOWS)
        ]
    return excerpts


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _extract_excerpts(texts: Iterator[tuple], search: _Search) -> Iterator[tuple]:
    for key, n_copies, compressed, excerpt_ranges in texts:
        symbols = search.transcribe(zstandard.decompress(compressed))
        for start, size, anchor in map(dict.values, excerpt_ranges):
            yield key, n_copies, start, anchor, symbols[start : start + size].tobytes()


def _find_duplicate_spans(
    excerpts: Iterator[tuple], search: _Search
) -> Iterator[tuple]:
    """Batch whole anchor groups into buckets and yield the digest and spans of each excerpt with repeats."""
    anchor_groups = (list(group) for _, group in groupby(excerpts, itemgetter(0)))
    for bucket in batch_by_size(
        anchor_groups,
        lambda group: sum(len(content) for _, _, content, _ in group),
        BUCKET_BYTES,
    ):
        _, digests, contents, has_duplicates = zip(*chain.from_iterable(bucket))
        for excerpt_index, spans in groupby(
            _find_bucket_spans(contents, np.array(has_duplicates), search),
            itemgetter(0),
        ):
            yield digests[excerpt_index], [span[1:] for span in spans]


def _find_bucket_spans(
    contents: tuple[bytes, ...], has_duplicates: np.ndarray, search: _Search
) -> Iterator[tuple]:
    """Return the excerpt index and the start and stop symbol offsets of each repeated span in a bucket."""
    # A separator symbol, excluded from every window, prevents spans of adjacent excerpts from merging.
    separator = search.symbol_type(0).tobytes()
    symbols = np.frombuffer(separator.join(contents), search.symbol_type)
    offsets = sizes_to_offsets(
        [len(content) // len(separator) + 1 for content in contents]
    )
    window_counts = np.diff(offsets) - search.window
    window_starts = expand_ranges(offsets[:-1], window_counts)

    parsed = prefix_free.prefix_free_parse(
        symbols, search.trigger_length, search.trigger_modulus
    )
    match_starts = prefix_free.find_repeated_suffixes(
        symbols, prefix_free.sort_corpus_suffixes(parsed, window_starts), search.window
    )
    repeat_starts = np.concatenate(
        [match_starts, window_starts[np.repeat(has_duplicates, window_counts)]]
    )

    starts, stops = merge_spans(repeat_starts, repeat_starts + search.window)
    excerpt_indices = np.searchsorted(offsets, starts, side="right") - 1
    return zip(
        excerpt_indices.tolist(),
        (starts - offsets[excerpt_indices]).tolist(),
        (stops - offsets[excerpt_indices]).tolist(),
    )


def _remove_spans(packed: bytes, spans: list[dict] | None) -> tuple:
    content = zstandard.decompress(packed)
    if not spans:
        return len(content), 0, [], content
    starts, stops = merge_spans(
        *np.array([(span["first"], span["stop"]) for span in spans]).T
    )
    kept_bytes = remove_spans(content, starts, stops)
    return (
        len(content),
        len(content) - len(kept_bytes),
        list(zip(starts.tolist(), stops.tolist())),
        kept_bytes,
    )
