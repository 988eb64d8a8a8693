"""Inverted index shard with exact top-k search, pruned using term presence bitmasks."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortvalue.llm.kernels.arrays import (
    expand_ranges,
    sizes_to_offsets,
    run_start_mask,
)
from cohortvalue.llm.kernels.words import NOT_ALPHANUMERIC, split_words

TERM_BATCH_SIZE = 64
INITIAL_MASK_COUNT = 16
MAX_SCORED_CELLS = 2**20

# Lookup table: row ``b`` holds the bits of byte ``b``, most significant first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.int64
)


class Postings(NamedTuple):
    """Concatenated posting lists. Term ``t`` has ``counts[t]`` entries in ``documents`` (ascending) and ``frequencies``."""

    lengths: np.ndarray
    terms: pa.Array
    counts: np.ndarray
    documents: np.ndarray
    frequencies: np.ndarray


class Saturation(NamedTuple):
    """BM25 term-frequency saturation in integer millionths, for ``n_documents`` with ``n_terms`` tokens in total."""

    n_documents: int
    n_terms: int
    k1_tenths: int
    b_percent: int

    def impacts(
        self, frequencies: np.ndarray, doc_ids: np.ndarray, doc_lengths: np.ndarray
    ) -> np.ndarray:
        """Return each posting's score contribution before term weighting."""
        # Use Python integers because this product overflows 64 bits on a large corpus.
        scaled_lengths = [
            self.b_percent * length * self.n_documents // self.n_terms
            for length in doc_lengths.tolist()
        ]
        length_norms = self.k1_tenths * (
            100 - self.b_percent + np.array(scaled_lengths, np.int64)
        )
        frequencies = frequencies.astype(np.int64)
        return 10**9 * frequencies // (1000 * frequencies + length_norms[doc_ids])


def index_texts(texts: Sequence[bytes]) -> Postings:
    """Build an inverted index of up to 65,536 texts.

    Terms are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased.
    """
    words = split_words([text.lower() for text in texts], NOT_ALPHANUMERIC)
    keys = words.ids.astype(np.int64) << 16 | words.text_index
    keys.sort()
    run_starts = np.flatnonzero(run_start_mask(keys))
    counts = np.bincount(keys[run_starts] >> 16, minlength=len(words.vocabulary))
    frequencies = np.diff(run_starts, append=len(keys)).astype(np.int32)
    return Postings(
        np.diff(words.offsets),
        words.vocabulary,
        counts,
        keys[run_starts].astype(np.uint16),
        frequencies,
    )


class MaskSearch:
    """Top-k search over one shard, using a document bitmap and impact scores for each query term.

    ``rows`` maps each query term to its bitmap row, or to -1 if the term is not in the shard.
    """

    def __init__(
        self, shard: Postings, terms: pa.Array, saturation: Saturation
    ) -> None:
        term_ids = np.flatnonzero(
            pc.is_in(shard.terms, terms).to_numpy(zero_copy_only=False)
        )
        self.rows = (
            pc.index_in(terms, shard.terms.take(term_ids)).fill_null(-1).to_numpy()
        )
        self.n_documents = len(shard.lengths)

        postings = expand_ranges(
            sizes_to_offsets(shard.counts)[term_ids], shard.counts[term_ids]
        )
        term_rows = np.repeat(np.arange(len(term_ids)), shard.counts[term_ids])
        doc_ids = shard.documents[postings]
        self.keys = term_rows * self.n_documents + doc_ids
        self.impacts = saturation.impacts(
            shard.frequencies[postings], doc_ids, shard.lengths
        )
        self.ceilings = np.zeros(len(term_ids), np.int64)
        np.maximum.at(self.ceilings, term_rows, self.impacts)

        bytes_per_row = (self.n_documents + 7) // 8
        bitmaps = np.zeros(len(term_ids) * bytes_per_row, np.uint8)
        np.add.at(
            bitmaps,
            term_rows * bytes_per_row + doc_ids // 8,
            (128 >> doc_ids % 8).astype(np.uint8),
        )
        self.bitmaps = bitmaps.reshape(len(term_ids), bytes_per_row)

    def best(
        self, rows: np.ndarray, weights: np.ndarray, top_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of documents that enter the top k given the current ``top_scores``, best first.

        Masks are evaluated in descending order of their score upper bound, until the bound falls below the k-th best
        score. Ties are broken by lowest document ID, and documents that score 0 are excluded.
        """
        doc_ids, offsets, masks = self._group_by_mask(rows)
        upper_bounds = _maximum_scores(masks, weights * self.ceilings[rows])
        pending = np.flatnonzero(upper_bounds >= max(top_scores.min(), 1))
        pending = pending[np.argsort(-upper_bounds[pending])]
        hits = np.zeros(0, np.intp)
        scores = np.zeros(0, np.int64)
        batch_size = INITIAL_MASK_COUNT
        while len(pending):
            groups = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            candidates = doc_ids[
                expand_ranges(offsets[groups], offsets[groups + 1] - offsets[groups])
            ]
            hits = np.append(hits, candidates)
            scores = np.append(scores, self._scores(rows, weights, candidates))
            threshold = max(np.sort(np.append(scores, top_scores))[-len(top_scores)], 1)
            top_k = np.lexsort((hits, -scores))[
                : min(len(top_scores), np.count_nonzero(scores >= threshold))
            ]
            hits = hits[top_k]
            scores = scores[top_k]
            pending = pending[upper_bounds[pending] >= threshold]
        return hits, scores

    def _group_by_mask(
        self, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return document IDs grouped by presence mask, the group offsets, and each group's mask as a column of bytes."""
        parts = []
        for start in range(0, len(rows), TERM_BATCH_SIZE):
            bitmaps = self.bitmaps[rows[start : start + TERM_BATCH_SIZE]]
            presence = np.zeros((-(-len(bitmaps) // 8) * 8, self.n_documents), np.uint8)
            presence[: len(bitmaps)] = np.unpackbits(
                bitmaps, axis=1, count=self.n_documents
            )
            parts.append(
                sum(presence[bit::8] * np.uint8(128 >> bit) for bit in range(8))
            )
        masks = np.concatenate(parts)
        doc_ids = np.lexsort(masks)
        masks = masks.take(doc_ids, axis=1)
        group_starts = np.flatnonzero(
            np.append(True, (masks[:, 1:] != masks[:, :-1]).any(axis=0))
        )
        return (
            doc_ids,
            np.append(group_starts, self.n_documents),
            masks.take(group_starts, axis=1),
        )

    def _scores(
        self, rows: np.ndarray, weights: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        scores = np.zeros(len(doc_ids), np.int64)
        batch_size = max(1, MAX_SCORED_CELLS // len(doc_ids))
        bits = (128 >> doc_ids % 8).astype(np.uint8)
        for start in range(0, len(rows), batch_size):
            batch = rows[start : start + batch_size]
            term_indices, doc_indices = np.nonzero(
                self.bitmaps[batch[:, None], doc_ids // 8] & bits
            )
            postings = np.searchsorted(
                self.keys, batch[term_indices] * self.n_documents + doc_ids[doc_indices]
            )
            np.add.at(
                scores,
                doc_indices,
                weights[start + term_indices] * self.impacts[postings],
            )
        return scores


def _maximum_scores(masks: np.ndarray, term_bounds: np.ndarray) -> np.ndarray:
    """Compute each mask's score upper bound by summing its terms' bounds, with one table lookup per byte."""
    upper_bounds = np.zeros(masks.shape[1], np.int64)
    for index, byte in enumerate(masks):
        byte_bounds = term_bounds[8 * index : 8 * index + 8]
        upper_bounds += (BYTE_BITS[:, : len(byte_bounds)] @ byte_bounds)[byte]
    return upper_bounds
