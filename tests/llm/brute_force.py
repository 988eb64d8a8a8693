"""Brute-force reference implementations of the operators, written for clarity rather than speed."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations

import xxhash

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_for_search(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def windows(items: Sequence, length: int) -> list:
    return [items[start : start + length] for start in range(len(items) - length + 1)]


def find_repeated_word_positions(text: str | None, length: int) -> set[int]:
    """Return the positions of words covered by n-grams that occur more than once in the text."""
    ngrams = windows(tuple(words(text)), length)
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(length)
    }


def repeat_removal(
    texts: Iterable[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Remove repeated byte windows and return the removed spans and remaining bytes for each text."""
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(window) for content in contents for window in windows(content, length)
    )
    results = []
    for content in contents:
        removal_mask = bytearray(len(content))
        for start, window in enumerate(windows(content, length)):
            if counts[hash(window)] > 1:
                removal_mask[start : start + length] = b"x" * length
        spans = [run.span() for run in re.finditer(b"x+", removal_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(content, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def count_repeated_passage_words(texts: Iterable[str | None], length: int) -> list[int]:
    """Count the words in each text covered by n-grams that occur more than once in the corpus."""
    hashes_by_text = [
        list(map(hash, windows(tuple(words(text)), length))) for text in texts
    ]
    counts = Counter(ngram for hashes in hashes_by_text for ngram in hashes)
    return [
        len(
            {
                start + offset
                for start, ngram in enumerate(hashes)
                if counts[ngram] > 1
                for offset in range(length)
            }
        )
        for hashes in hashes_by_text
    ]


def measure_contamination(
    texts: Iterable[str | None], items: Iterable[tuple], length: int
) -> list[tuple[int, int, list[str]]]:
    """Return the word count, contaminated word count and matching benchmark item IDs for each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        item_tokens = tuple(tokenize_for_search(text))
        for ngram in (
            windows(item_tokens, min(length, len(item_tokens))) if item_tokens else []
        ):
            item_ids_by_ngram[ngram].add("" if item_id is None else str(item_id))
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    results = []
    for text in texts:
        doc_tokens = tuple(tokenize_for_search(text))
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start, ngram in enumerate(windows(doc_tokens, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids.update(item_ids_by_ngram[ngram])
        results.append((len(doc_tokens), len(matched_positions), sorted(matched_ids)))
    return results


def simhash(text: str | None) -> int:
    tokens = words((text or "").translate(ASCII_LOWER))
    shingles = windows(tokens, min(4, len(tokens))) if tokens else []
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def group_by_simhash(fingerprints: dict[int, int], max_distance: int) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = (
        pair
        for pair in pairs
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= max_distance
    )
    return find_connected_components(fingerprints, edges)


def compute_capped_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    """Allocate the budget by weight, capping sources and redistributing the rest until none exceeds ``max_epochs``."""
    capped = {}
    while len(capped) < len(sizes):
        uncapped = [source for source in sizes if source not in capped]
        scale = (budget * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = [
            source
            for source in uncapped
            if scale * weights[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= {source: max_epochs * sizes[source] for source in over_cap}
    return capped


def shingles(text: str | None, length: int) -> set[tuple[str, ...]]:
    tokens = tuple(words((text or "").translate(ASCII_LOWER)))
    return set(windows(tokens, min(length, len(tokens)))) if tokens else set()


def find_jaccard_pairs(
    sets: Sequence[set], min_percent: int
) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity, keyed by index pair, of sets that are at least ``min_percent`` percent similar."""
    sizes = {
        (a, b): (len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    }
    return {
        pair: overlap / union
        for pair, (overlap, union) in sizes.items()
        if 100 * overlap >= min_percent * union > 0
    }


def group_conversations(rows: Iterable[Iterable]) -> dict[int, tuple]:
    """Return the (role, text) pairs of each conversation in turn order."""
    turns_by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_id[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    return {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in turns_by_id.items()
        if conv_id is not None
    }


def build_trie(conversations: dict[int, tuple]) -> list[tuple]:
    """Return one summary row per conversation prefix.

    Each row holds the smallest conversation ID, the depth, the parent's smallest conversation ID, the conversation,
    child and leaf counts, the characters saved in the subtree, and a SHA-256 digest of the IDs of the conversations
    that end at the prefix.
    """
    ids_by_prefix, rows = defaultdict(list), []
    for conv_id in sorted(conversations):
        for depth in range(len(conversations[conv_id]) + 1):
            ids_by_prefix[conversations[conv_id][:depth]].append(conv_id)
    n_children = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    for prefix, ids in ids_by_prefix.items():
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        n_leaves = sum(not n_children[node] for node in subtree)
        saved_chars = sum(
            (len(ids_by_prefix[node]) - 1) * len(node[-1][1])
            for node in subtree
            if node
        )
        ends_sha256 = hashlib.sha256(
            ",".join(str(cid) for cid in ids if conversations[cid] == prefix).encode()
        ).hexdigest()
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        rows.append(
            (
                ids[0],
                len(prefix),
                parent_id,
                len(ids),
                n_children[prefix],
                n_leaves,
                saved_chars,
                ends_sha256,
            )
        )
    return rows


def rank_documents(
    documents: Sequence[tuple],
    items: Iterable[tuple],
    count: int,
    k1: int = 8,
    b: int = 75,
) -> list[tuple]:
    """Return (item ID, rank, document ID, score) for each item's top ``count`` documents by BM25 score."""
    term_freqs = {
        doc_id: Counter(tokenize_for_search(text))
        for doc_id, text in documents
        if tokenize_for_search(text)
    }
    n_terms = sum(tf.total() for tf in term_freqs.values())
    doc_freqs = Counter(term for tf in term_freqs.values() for term in tf)

    def compute_bm25(tf: Counter, query: list[str]) -> int:
        length_norm = k1 * (100 - b + b * tf.total() * len(term_freqs) // n_terms)
        idfs = (
            math.floor(
                1000 * math.log((2 * len(term_freqs) + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in query
        )
        return sum(
            idf * (10**9 * tf[term] // (1000 * tf[term] + length_norm))
            for term, idf in zip(query, idfs)
        )

    rows = []
    for item_id, query in (
        (item_id, tokenize_for_search(text)) for item_id, text in items
    ):
        top_docs = sorted(
            (-compute_bm25(tf, query), doc_id) for doc_id, tf in term_freqs.items()
        )[:count]
        rows += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_docs, 1)
            if neg_score
        ]
    return rows
