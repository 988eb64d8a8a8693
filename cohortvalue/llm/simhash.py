"""Near-duplicate groups from SimHash fingerprints (Charikar 2002), matched through deletion-variant signatures.

Two fingerprints that differ in at most ``k`` bits, cut into ``k // 2 + 1`` segments, differ in at most one bit of some
segment. Each segment is therefore indexed once per bit, with that bit as a wildcard. Close fingerprints share one of
these 64 signatures, so an equality join finds every link, and counting the differing bits verifies it.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
)

from cohortvalue.errors import InputError
from cohortvalue.functions.numeric import hash_bucket
from cohortvalue.llm.components import connected_components
from cohortvalue.llm.frames import (
    MAX_SUMMARY_BYTES,
    nest_rows,
    join_summary,
    shuffle_join,
    split_by_summary,
    materialize_to_storage,
    unnest_rows,
    utf8_bytes,
)
from cohortvalue.llm.kernels.arrays import bounded_slices, expand_ranges
from cohortvalue.llm.tasks import make_row_udf, split_batches
from cohortvalue.operators.joins import Lookup
from cohortvalue.runtime import checkpoint, get_partition_count

BITS = 64
WILDCARD_BITS = 6
SHINGLE_BATCH_SIZE = 2**15
PAIR_BATCH_SIZE = 2**18
MAX_JOINED_FINGERPRINTS = 16
FINGERPRINTS_PER_CELL = 1024
TILE_BATCH_SIZE = 256
TILE_SPACING = 0x5851F42D4C957F2D
EDGE_SCHEMA = "fingerprint long, linked long"


def with_fingerprints(
    documents: DataFrame, shingle_words: int = 4, seed: int = 42, text: str = "text"
) -> DataFrame:
    """Add the 64-bit ``fingerprint`` of each whole text, as a signed number.

    Words lie between ASCII white space, with A-Z in lower case. A bit is set if it is set in the XXH64 hashes of more
    than half of the shingles, repeats included, so a tie gives 0. A text with fewer words than a shingle is one
    shingle, and a null or wordless text has the fingerprint 0. A very long text is hashed in stretches, by a task that
    holds all its words.
    """
    fingerprint = make_row_udf(
        partial(_compute_fingerprint, shingle_words=shingle_words, seed=seed), "long"
    )
    return documents.withColumn("fingerprint", fingerprint(utf8_bytes(text)))


def group_near_duplicates(
    documents: DataFrame,
    max_distance: int = 4,
    doc_id: str = "doc_id",
    cell_size: int = FINGERPRINTS_PER_CELL,
) -> DataFrame:
    """Group rows from ``with_fingerprints`` that are linked, directly or not, by at most ``max_distance`` bits.

    - ``component_id``: the smallest id in the row's group; null only if all its ids are null.
    - ``is_representative``: true for exactly one row of each group, which has that id, even if rows repeat.

    Copies are folded into one fingerprint before the search, so their number does not matter. An empty table stays
    empty. ``cell_size`` bounds the fingerprints that are compared at a time and does not affect the result.
    """
    member = struct(
        isnull(doc_id).alias("no_id"),
        col(doc_id).alias("id"),
        monotonically_increasing_id(),
    )
    rows = materialize_to_storage(
        nest_rows(documents, fingerprint=col("fingerprint"), member=member)
    )
    distinct = checkpoint(
        rows.groupBy("fingerprint").agg(
            F.min("member").alias("first"), F.count("*").alias("n_rows")
        )
    )

    roots = connected_components(find_spanning_edges(distinct, max_distance, cell_size))
    rooted = shuffle_join(
        distinct, roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    rooted = checkpoint(rooted.withColumn("root", coalesce("root", "fingerprint")))
    groups = checkpoint(
        rooted.groupBy("root").agg(
            F.min("first").alias("leader"), F.count("*").alias("n_rows")
        )
    )
    leaders = join_summary(rooted.withColumnRenamed("n_rows", "copies"), groups, "root")
    leaders = checkpoint(
        leaders.select("fingerprint", "leader", col("copies").alias("n_rows"))
    )

    results = join_summary(rows, leaders, "fingerprint").withColumns(
        {
            "component_id": col("leader.id"),
            "is_representative": col("member") == col("leader"),
        }
    )
    return unnest_rows(results, "component_id", "is_representative")


def find_spanning_edges(
    distinct: DataFrame, max_distance: int, cell_size: int = FINGERPRINTS_PER_CELL
) -> DataFrame:
    """Pairs of the given distinct fingerprints that connect the same groups as all their close pairs would.

    Most signatures have a handful of fingerprints, which the join pairs and verifies. Those of a crowded signature
    are cut into cells of about ``cell_size``, and the join pairs cells instead. It thus becomes many tiles on many
    tasks, each of which returns a forest and not all its pairs.
    """
    segments = _get_segment_ranges(max_distance)
    spread = distinct.select("fingerprint").repartition(
        get_partition_count(distinct.sparkSession), "fingerprint"
    )
    signed = spread.withColumn("signature", explode(_build_signatures(segments)))
    sizes = signed.groupBy("signature").agg(F.count("*").alias("n_rows"))
    crowds = Lookup.of(
        sizes.filter(col("n_rows") > MAX_JOINED_FINGERPRINTS), MAX_SUMMARY_BYTES
    )
    crowded, sparse = split_by_summary(signed, crowds, "signature")

    # Both sides are renamed, since only sides with the very same plan share one shuffle.
    ours, theirs = (
        sparse.withColumnRenamed("fingerprint", side) for side in ("ours", "theirs")
    )
    matches = (
        shuffle_join(ours, theirs, "signature")
        .filter("ours < theirs")
        .toDF("signature", "fingerprint", "linked")
    )
    differing = expr("fingerprint ^ linked")
    is_reporter = pmod("signature", lit(BITS)) == _canonical_wildcard_expr(
        differing, segments
    )
    pairs = matches.filter((bit_count(differing) <= max_distance) & is_reporter).drop(
        "signature"
    )

    verify = partial(_verify_candidates, segments=segments, max_distance=max_distance)
    return pairs.union(_tiles(crowded, cell_size).mapInArrow(verify, EDGE_SCHEMA))


def _tiles(signed: DataFrame, cell_size: int) -> DataFrame:
    """Every two cells of each signature, as the lists ``ours`` and ``theirs``."""
    cells = checkpoint(
        signed.withColumn("last", ceil(col("n_rows") / cell_size) - 1)
        .groupBy(
            "signature",
            "last",
            hash_bucket(col("last") + 1, "fingerprint").alias("cell"),
        )
        .agg(collect_list("fingerprint").alias("members"))
    )
    left = cells.selectExpr(
        "signature",
        "cell AS low",
        "explode(sequence(cell, last)) AS high",
        "members AS ours",
    )
    right = cells.selectExpr(
        "signature",
        "explode(sequence(0L, cell)) AS low",
        "cell AS high",
        "members AS theirs",
    )
    tasks = get_partition_count(signed.sparkSession)
    tile = ["signature", "low", "high"]
    return shuffle_join(
        left.repartition(tasks, *tile), right.repartition(tasks, *tile), tile
    ).drop("low", "high")


def _compute_fingerprint(content: bytes, shingle_words: int, seed: int) -> int:
    words = content.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, skip, None)
                for skip in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(seed))
    votes = np.zeros(BITS, np.int64)
    while digests := b"".join(islice(hashes, SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
        votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return int.from_bytes(np.packbits(votes > 0), "big", signed=True)


def _get_segment_ranges(max_distance: int) -> list[range]:
    """The bit positions of each segment."""
    if not 0 <= max_distance < BITS:
        raise InputError(f"The bit distance must be from 0 to {BITS - 1}.")
    count = max_distance // 2 + 1
    return [
        range(*ends)
        for ends in pairwise(BITS * number // count for number in range(count + 1))
    ]


def _build_signatures(segments: list[range]) -> Column:
    """Per bit, its segment with that bit cleared, followed by the bit's position."""
    variants = []
    for segment in segments:
        whole = (1 << min(len(segment), BITS - WILDCARD_BITS)) - 1
        for bit in segment:
            kept = f"shiftrightunsigned(fingerprint, {segment.start}) & {whole & ~(1 << bit - segment.start)}L"
            variants.append(f"shiftleft({kept}, {WILDCARD_BITS}) | {bit}")
    return expr(f"array({', '.join(variants)})")


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], segments: list[range], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Count the differing bits within each tile, and link every fingerprint to the smallest that it reaches."""
    for tiles in split_batches(batches, TILE_BATCH_SIZE):
        ours, theirs = (tiles[side].flatten().to_numpy() for side in ("ours", "theirs"))
        our_tiles, their_tiles = (
            tiles[side].value_parent_indices().to_numpy() for side in ("ours", "theirs")
        )
        wildcards = tiles["signature"].to_numpy()[our_tiles] % BITS
        nodes, numbers = np.unique(np.concatenate([ours, theirs]), return_inverse=True)
        roots = np.arange(len(nodes))
        for left, right in _find_candidate_pairs(
            ours, our_tiles, theirs, their_tiles, max_distance
        ):
            differing = (ours[left] ^ theirs[right]).view(np.uint64)
            close = np.flatnonzero(np.bitwise_count(differing) <= max_distance)
            close = close[
                _compute_canonical_wildcards(differing[close], segments)
                == wildcards[left[close]]
            ]
            roots = _union_components(
                roots, numbers[left[close]], numbers[len(ours) + right[close]]
            )
        linked = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"fingerprint": nodes[linked], "linked": nodes[roots[linked]]}
        )


def _find_candidate_pairs(
    ours: np.ndarray,
    our_tiles: np.ndarray,
    theirs: np.ndarray,
    their_tiles: np.ndarray,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs within tiles that agree on one of ``max_distance + 1`` combs of bits, as every close pair must.

    In a very large corpus all signatures are crowded by chance, and this spares most of those pairs a comparison.
    """
    for first_bit in range(max_distance + 1):
        comb = np.bitwise_or.reduce(1 << np.arange(first_bit, BITS, max_distance + 1))
        our_keys, their_keys = (ours & comb) + our_tiles * TILE_SPACING, (
            theirs & comb
        ) + their_tiles * TILE_SPACING
        order = np.argsort(their_keys)
        firsts, stops = (
            np.searchsorted(their_keys[order], our_keys, side)
            for side in ("left", "right")
        )
        counts = stops - firsts
        for part in bounded_slices(counts, PAIR_BATCH_SIZE):
            partners = order[expand_ranges(firsts[part], counts[part])]
            yield np.arange(part.start, part.stop).repeat(counts[part]), partners


def _canonical_wildcard_expr(differing: Column, segments: list[range]) -> Column:
    """A close pair can share many signatures; only the one with the lowest wildcard reports it."""
    choices = []
    for segment in segments:
        inside = shiftrightunsigned(
            shiftleft(differing, BITS - segment.stop), BITS - len(segment)
        )
        position = (
            when(inside == 0, 0)
            .when(inside < 0, BITS - 1)
            .otherwise(bit_count(inside - 1))
        )
        choices.append(when(bit_count(inside) <= 1, segment.start + position))
    return coalesce(*choices)


def _compute_canonical_wildcards(
    differing: np.ndarray, segments: list[range]
) -> np.ndarray:
    """``_reporting_wildcard`` inside a task."""
    wildcards = np.zeros(len(differing), np.int64)
    for segment in reversed(segments):
        inside = differing >> segment.start & (1 << len(segment)) - 1
        position = np.where(inside == 0, 0, np.bitwise_count(inside - 1))
        wildcards = np.where(
            np.bitwise_count(inside) <= 1, segment.start + position, wildcards
        )
    return wildcards


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add links to a forest in which every node points straight at its root."""
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(jumped := roots[roots], roots):
            roots = jumped
    return roots
