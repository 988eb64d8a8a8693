"""Exact Jaccard similarity self-join on document word shingles, using R-trees of count vectors.

Shingles are hashed into buckets, and each set's bucket counts form a point in an R-tree. The sum of two points'
element-wise minima is an upper bound on their overlap; pairs that pass this filter are verified. At this dimensionality
a single corpus-wide tree would still visit most sets of similar size, so the join builds many small trees:

1. Deduplicate identical sets.
2. Block the sets by their fullest buckets, since similar sets match exactly on at least one of them. Sets that share a
   blocking key are assigned to the tree of their *host*, the set with the smallest hash among them. Near-duplicates
   are therefore co-located in two or three trees.
3. Partition oversized trees into cells. Each task indexes one cell and probes it with one cell.

Hosts and cells only control partitioning and do not affect the result. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
    xxhash64,
)

from cohortvalue.errors import InputError
from cohortvalue.functions.frames import alias_columns
from cohortvalue.functions.numeric import clip, hash_bucket, null_to_zero
from cohortvalue.llm.components import connected_components
from cohortvalue.llm.frames import (
    nest_rows,
    prefilter_by_keys,
    join_summary,
    materialize_to_storage,
    unnest_rows,
    utf8_bytes,
)
from cohortvalue.llm.kernels.count_tree import CountTree
from cohortvalue.llm.kernels.shingles import blocking_keys, shingle_set
from cohortvalue.llm.tasks import map_records, make_row_udf
from cohortvalue.runtime import checkpoint, run_concurrently, get_partition_count

CELL_SHINGLES = 2**21


@dataclass(frozen=True)
class JoinSettings:
    """Settings for linking documents whose ``shingle_words``-word shingle sets reach ``min_similarity``.

    The other settings only affect performance. A cell holds about ``cell_sets`` sets, or ``trial_sets`` during the
    fast first pass over an oversized tree. Both targets are reduced for large sets.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    cell_sets: int = 1024
    trial_sets: int = 32

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.min_similarity <= 1
            or min(self.cell_sets, self.trial_sets) < 2
        ):
            raise InputError(
                "A join needs shingles of a word or more, a similarity in (0, 1] and two sets to a cell."
            )

    @property
    def threshold(self) -> Fraction:
        """The minimum similarity as a fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.min_similarity).limit_denominator(10**6)


@dataclass(frozen=True)
class JaccardJoin:
    """A prepared similarity join, with results available through ``groups``, ``link_counts`` and ``links``.

    Text is split on ASCII whitespace, with A-Z lowercased. Text shorter than the shingle size forms a single shingle.
    Null or blank text has an empty set and matches nothing, including other empty sets. Duplicate rows count as copies,
    IDs may be duplicated or null, and empty input produces empty results. Even very long texts are shingled in full by
    a single task, which needs about twenty times the text size in memory.
    """

    rows: DataFrame
    classes: DataFrame
    guests: DataFrame
    sets: DataFrame
    settings: JoinSettings

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        settings: JoinSettings = JoinSettings(),
        text: str = "text",
        doc_id: str = "doc_id",
    ) -> "JaccardJoin":
        """Shingle each text, deduplicate identical sets into equivalence classes, and assign the classes to trees."""
        metadata_udf = make_row_udf(
            partial(
                _describe,
                shingle_words=settings.shingle_words,
                threshold=settings.threshold,
            ),
            "n_shingles long, digest binary, keys array<long>",
        )
        df = nest_rows(
            documents,
            id=col(doc_id),
            node=monotonically_increasing_id(),
            about=metadata_udf(utf8_bytes(text)),
        )
        dedup_key = coalesce(
            "about.digest", utf8_bytes(col("node").cast("string"))
        ).alias("digest")
        df = materialize_to_storage(
            df.select("row", "id", "node", "about.n_shingles", dedup_key, "about.keys")
        )

        aggregates = {name: F.min(name) for name in ("node", "id", "n_shingles")} | {
            "n_rows": count("*")
        }
        classes_df, hosts_df = run_concurrently(
            df.sparkSession,
            lambda: checkpoint(df.groupBy("digest").agg(*alias_columns(aggregates))),
            lambda: _find_candidate_hosts(df),
        )
        nodes_df = classes_df.select(
            xxhash64("digest").alias("rank"), "node", "n_shingles"
        )
        assignments_df = checkpoint(hosts_df.join(nodes_df, "rank").drop("rank"))

        shingle_udf = make_row_udf(
            partial(_shingle_bytes, shingle_words=settings.shingle_words), "binary"
        )
        texts_df = prefilter_by_keys(
            df.select("node", utf8_bytes(col("row")[text]).alias("content")),
            assignments_df.select("node"),
        )
        candidates_df = texts_df.join(assignments_df, "node", "left_semi")
        return cls(
            df,
            classes_df,
            assignments_df,
            materialize_to_storage(
                candidates_df.select("node", shingle_udf("content").alias("set"))
            ),
            settings,
        )

    def members(self) -> DataFrame:
        """Return each row with ``n_shingles`` and its class's minimum ID (``class_id``) and size (``n_copies``)."""
        summary_df = self.classes.select(
            "digest", col("id").alias("class_id"), "n_rows"
        )
        members_df = join_summary(self.rows, summary_df, "digest").withColumnRenamed(
            "n_rows", "n_copies"
        )
        return unnest_rows(members_df, "n_shingles", "class_id", "n_copies")

    def links(self) -> DataFrame:
        """Return each matching pair of distinct sets once: ``class_id``, the larger ``linked_id``, and ``similarity``.

        Use ``members`` to map classes to rows. The number of pairs is quadratic in the number of near-duplicates;
        ``groups`` avoids enumerating them.
        """
        edges_df = self._class_links
        for endpoint in ("node", "other"):
            degrees_df = edges_df.groupBy(endpoint).agg(count("*").alias("n_rows"))
            ids_df = degrees_df.join(
                self.classes.select(
                    col("node").alias(endpoint), col("id").alias(f"{endpoint}_id")
                ),
                endpoint,
            )
            edges_df = checkpoint(
                join_summary(edges_df, checkpoint(ids_df), endpoint).drop("n_rows")
            )
        sorted_ids = array_sort(array("node_id", "other_id"))
        return edges_df.select(
            sorted_ids[0].alias("class_id"),
            sorted_ids[1].alias("linked_id"),
            "similarity",
        )

    def link_counts(self) -> DataFrame:
        """Return each row with ``n_shingles``, ``class_id`` and the number of other rows it matches (``n_links``).

        Exact duplicates are counted from class sizes, so they add no pairwise comparisons.
        """
        edges_df = self._class_links
        symmetric_edges_df = edges_df.select("node", "other").union(
            edges_df.select("other", "node")
        )
        degrees_df = symmetric_edges_df.groupBy("other").agg(count("*").alias("n_rows"))
        sizes_df = checkpoint(
            degrees_df.join(
                self.classes.selectExpr("node AS other", "n_rows AS n_copies"), "other"
            )
        )
        match_counts_df = (
            join_summary(symmetric_edges_df, sizes_df, "other")
            .groupBy("node")
            .agg(F.sum("n_copies").alias("n_similar"))
        )
        result_cols = {
            "class_id": col("id"),
            "n_links": col("n_rows") - 1 + null_to_zero("n_similar"),
        }
        summary_df = checkpoint(
            self.classes.join(match_counts_df, "node", "left").select(
                "digest", "n_rows", *alias_columns(result_cols)
            )
        )
        return unnest_rows(
            join_summary(self.rows, summary_df, "digest"), "n_shingles", *result_cols
        )

    def groups(self) -> DataFrame:
        """Return each row with ``n_shingles`` and ``component_id``, the minimum ID in its connected component.

        Sets already known to be connected are not compared, so the cost of a near-duplicate cluster is linear in its
        size. Only sets that share a tree with the cluster but remain outside it are compared against all its members.
        """
        classes_df = checkpoint(_with_root(self.classes, self._roots()))
        components_df = classes_df.groupBy("root").agg(
            F.min("id").alias("component_id"), count("*").alias("n_rows")
        )
        labelled_df = join_summary(
            classes_df.withColumnRenamed("n_rows", "n_copies"),
            checkpoint(components_df),
            "root",
        )
        summary_df = checkpoint(
            labelled_df.select(
                "digest", "component_id", col("n_copies").alias("n_rows")
            )
        )
        return unnest_rows(
            join_summary(self.rows, summary_df, "digest"), "n_shingles", "component_id"
        )

    @cached_property
    def _class_links(self) -> DataFrame:
        singletons_df = self.guests.withColumn("root", col("node"))
        trees_df = self._trees().withColumns(
            {"main_root": lit(None).cast("long"), "n_main": lit(0)}
        )
        return checkpoint(
            self._search(
                self._tiles(singletons_df, trees_df), every_link=True
            ).distinct()
        )

    def _trees(self) -> DataFrame:
        return checkpoint(
            self.guests.groupBy("host").agg(*alias_columns(_tree_size_aggregates()))
        )

    def _roots(self) -> DataFrame:
        """Compute connected component roots in two passes.

        First hash each set into up to two small cells and link the matches within each cell. Then compare the sets
        outside each tree's largest component against the whole tree.
        """
        assignments_df = join_summary(self.guests, self._trees(), "host")
        assignments_df = checkpoint(
            assignments_df.withColumn(
                "n_cells", _cell_count(col("n_rows"), self.settings.trial_sets)
            )
        )
        cell_ids = (
            hash_bucket(col("n_cells"), "host", "node", lit(salt)) for salt in range(2)
        )
        bucketed_df = assignments_df.join(self.sets, "node").withColumn(
            "cell", explode(array_distinct(array(*cell_ids)))
        )
        edges_df = self._search(
            bucketed_df.withColumns({"partner": col("cell"), "root": col("node")})
        )
        roots_df = connected_components(edges_df.select("node", "other"))

        multi_cell_df = checkpoint(
            _with_root(
                assignments_df.filter("n_cells > 1").select(*self.guests.columns),
                roots_df,
            )
        )
        components_df = multi_cell_df.groupBy("host", "root").agg(
            *alias_columns(_tree_size_aggregates())
        )
        unresolved_trees_df = components_df.groupBy("host").agg(
            F.max(struct("n_rows", "root"))["root"].alias("main_root"),
            F.max("n_rows").alias("n_main"),
            F.sum("n_rows").alias("n_rows"),
            F.max("largest").alias("largest"),
        )
        unresolved_trees_df = checkpoint(unresolved_trees_df.filter("n_main < n_rows"))
        if unresolved_trees_df.isEmpty():
            return roots_df
        new_edges_df = checkpoint(
            self._search(self._tiles(multi_cell_df, unresolved_trees_df)).select(
                "node", "other"
            )
        )
        return (
            roots_df
            if new_edges_df.isEmpty()
            else connected_components(roots_df.union(new_edges_df))
        )

    def _tiles(self, assignments_df: DataFrame, trees_df: DataFrame) -> DataFrame:
        """Assign each set to a ``cell`` and replicate it once per ``partner`` cell.

        Cells in a tree's largest component are not paired with each other.
        """
        is_main = col("root").eqNullSafe(col("main_root"))
        n_other_cells = _cell_count(
            col("n_rows") - col("n_main"), self.settings.cell_sets
        )
        n_main_cells = _cell_count(col("n_main"), self.settings.cell_sets)
        main_cell = n_other_cells + hash_bucket(n_main_cells, "node")
        cell = when(is_main, main_cell).otherwise(hash_bucket(n_other_cells, "node"))
        partners = sequence(
            lit(0), when(is_main, 0).otherwise(n_main_cells) + n_other_cells - 1
        )
        sets_df = join_summary(assignments_df, trees_df, "host").join(self.sets, "node")
        return sets_df.withColumn("cell", cell).withColumn("partner", explode(partners))

    def _search(self, bucketed_df: DataFrame, every_link: bool = False) -> DataFrame:
        """Partition by cell pair (tile), then index the higher-numbered cell and probe it with the lower one."""
        cell = col("cell")
        partner = col("partner")
        tile_keys = ["host", "low", "high"]
        tile_cols = {
            "low": least(cell, partner),
            "high": greatest(cell, partner),
            "searches": cell <= partner,
        }
        tiles_df = bucketed_df.select(
            "host", *alias_columns(tile_cols), "node", "root", "set"
        )
        tiles_df = tiles_df.repartition(
            get_partition_count(bucketed_df.sparkSession), *tile_keys
        ).sortWithinPartitions(*tile_keys, "node")
        search_fn = partial(
            _search_tiles, threshold=self.settings.threshold, every_link=every_link
        )
        return map_records(
            tiles_df, search_fn, "node long, other long, similarity double"
        )


def _find_candidate_hosts(df: DataFrame) -> DataFrame:
    """Map each set hash (``rank``) to the ``host`` of every blocking key it shares with a different set."""
    keys_df = df.select(xxhash64("digest").alias("rank"), explode("keys").alias("key"))
    key_stats_df = keys_df.groupBy("key").agg(
        *alias_columns(
            {"host": F.min("rank"), "last": F.max("rank"), "n_rows": count("*")}
        )
    )
    shared_keys_df = checkpoint(key_stats_df.filter("host < last").drop("last"))
    return (
        join_summary(keys_df, shared_keys_df, "key").select("rank", "host").distinct()
    )


def _tree_size_aggregates() -> dict[str, Column]:
    return {"n_rows": count("*"), "largest": F.max("n_shingles")}


def _cell_count(n_sets: Column, max_sets_per_cell: int) -> Column:
    return ceil(n_sets / clip(CELL_SHINGLES / col("largest"), 2, max_sets_per_cell))


def _with_root(nodes_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    return nodes_df.join(roots_df, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _describe(content: bytes, shingle_words: int, threshold: Fraction) -> tuple:
    shingles = shingle_set(content, shingle_words)
    digest = xxhash.xxh128_digest(shingles) if len(shingles) else None
    return len(shingles), digest, blocking_keys(shingles, threshold)


def _shingle_bytes(content: bytes, shingle_words: int) -> bytes:
    return shingle_set(content, shingle_words).tobytes()


def _search_tiles(
    rows: Iterator[tuple], threshold: Fraction, every_link: bool
) -> Iterator[tuple]:
    """Yield matching pairs in each tile. Unless ``every_link`` is set, yield only pairs that merge two components."""
    for (_, low, high), tile in groupby(rows, itemgetter(0, 1, 2)):
        *_, is_probe, nodes, roots, buffers = zip(*tile)
        sets = [np.frombuffer(buffer, np.uint64) for buffer in buffers]
        probes = np.flatnonzero(is_probe)
        roots = np.array(roots)
        indexed = probes if low == high else np.flatnonzero(np.logical_not(is_probe))
        if not len(indexed):
            continue
        tree = CountTree([sets[idx] for idx in indexed])
        for probe in probes:
            needs_comparison = (roots[indexed] != roots[probe]) & (
                (indexed > probe) | (low < high)
            )
            if not needs_comparison.any():
                continue
            candidates = tree.candidates(sets[probe], threshold)
            matches, similarities = tree.verify(
                sets[probe], candidates[needs_comparison[candidates]], threshold
            )
            for match, similarity in zip(indexed[matches], similarities.tolist()):
                if roots[match] != roots[probe]:
                    yield *sorted((nodes[probe], nodes[match])), similarity
                    if not every_link:
                        roots[roots == roots[match]] = roots[probe]
