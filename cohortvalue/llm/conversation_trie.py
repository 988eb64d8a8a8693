"""Build a trie of conversations to find shared prefixes and measure the tokens saved by deduplicating them.

Subtree totals are computed with a depth-band rollup. Propagating every node to all its ancestors would be quadratic in
conversation length, and aggregating level by level would take one pass per turn. Instead, the trie is split into
fixed-height bands:

1. Each node's values are propagated only to its ancestors in the same band, giving per-band partial sums.
2. The band roots form a trie whose height is divided by the band height. A recursive rollup computes their totals.
3. Each band root's total is propagated to its ancestors in the band above.

The fan-out per node is bounded by the band height, and the number of passes is logarithmic in the maximum conversation
length.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    conv,
    count,
    count_if,
    explode,
    floor,
    length,
    lit,
    md5,
    sha2,
    shiftright,
    sort_array,
    substring,
    unhex,
    when,
)

from cohortvalue.errors import InputError
from cohortvalue.functions.frames import alias_columns, stack
from cohortvalue.functions.numeric import null_to_zero
from cohortvalue.llm.frames import join_summary
from cohortvalue.llm.tasks import map_records
from cohortvalue.operators.ordering import with_running_totals
from cohortvalue.runtime import checkpoint, run_concurrently

BAND_HEIGHT = 16
TURNS_PER_STRETCH = 4096
ID_RANGE_BITS = 12

# A prefix is identified by the sums of its turn digests, split into 32-bit words to prevent overflow.
_PIECES = tuple(f"piece_{i}" for i in range(4))


def number_turns(turns: DataFrame) -> DataFrame:
    """Return each turn's ``conv_id``, ``role`` and ``text``, with its 1-based ``depth`` in the conversation.

    Turns are ordered by ``turn`` (nulls first), then by role and text. A null role or text becomes an empty string.
    Duplicate rows count as separate turns, and rows with a null ``conv_id`` are dropped. Other columns are ignored.
    Long conversations are split into buckets of turns that are numbered in parallel.
    """
    filled_columns = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    df = turns.select(
        col("conv_id").cast("long"), "turn", *filled_columns, lit(1).alias("turns")
    )
    bucket = floor(col("turn") / TURNS_PER_STRETCH)
    numbered_turns = with_running_totals(
        df.dropna(subset="conv_id"),
        ["conv_id"],
        bucket,
        ["turn", "role", "text"],
        ["turns"],
    )
    return numbered_turns.select(
        "conv_id", (col("turns_before") + 1).alias("depth"), "role", "text"
    )


@dataclass(frozen=True)
class ConversationTrie:
    """A trie with one node per distinct conversation prefix, rooted at the empty prefix.

    ``paths`` has one row per conversation and node on its path. ``nodes`` has one row per node, with its 128-bit key
    (``node``), ``parent``, ``depth``, the number of conversations sharing the prefix (``n_convs``), their minimum id
    (``conv_id``), the number that end at the node (``n_ends``), and the token count of its last turn (``n_tokens``).
    """

    turns: DataFrame
    paths: DataFrame
    nodes: DataFrame

    @classmethod
    def build(
        cls,
        turns: DataFrame,
        conversations: DataFrame | None = None,
        n_tokens: Column | None = None,
    ) -> "ConversationTrie":
        """Build the trie from turns (``conv_id``, ``turn``, ``role``, ``text``), ordered as in ``number_turns``.

        ``conversations`` may supply additional ids, which count towards the root even if they have no turns.
        ``n_tokens`` computes a turn's token count from its ``role`` and ``text``, and defaults to the text length in
        code points. Texts are compared by digest, without truncation. If there are no conversations, the trie has no
        nodes, not even a root.

        Conversations are counted without being collected, so any number of them may share a prefix or be identical.
        """
        numbered_turns = number_turns(turns)
        token_count = (length("text") if n_tokens is None else n_tokens).cast("long")
        paths = checkpoint(
            stack(
                [
                    _build_trie_edges(numbered_turns, token_count),
                    _initial_positions(turns, conversations),
                ]
            )
        )
        aggregates = {
            "conv_id": F.min("conv_id"),
            "n_convs": count("*"),
            "n_ends": count_if("is_end"),
        }
        nodes = paths.groupBy("node", "parent", "depth", "n_tokens").agg(
            *alias_columns(aggregates)
        )
        return cls(numbered_turns, paths, checkpoint(nodes))

    def summary(self, band_height: int = BAND_HEIGHT) -> DataFrame:
        """Return ``nodes`` with parent, child and subtree statistics. A node's subtree includes the node itself.

        - ``parent_conv_id``: the parent's minimum conversation id; null for the root.
        - ``n_children``, ``n_leaves``: the number of direct children, and of leaves in the subtree.
        - ``saved_tokens``: the tokens saved in the subtree by storing each node once instead of once per conversation.
        - ``ends_sha256``: the SHA-256 of the ascending, comma-joined ids of the conversations that end at the node.
        """
        node_metrics = {
            "n_leaves": (col("n_ends") == col("n_convs")).cast("long"),
            "saved_tokens": (col("n_convs") - 1) * col("n_tokens"),
        }
        child_counts = self.nodes.groupBy("parent").agg(count("*").alias("n_rows"))
        parents = self.nodes.select(
            col("node").alias("parent"), col("conv_id").alias("parent_conv_id")
        )
        parents, totals = run_concurrently(
            self.nodes.sparkSession,
            lambda: checkpoint(parents.join(child_counts, "parent")),
            lambda: self.subtree_totals(
                self.nodes.select("node", *alias_columns(node_metrics)), band_height
            ),
        )
        return (
            join_summary(self.nodes, parents, "parent", "left")
            .drop("n_rows")
            .join(
                parents.selectExpr("parent AS node", "n_rows AS n_children"),
                "node",
                "left",
            )
            .join(totals, "node")
            .join(self._end_digests(), "node", "left")
            .withColumn("n_children", null_to_zero("n_children"))
            .fillna(hashlib.sha256().hexdigest(), ["ends_sha256"])
        )

    def subtree_totals(
        self, amounts: DataFrame, band_height: int = BAND_HEIGHT
    ) -> DataFrame:
        """Sum the value columns of ``amounts``, which has one row per ``node``, over each node's subtree."""
        if band_height < 2:
            raise InputError("A band must be at least two levels high.")
        height = self.nodes.agg(F.max("depth")).first()[0] or 0
        return _roll_up(
            self.paths.select("conv_id", "depth", "node", "parent"),
            amounts,
            height,
            band_height,
        )

    def distinct_turns(self) -> DataFrame:
        """Deduplicate shared prefixes, returning one row per non-root node with its ``role`` and ``text``."""
        return self.nodes.join(self.turns, ["conv_id", "depth"])

    def _end_digests(self) -> DataFrame:
        """Hash the ids of the conversations that end at each node.

        Ids are sorted and concatenated in parallel within bounded ranges, then streamed through the hash function.
        """
        ids = array_join(sort_array(collect_list("conv_id")).cast("array<string>"), ",")
        id_ranges = self.paths.filter("is_end").groupBy(
            "node", shiftright("conv_id", ID_RANGE_BITS).alias("id_range")
        )
        id_lists = id_ranges.agg(ids.cast("binary").alias("ids")).repartition("node")
        sorted_id_lists = id_lists.sortWithinPartitions("node", "id_range").select(
            "node", "ids"
        )
        return map_records(
            sorted_id_lists, _hash_id_lists, "node binary, ends_sha256 string"
        )


def _build_trie_edges(numbered_turns: DataFrame, n_tokens: Column) -> DataFrame:
    """Convert each turn to an edge from the preceding prefix (``parent``) to the prefix it completes (``node``)."""
    digest = sha2(concat_ws(":", "depth", length("role"), "role", "text"), 256)
    hashed_turns = numbered_turns.select(
        "conv_id", "depth", n_tokens.alias("n_tokens"), digest.alias("digest")
    )
    hex_words = (substring("digest", 1 + 8 * i, 8) for i in range(len(_PIECES)))
    digest_words = {
        name: conv(hex_word, 16, 10).cast("long")
        for name, hex_word in zip(_PIECES, hex_words)
    }
    hashed_turns = checkpoint(
        hashed_turns.withColumns({**digest_words, "turns": lit(1)}).drop("digest")
    )
    bucket = floor(col("depth") / TURNS_PER_STRETCH)
    running_totals = with_running_totals(
        hashed_turns, ["conv_id"], bucket, ["depth"], [*_PIECES, "turns"]
    )
    edge_columns = {
        "node": _key([col(f"{name}_before") + col(name) for name in _PIECES]),
        "parent": _key([col(f"{name}_before") for name in _PIECES]),
        "is_end": col("depth") == col("turns_total"),
    }
    return running_totals.select(
        "conv_id", "depth", "n_tokens", *alias_columns(edge_columns)
    )


def _initial_positions(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return one path row per conversation for the root node."""
    conv_id = col("conv_id").cast("long")
    ids = turns.select(conv_id, lit(False).alias("is_end"))
    if conversations is not None:
        ids = ids.union(conversations.select(conv_id, lit(True)))
    root_columns = {
        "depth": 0,
        "n_tokens": 0,
        "node": _key([lit(0)] * len(_PIECES)),
        "is_end": bool_and("is_end"),
    }
    return ids.dropna().groupBy("conv_id").agg(*alias_columns(root_columns))


def _key(digest_sums: Sequence[Column]) -> Column:
    return unhex(md5(concat_ws(",", *digest_sums)))


def _roll_up(
    paths: DataFrame, amounts: DataFrame, height: int, band_height: int
) -> DataFrame:
    """Compute subtree sums recursively by depth band.

    A band root's ``ancestors`` are in the band above; those of any other node are in its own band.
    """
    is_band_root = col("depth") % band_height == 0
    band_window = Window.partitionBy(
        "conv_id", ceil(col("depth") / band_height)
    ).orderBy("depth")
    paths_with_ancestors = paths.withColumn(
        "ancestors", collect_list("parent").over(band_window)
    )
    node_ancestors = paths_with_ancestors.select(
        "node", "depth", "ancestors"
    ).distinct()
    band_targets = when(is_band_root, array("node")).otherwise(
        array_append("ancestors", col("node"))
    )
    if height < band_height:
        return _sum_by_node(_send_to_nodes(node_ancestors, amounts, band_targets))

    node_ancestors = checkpoint(node_ancestors)
    band_sums = checkpoint(
        _sum_by_node(_send_to_nodes(node_ancestors, amounts, band_targets))
    )
    band_roots = node_ancestors.filter(is_band_root)
    band_root_paths = paths_with_ancestors.filter(is_band_root).selectExpr(
        "conv_id",
        f"depth div {band_height} AS depth",
        "node",
        "get(ancestors, 0) AS parent",
    )
    band_root_totals = _roll_up(
        checkpoint(band_root_paths), band_sums, height // band_height, band_height
    )
    return _sum_by_node(
        band_sums.unionByName(
            _send_to_nodes(band_roots, band_root_totals, col("ancestors"))
        )
    )


def _send_to_nodes(places: DataFrame, amounts: DataFrame, targets: Column) -> DataFrame:
    value_columns = (name for name in amounts.columns if name != "node")
    joined_df = places.select("node", targets.alias("_targets")).join(amounts, "node")
    return joined_df.select(explode("_targets").alias("node"), *value_columns)


def _sum_by_node(amounts: DataFrame) -> DataFrame:
    return amounts.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in amounts.columns if name != "node")
    )


def _hash_id_lists(lists: Iterator[tuple]) -> Iterator[tuple]:
    for node, chunks in groupby(lists, itemgetter(0)):
        digest = hashlib.sha256(next(chunks)[1])
        for _, ids in chunks:
            digest.update(b"," + ids)
        yield node, digest.hexdigest()
