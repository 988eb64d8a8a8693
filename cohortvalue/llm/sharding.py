"""Balanced sharding using consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam 2018)."""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    floor,
    get,
    isnotnull,
    lit,
    shiftright,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from cohortvalue.errors import InputError
from cohortvalue.functions.frames import array_literal, create_literal_table
from cohortvalue.functions.numeric import hash_bucket
from cohortvalue.llm.frames import nest_rows, get_hot_keys, unnest_rows
from cohortvalue.operators.ordering import with_running_totals
from cohortvalue.runtime import checkpoint

POSITION_BITS = 63
CELL_BITS = 20


@dataclass(frozen=True)
class ConsistentHashRing:
    """A hash ring with ``virtual_nodes`` nodes per shard, at positions independent of the number of ``shards``.

    Shard capacity is ``1 + slack`` times the mean row count. With zero slack, shard sizes differ by at most one row.
    Positive slack reduces overflow, so fewer rows are reassigned when a shard is added.
    """

    shards: int = 16
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self) -> None:
        if self.shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise InputError(
                "A ring needs a shard, a virtual node and a slack that is not negative."
            )

    @cached_property
    def nodes(self) -> list[tuple[int, int]]:
        """The position and shard of every virtual node, in clockwise order."""
        node_ids = (
            (shard, node)
            for shard in range(self.shards)
            for node in range(self.virtual_nodes)
        )
        return sorted(
            (xxhash.xxh64_intdigest(f"{shard}:{node}".encode()) >> 1, shard)
            for shard, node in node_ids
        )

    def arc(self, position: Column) -> Column:
        """Return the index of the first node at or after ``position``, using binary search."""
        positions = array_literal(
            (node_position for node_position, _ in self.nodes), "long"
        )
        steps = lit(
            [2**power for power in reversed(range(len(self.nodes).bit_length()))]
        )

        def advance(index: Column, step: Column) -> Column:
            return when(
                get(positions, index + step - 1) < position, index + step
            ).otherwise(index)

        return aggregate(steps, lit(0), advance) % len(self.nodes)

    def capacities(self, n_rows: int) -> list[int]:
        """Return the row capacity of each shard for a total of ``n_rows``."""
        if self.slack:
            return [math.ceil((1 + self.slack) * n_rows / self.shards)] * self.shards
        return [
            n_rows // self.shards + (shard < n_rows % self.shards)
            for shard in range(self.shards)
        ]

    def place(
        self, arc_counts: Mapping[int, int]
    ) -> Iterator[tuple[int, int, int, int, int, int]]:
        """Assign each arc's rows to shards by rank, yielding (arc, start rank, stop rank, shard, first slot, hops).

        Every arc tries its own node first. Rows that exceed the shard's capacity overflow to subsequent nodes.
        """
        capacities = self.capacities(sum(arc_counts.values()))
        loads = [0] * self.shards
        pending, hops = dict(sorted(arc_counts.items())), 0
        while pending:
            for arc, count in pending.items():
                _, shard = self.nodes[(arc + hops) % len(self.nodes)]
                if n_assigned := min(count, capacities[shard] - loads[shard]):
                    start_rank = arc_counts[arc] - count
                    yield arc, start_rank, start_rank + n_assigned, shard, loads[
                        shard
                    ], hops
                    loads[shard] += n_assigned
                    pending[arc] -= n_assigned
            pending, hops = {
                arc: count for arc, count in pending.items() if count
            }, hops + 1


def assign_shards(
    df: DataFrame,
    ring: ConsistentHashRing = ConsistentHashRing(),
    key: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Assign each row to the first shard with spare capacity, clockwise from the hash of its ``key``.

    - ``shard``: the zero-based shard index.
    - ``slot``: the row's zero-based, contiguous index within its shard.
    - ``hops``: the number of virtual nodes skipped because their shards were full.

    Rows with equal keys, including null, share a position and are colocated unless the shard fills up mid-group. Each
    shard fills only once, so at most one group per shard is split, and groups of any size can be assigned. Rows within
    a group are ordered by ID; ties and duplicate rows get consecutive ranks. The input is read three times, and its
    partitioning does not affect the result. Load is measured in rows, regardless of text length. Empty input produces
    empty output.

    Only one count per virtual node is collected to the driver. Rows are ranked within about a million ring ranges, and
    hot keys are also salted, so neither a shard nor a group has to fit in a single task.
    """
    hashed = nest_rows(
        df,
        position=shiftrightunsigned(xxhash64(key), 64 - POSITION_BITS),
        id=col(doc_id),
    )
    arc = ring.arc(col("position"))
    position_counts = checkpoint(
        hashed.groupBy("position").agg(F.count("*").alias("n_rows"))
    )
    arc_counts = dict(position_counts.groupBy(arc.alias("arc")).sum("n_rows").collect())
    schema = "own_arc int, first long, stop long, shard int, first_slot long, hops int"
    assignments = broadcast(
        create_literal_table(df.sparkSession, ring.place(arc_counts), schema)
    )

    with_hot_keys = hashed.join(
        get_hot_keys(position_counts, "position"), "position", "left"
    ).withColumn("arc", arc)
    salted_key = struct(
        "position", hash_bucket(ceil(sqrt("n_rows")), "id").alias("part")
    )
    bucket_key = struct(
        shiftright("position", POSITION_BITS - CELL_BITS).alias("stretch"),
        when(isnotnull("n_rows"), salted_key).alias("hot_part"),
    )
    ranked = with_running_totals(
        with_hot_keys.withColumn("rows", lit(1)),
        ["arc"],
        bucket_key,
        ["position", "id"],
        ["rows"],
    )
    rank = col("rows_before")
    assigned = ranked.join(
        assignments,
        [col("arc") == col("own_arc"), rank >= col("first"), rank < col("stop")],
    )
    return unnest_rows(
        assigned.withColumn("slot", col("first_slot") + rank - col("first")),
        "shard",
        "slot",
        "hops",
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the result of ``assign_shards`` to a new Parquet table partitioned by shard, sorting each file by slot."""
    partitioned = sharded.repartition(
        "shard", floor(col("slot") / rows_per_file)
    ).sortWithinPartitions("shard", "slot")
    partitioned.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)
