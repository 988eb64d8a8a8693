"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from cohortvalue.llm.frames import join_summary
from cohortvalue.runtime import checkpoint


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Iterates until every component is a star, which takes a logarithmic number of iterations in practice.
    Neighbours are aggregated without being collected into lists, so there is no limit on node degree. Self-loops and
    edges with a null endpoint are ignored.
    """
    endpoint_columns = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_columns).alias("node"),
        least(*endpoint_columns).alias("other"),
    )
    while True:
        edges = checkpoint(edges.filter("node > other").distinct())
        reversed_edges = edges.select(
            col("other").alias("node"), col("node").alias("other")
        )
        min_neighbours = _aggregate_min_neighbours(edges.union(reversed_edges))
        if min_neighbours.filter("smallest < node AND n_rows > 1").count() == 0:
            return edges.withColumnRenamed("other", "root")
        edges = _small_star(checkpoint(_large_star(reversed_edges, min_neighbours)))


def _aggregate_min_neighbours(edges: DataFrame) -> DataFrame:
    min_node = least(F.min("other"), col("node"))
    return checkpoint(
        edges.groupBy("node").agg(
            min_node.alias("smallest"), count("*").alias("n_rows")
        )
    )


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each edge's destination to the smallest node in its source's neighbourhood."""
    return join_summary(edges, min_neighbours, "node").select(
        col("other").alias("node"), col("smallest").alias("other")
    )


def _small_star(descending_edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = _aggregate_min_neighbours(descending_edges)
    return _large_star(descending_edges, min_neighbours).union(
        min_neighbours.select("node", "smallest")
    )
