"""Distributed connected components for graphs that are too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from rotorwear.llm.stages import Scratch, aggregate_for_skew_join


def connected_components(input_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each node in a (``doc_id``, ``other``) edge list to the smallest node in its connected component.

    The smallest node itself has no output row. In each iteration, a node picks its smallest neighbour as its parent,
    reassigns its other edges to that parent, and links to its grandparent (pointer jumping), which halves long paths.
    """
    edges = scratch.store(_orient_edges(input_edges).distinct())
    while True:
        parents = aggregate_for_skew_join(
            edges, ["doc_id"], F.min("other").alias("parent")
        )
        neighbour_parents = parents.select(
            col("doc_id").alias("other"), col("parent").alias("other_parent")
        )
        is_parent_edge = col("other") == col("parent")
        rewired = (
            edges.join(parents, "doc_id")
            .join(neighbour_parents, "other", "left")
            .select(
                when(is_parent_edge, col("doc_id"))
                .otherwise(col("parent"))
                .alias("doc_id"),
                coalesce("other_parent", "other").alias("other"),
                (~is_parent_edge | col("other_parent").isNotNull()).alias("changed"),
            )
        )
        next_edges = scratch.store(
            _orient_edges(rewired)
            .groupBy("doc_id", "other")
            .agg(F.max("changed").alias("changed"))
        )
        edges = next_edges.drop("changed")
        if next_edges.filter("changed").isEmpty():
            return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    nodes = col("doc_id"), col("other")
    return edges.filter(nodes[0] != nodes[1]).withColumns(
        {"doc_id": greatest(*nodes), "other": least(*nodes)}
    )
