"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
Each step is a per-node min aggregation and a join, so no task collects a node's adjacency list,
the edge count never grows, and a chain of length n converges in about log n iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from beaconlake.operators.joins import broadcast_if_small
from beaconlake.sources.files import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, returned as ``parent``.

    ``edges`` has the same two columns, of any orderable type, with ``parent`` less than ``node``.
    The smallest node in a component has no row of its own.
    """
    edges = materialize(edges.distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _smallest_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    grandparents = _smallest_parents(edges).withColumnRenamed("node", "parent")
    joined_df = edges.join(broadcast_if_small(grandparents), "parent", "left")
    return joined_df.select("node", coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent and connect its other parents to that one."""
    is_smallest_parent = col("parent") == col("smallest")
    child = when(is_smallest_parent, col("node")).otherwise(col("parent"))
    return (
        edges.join(broadcast_if_small(_smallest_parents(edges)), "node")
        .select(child.alias("node"), col("smallest").alias("parent"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.unpivot([], ["node", "parent"], "role", "end")
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("links"), bool_or(col("role") == "node").alias("has_parent")
    )
    return degrees.filter(col("has_parent") & (col("links") > 1)).isEmpty()
