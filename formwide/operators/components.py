"""Find the connected components of nodes that are linked, directly or transitively, by shared keys.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). The edge count never grows, and the iteration count is roughly logarithmic in path length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formwide.scale.scratch import materialize, materialize_if_large
from formwide.scale.skew import lookup_join


def link_by_shared_keys(memberships: DataFrame) -> DataFrame:
    """Given rows of an integer ``node`` and a ``key``, map each node to ``root``, the minimum node in its component.

    Roots, including isolated nodes, are omitted. Nodes that share a key are linked only to that key's minimum
    node, so even a hot key adds just one edge per node.
    """
    memberships = materialize(memberships.select("node", "key"))
    node_bounds = memberships.groupBy("key").agg(
        F.min("node").alias("low"), F.max("node").alias("highest")
    )
    shared_keys = node_bounds.where(F.col("low") < F.col("highest")).drop("highest")
    edges = lookup_join(memberships, shared_keys, ["key"], spread_by="node").where(
        F.col("node") != F.col("low")
    )
    return connected_components(edges.select("node", "low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``root`` of each non-root ``node``. ``edges`` must have two integer columns, higher node first."""
    edges = materialize(edges.toDF("high", "low").distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    # Adaptive query execution can split a skewed join against a materialized table, but not against an aggregate.
    return materialize_if_large(
        edges.groupBy(F.col("high").alias(node_col)).agg(
            F.min(edges["low"]).alias("lowest")
        )
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges, _min_neighbours(edges, "low"), ["low"], spread_by="high", how="left"
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum neighbour."""
    joined = lookup_join(
        edges, _min_neighbours(edges, "high"), ["high"], spread_by="low"
    )
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("n_links"), F.bool_or(F.col("end") == "high").alias("points")
    )
    return degrees.where(F.col("points") & (F.col("n_links") > 1)).isEmpty()
