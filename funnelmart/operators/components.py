"""Distributed connected components for graphs of any size.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The large-star and
small-star steps alternate until every component is a star around its minimum node. Neither step
increases the edge count, and each iteration halves a chain rather than shortening it by one edge.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from funnelmart.operators.joins import null_safe_join
from funnelmart.scratch import workspace, written


def connected_components(df: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the minimum node of its ``component``.

    The minimum nodes themselves and isolated nodes are excluded from the result.
    """
    node_cols = df.columns
    edges = df.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    with workspace(df.sparkSession, "edges") as scratch:
        edges = scratch.written(edges.filter(col("high") != col("low")).distinct())
        while not _has_converged(edges):
            edges = scratch.written(_small_star(_large_star(edges)))
        return written(edges.toDF("node", "component"), "components")


def _min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_alias)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = null_safe_join(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined_df.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = null_safe_join(edges, _min_neighbours(edges, "high"), ["high"])
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined_df.select(
        new_high.alias("high"), col("least").alias("low")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    nodes = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = nodes.groupBy("node").agg(
        count("*").alias("edges"), F.max("is_high").alias("is_high")
    )
    return degrees.filter((col("edges") > 1) & (col("is_high") == 1)).isEmpty()
