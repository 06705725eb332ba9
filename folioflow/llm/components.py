"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). No step increases the
edge count or collects a node's neighbours into a list, so components can be arbitrarily large.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from folioflow.operators.joins import skew_aware_join
from folioflow.sources.workspace import materialize


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `input_edges` has two columns, the endpoints of an undirected edge. Each step is materialized
    to shared storage, which truncates the lineage and lets the loop survive executor loss.
    """
    node_cols = input_edges.columns
    ordered = input_edges.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    edges = materialize(ordered.where("high > low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(edges))
        edges = materialize(_large_star(edges).distinct())
    return edges.toDF("node", "root")


def _with_smallest_neighbour(
    edges: DataFrame, join_key: str, other_endpoint: str
) -> DataFrame:
    min_neighbours = edges.groupBy(col("high").alias(join_key)).agg(
        F.min("low").alias("smallest")
    )
    return skew_aware_join(edges, min_neighbours, [join_key], other_endpoint)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node's smaller neighbours to its smallest neighbour."""
    return _with_smallest_neighbour(edges, "high", "low").selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_smallest_neighbour(edges, "low", "high").selectExpr(
        "high", "coalesce(smallest, low) AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), F.max("is_high").alias("leaf")
    )
    return degrees.where("leaf AND edges > 1").isEmpty()
