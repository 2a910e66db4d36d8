"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least

from obsforge.llm.cluster import salted_join, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return an edge from each node to the minimum node of its connected component.

    Edges have columns `high` and `low`, with high > low. The minimum nodes get no row of their own.
    Each step is an aggregation and a salted join, so no task collects a node's full adjacency list.
    A path of n nodes converges in about log2(n) steps.
    """
    edges = materialize(edges.select("high", "low").distinct(), "links")
    while True:
        adjacency = edges.selectExpr(
            "stack(2, high, low, low, high) AS (node, neighbour)"
        )
        nodes = adjacency.groupBy("node").agg(
            least("node", F.min("neighbour")).alias("least"), count("*").alias("degree")
        )
        nodes = materialize(nodes, "nodes")
        if nodes.filter("least < node AND degree > 1").isEmpty():
            return edges
        edges = materialize(
            _small_star(materialize(_large_star(edges, nodes), "links")), "links"
        )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = salted_join(
        edges, nodes.selectExpr("node AS low", "least"), ["low"], "high"
    )
    return joined_df.selectExpr("high", "least AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined_df = salted_join(edges, min_neighbours, ["high"], "low")
    return joined_df.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()
