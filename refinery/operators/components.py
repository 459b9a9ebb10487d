"""Connected components using alternating small-star and large-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is
logarithmic in the path length, and the number of edges never grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count

from refinery.operators.joins import lookup
from refinery.session import materialize


def build_star_edges(df: DataFrame, keys: Sequence[str], node_col: str) -> DataFrame:
    """Build edges from each node (`high`) to the smallest node with the same non-null keys (`low`).

    This gives the same connectivity as all pairwise edges within a group, with only one edge per member.
    """
    nodes = df.select(*keys, col(node_col).alias("high")).dropna()
    node_ranges = nodes.groupBy(*keys).agg(
        F.min("high").alias("low"), F.max("high").alias("last")
    )
    shared_keys = node_ranges.filter("low < last").drop("last")
    return lookup(
        nodes, shared_keys, keys, "inner", condition=col("low") < col("high")
    ).select("high", "low")


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges until each node (`high`) points directly to the smallest node in its component (`low`).

    Component roots and isolated nodes never appear in `high`.
    """
    edges = materialize(edges.distinct())
    while not _has_converged(edges):
        edges = materialize(_large_star(_small_star(edges)).distinct())
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = lookup(edges, _min_neighbours(edges), ["high"])
    return joined.selectExpr("if(low = smallest, high, low) AS high", "smallest AS low")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined = lookup(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), ["low"]
    )
    return joined.selectExpr("high", "coalesce(smallest, low) AS low")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether no node has multiple outgoing edges, or both incoming and outgoing edges."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    nodes = endpoints.groupBy("node").agg(
        bool_or("points").alias("points"), count("*").alias("degree")
    )
    return nodes.filter("points AND degree > 1").isEmpty()
