"""Connected components using the large-star/small-star algorithm (Kiveris et al., SoCC 2014).

Each step is an aggregation with a map-side combine plus a join that Spark can split, so adjacency
lists are never materialized. A path converges in a number of steps logarithmic in its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reloadable.operators.joins import lookup_join
from reloadable.storage import CheckpointScope


def connected_components(edges: DataFrame, checkpoints: CheckpointScope) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by its minimum node (the root).

    ``edges`` has two node columns. Edge direction, duplicate edges and self-loops are ignored.
    """
    node_cols = edges.columns
    edges = edges.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    edges = checkpoints.pin(edges.where("high != low").distinct())
    while not _is_star_forest(edges):
        edges = checkpoints.pin(_small_star(_large_star(edges)).distinct())
    return edges.toDF("node", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbour, if it is smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges), ["high"], "inner")
    return joined.selectExpr("IF(low = least, high, low) AS high", "least AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either one edge to a smaller node or only larger neighbours."""
    endpoints = edges.selectExpr(
        "stack(2, high, 1, 0, low, 0, 1) AS (node, down, from_above)"
    )
    role_counts = endpoints.groupBy("node").agg(
        F.expr("sum(down) + max(from_above) AS n_roles")
    )
    return role_counts.where("n_roles > 1").isEmpty()
