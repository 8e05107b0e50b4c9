"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A path
of any length converges in a logarithmic number of iterations, and neighbours are only aggregated
with ``min``, never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.operators.keys import lookup_join
from fundloom.sources.files import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge table to its ``root``, the component's smallest node.

    Root nodes have no row of their own in the result.
    """
    src, dst = pairs.columns
    oriented = pairs.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = materialize(oriented.filter("high != low").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges.toDF("node", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    joined = lookup_join(edges, min_neighbours, ["low"])
    return joined.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = lookup_join(edges, min_neighbours, ["high"])
    return joined.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.expr("count(*) > 1 AND min(neighbour) < node AS busy"))
    )
    return nodes.filter("busy").isEmpty()
