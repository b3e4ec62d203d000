"""Connected components by alternating star contraction.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations is logarithmic in the path length, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from quayside.operators.skew import with_group_aggregates
from quayside.storage.scratch import materialize


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each ``node`` and the ``root`` of its component, given a two-column edge list.

    The root is the component's smallest node and has no row of its own.
    """
    node_pairs = edge_list.toDF("a", "b").filter("a != b")
    edges = materialize(
        node_pairs.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS neighbour"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.withColumnRenamed("neighbour", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], F.min("neighbour").alias("lowest"), spread_by="neighbour"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(_symmetrize_edges(edges))
        .filter("neighbour > node")
        .selectExpr("neighbour AS node", "least(node, lowest) AS neighbour")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        _with_min_neighbour(edges)
        .selectExpr(
            "IF(neighbour = lowest, node, neighbour) AS node", "lowest AS neighbour"
        )
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(expr("count(*) > 1 AND any(neighbour < node) AS is_inner"))
    )
    return nodes.filter("is_inner").isEmpty()
