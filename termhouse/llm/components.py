"""Connected components using large-star/small-star (Kiveris et al., 2014), in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termhouse.operators.common import skew_join
from termhouse.sources.scratch import Scratch


def connected_components(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Given edges (``a``, ``b``), map each ``node`` to its ``root``, the smallest node in its component.

    Roots have no output row. Neighbours are only ever aggregated with ``min``, so there is no limit on node degree.
    """
    directed_edges_df = edges_df.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    edges_df = scratch.materialize(directed_edges_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = scratch.materialize(_small_star(_large_star(edges_df)))
    return edges_df


def _min_neighbours(edges_df: DataFrame, join_key: str) -> DataFrame:
    return (
        edges_df.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", join_key)
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = skew_join(edges_df, _min_neighbours(edges_df, "root"), ["root"], "left")
    return joined_df.selectExpr("node", "coalesce(least, root) AS root")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour, and point the node only at that minimum."""
    joined_df = skew_join(edges_df, _min_neighbours(edges_df, "node"), ["node"])
    return joined_df.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints_df = edges_df.selectExpr(
        "inline(array(struct(node, true AS points), struct(root AS node, false AS points)))"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(F.expr("bool_or(points) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )
