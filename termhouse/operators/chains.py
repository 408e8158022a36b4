"""Resolve chains of links by pointer jumping, in O(log n) iterations for a longest chain of length n."""

from __future__ import annotations

from pyspark.sql import DataFrame

from termhouse.operators.common import skew_join
from termhouse.sources.scratch import Scratch


def resolve_chain_ends(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each ``start`` with the ``end`` of its chain, given edges from a unique ``start`` to a ``target``.

    A chain ends at the first target with no outgoing edge. ``end`` is null if the chain leads into a cycle.
    """
    paths = edges.selectExpr("start", "target", "false AS ended")
    unresolved_count = None
    while unresolved_count != 0:
        next_hops = paths.selectExpr(
            "start AS target", "target AS further", "ended AS ends_there"
        )
        extended_paths = skew_join(paths, next_hops, ["target"], "left").selectExpr(
            "start",
            "coalesce(further, target) AS target",
            "coalesce(ends_there, true) AS ended",
        )
        paths = scratch.materialize(extended_paths)
        # Each iteration resolves at least one remaining acyclic chain, so no progress means only cycles are left.
        if unresolved_count == (unresolved_count := paths.filter("NOT ended").count()):
            break
    return paths.selectExpr("start", "CASE WHEN ended THEN target END AS end")
