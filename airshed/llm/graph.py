"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.workspace import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """Map every linked node to the smallest node of its component.

    ``links`` has 64-bit columns ``a`` and ``b``.  Returns ``node`` and ``root``;
    nodes without a link to another node are absent.  Links are rewired to the
    least neighbour, seen from above and from below in turn, until every
    component is a star.  The number of turns grows with the logarithm of the
    component size, and each node's links are folded with ``min`` before they
    are joined, so a node with very many links needs no task of its own.
    """
    stars = work.store(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    )
    seen = None
    while (state := _state(stars)) != seen:
        seen = state
        both = stars.union(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = work.store(both.groupBy("node").agg(F.least(F.min("root"), "node").alias("least")))
        above = work.store(
            both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        )
        least = work.store(above.groupBy("node").agg(F.min("root").alias("least")))
        moved = above.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        before, stars = stars, work.store(moved.union(least.select("node", "least")).distinct())
        work.drop(before, above)
    return stars


def _state(stars: DataFrame) -> tuple:
    """Fingerprint of a set of links."""
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
