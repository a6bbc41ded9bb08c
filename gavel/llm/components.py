"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.sources.staging import staged


def _nearest(edges: DataFrame) -> DataFrame:
    """``edges`` (u, v) with ``m``, the smallest v of each u; a u with many edges may span tasks."""
    return edges.join(edges.groupBy("u").agg(F.min("v").alias("m")), "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from each id, itself included: columns ``id`` and ``component``.

    ``edges`` has ids in ``a`` and ``b``; direction, repeats and loops do not matter, edges with a
    NULL are ignored, and ids without an edge to another id are left out. In turns, every id's
    larger and then its smaller neighbours are linked to the smallest neighbour, which keeps the
    components and flattens them to stars. Each turn is stored, so nothing is held in memory.
    """
    links = staged(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("u <> v and a is not null and b is not null").distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        far = (_nearest(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        near = _nearest(far)
        links = staged(near.select("u", F.col("m").alias("v")).unionByName(near.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")))
                       .distinct(), "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = state
