"""Connected components of an edge table by alternating large-star and small-star steps.

A step reads each node's least neighbour from a partly summed aggregate and
joins it back, so a node with very many neighbours is never gathered in one
place. Every step is written out; the loop ends when a step changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspace.llm.storage import written


def _star(neighbours: DataFrame, keep: str) -> DataFrame:
    """Attach the kept neighbours v of every node u to the least id among u and all given neighbours."""
    least = neighbours.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    linked = neighbours.where(keep).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    if keep == "v < u":
        linked = linked.unionByName(least.select("u", F.col("m").alias("v")))
    return linked.where("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component_id) for every node of ``edges`` (u, v); the id is the least node reachable.

    Edges need no order and may repeat; loops and edges with a null end are
    ignored, so nodes without another edge have no row.
    """
    now = written(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                  .where("u <> v").distinct(), "edges")
    state = None
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = written(_star(both, "v > u"), "large-star")
        now = written(_star(large, "v < u"), "small-star")
        total = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if total == state or total[0] == 0:
            break
        state = total
    return now.select(F.col("u").alias("node"), F.col("v").alias("component_id")).unionByName(
        now.select(F.col("v").alias("node"), F.col("v").alias("component_id")).distinct())
