"""Connected components of an edge table, by alternating star steps.

Each round re-hangs every node's neighbours under the smallest of them, first
over all neighbours, then over the smaller ones. The edge count never grows and
the rounds needed grow with the logarithm of the longest chain. Only grouped
minima and joins are used, so a hub with many neighbours is reduced in the map
tasks and its join is split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tables import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges(a, b)``; component is the smallest node reachable.

    Loops (a = b) and repeated edges are allowed; a null end is no node. An
    empty table gives an empty result.
    """
    edges = stored(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a").isNull() | F.col("b").isNull()).alias("x"))
        .where("not x and a != b").select("a", "b").distinct(),
        "component-edges",
    )
    state = _state(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        wide = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        near = wide.join(least, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
        edges = stored(near.select("e.a", F.col("e.m").alias("b")).where("a != b").distinct(), "component-edges")
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("a"), "b").distinct()
    return edges.union(roots).toDF("node", "component")
