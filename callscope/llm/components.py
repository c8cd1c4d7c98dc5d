"""Connected components of a distributed graph by alternating star contraction (a union-find without a driver)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.session import reuse


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it can reach) of every node that has an edge.

    ``edges`` has two columns of one orderable type; rows with a null end and
    loops count for nothing. Each round hooks every node's larger neighbours
    to its smallest neighbour, then the smaller ones, which halves the distance
    to the root; the rounds end when the edges are stars. Only minima per node
    are shuffled, so a hub with many neighbours is pre-aggregated; each
    round's edges are checkpointed, so that a lost executor costs one round.
    """
    a, b = (F.col(c) for c in edges.columns)
    e = edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
    e = reuse(e.where("hi <> lo").distinct())
    seen = None
    while True:
        state = e.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(e.select("lo", "hi"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        e = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
        least = e.groupBy("hi").agg(F.min("lo").alias("m"))
        down = e.join(least, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        e = reuse(down.union(least.select("hi", "m")).distinct())
    return e.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(e.select("lo", "lo").distinct())
