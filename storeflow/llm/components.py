"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.llm.common import lookup, materialised


def connected_components(links: DataFrame) -> DataFrame:
    """Name the smallest node that each linked node can reach.

    ``links`` has the long columns ``a`` and ``b``. Returns ``node`` and
    ``root`` for every node that isn't itself the smallest. Links are turned
    into stars step by step: first each node hands its smallest neighbour to
    the larger ones, then to the smaller ones. Both keep the graph connected,
    and the number of steps grows with the logarithm of a component's size.
    Every step is written to the shared checkpoint folder. A node with very many links is dealt out to many tasks.
    """
    a, b = F.col("a"), F.col("b")
    edges = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    edges, seen = materialised(edges), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        edges = lookup(both, least, "a").where(b > a).select(b.alias("a"), F.col("m").alias("b"))
        edges = materialised(edges.where(a != b).distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = lookup(edges, least, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(b.alias("a"), "m"))).alias("e"))
        edges = materialised(edges.select("e.a", F.col("e.m").alias("b")).where(a != b).distinct())
        state = edges.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return edges.select(a.alias("node"), b.alias("root"))
        seen = state
