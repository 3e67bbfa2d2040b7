"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _minima(pairs: DataFrame) -> DataFrame:
    """Each node ``u`` of ``pairs(u, v)`` with its smallest neighbour, itself included."""
    return pairs.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label linked nodes with the smallest node that its links reach.

    ``links`` holds pairs of longs in its first two columns, in any order; loops and repeats are harmless and rows
    with a null are ignored.  Returns ``node, component`` for linked nodes other than the smallest of each component; an
    empty table gives an empty result.  Nodes hang on ever smaller neighbours until each hangs on its component's
    minimum, which takes about log(n) rounds.  A round is two grouped minima, each joined back, so a hub's links
    are never gathered in one task.  Rounds are cut with ``checkpoint()`` and survive lost executors.
    """
    a, b = links.columns[:2]
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct().checkpoint())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(_minima(both), "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .distinct())
        small = large.join(_minima(large), "u")
        edges = (small.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                                F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                 .select("e.*").filter("u != v").distinct().checkpoint())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now
