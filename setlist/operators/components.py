"""Connected components of a graph of links, computed with joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlist.session import materialize


def connected(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; the component is its smallest node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014): every node's larger, then
    smaller neighbours are linked to the smallest node around it. Edges never become more, and the
    number of rounds grows with the logarithm of the longest chain. Each round is checkpointed.
    """
    edges = materialize(_ordered(links.select("a", "b")))
    state = None
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    found = edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return found.unionByName(edges.select(F.col("a").alias("node"), F.col("a").alias("component"))).distinct()


def _ordered(edges: DataFrame) -> DataFrame:
    return edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return _ordered(both.join(least, "a").where("b > a").select(F.col("least").alias("a"), "b"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("b").agg(F.min("a").alias("least"))
    joined = edges.join(least, "b")
    return _ordered(joined.select("a", F.col("least").alias("b")).unionByName(least.select(F.col("b").alias("a"), F.col("least").alias("b"))))
