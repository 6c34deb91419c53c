"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    """Hangs every larger neighbour of a node on the smallest node around it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = _smallest_neighbour(both).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hangs a node and its smaller neighbours on the smallest of them."""
    low = _smallest_neighbour(links)
    moved = links.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node reachable, for every node that has a link.

    ``links`` has two columns of one orderable type, in either direction, repeats and self-links allowed.  The number of
    steps grows with the logarithm of the longest chain.  No step gathers a node's neighbours, and each is stored in the
    checkpoint folder, so a lost executor costs one step.
    """
    first, second = links.columns
    links = links.toDF("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = links.distinct().checkpoint(), None
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.toDF("node", "component")
        before = now
