"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popsift.session import cut_lineage


def _smallest(links: DataFrame) -> DataFrame:
    """For every ``a`` the smallest ``b`` linked to it."""
    return links.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a`` and ``b``, any comparable type).

    A component is named by its smallest node. Each round links a node's larger neighbours to its
    smallest one, then does the same from the other side, until every component is a star
    around its smallest node. The number of rounds grows with the logarithm of the
    graph's size, also for long chains. Links stay distributed and no pairs are made.
    Links with a null end, and of a node with itself, are ignored.
    """
    links = cut_lineage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _smallest(both).withColumn("low", F.least("a", "low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = _smallest(large)
        links = cut_lineage(large.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                            .unionByName(low.select("a", F.col("low").alias("b"))).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
