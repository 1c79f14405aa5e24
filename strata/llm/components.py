"""Connected components of a table of links, by contracting stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import staged


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of the links (``a``, ``b``), the root being its component's smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones, on the smallest node
    around it. The number of rounds grows with the logarithm of the longest chain.
    """
    links = staged(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        for larger in (True, False):
            around = _both_ways(links) if larger else links
            least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
            hung = around.join(least, "a")
            if larger:
                hung = hung.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            else:
                hung = hung.select("b", "least").unionByName(least.select(F.col("a").alias("b"), "least")).where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            links = staged(hung.distinct(), "stars")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
