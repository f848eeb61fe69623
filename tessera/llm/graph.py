"""Connected components of a graph that only tables hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (a, b) the smallest node that it can reach: (node, root).

    A union-find over tables: every node hooks its neighbours to the smallest
    one that it knows, first the larger neighbours, then the smaller ones and
    itself, until the links form stars around the roots.  Each step takes a
    minimum per node, which Spark combines before the shuffle, so a node with
    very many links burdens no single task.  Passes grow with the logarithm of
    the longest chain.
    """
    hooked = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "links")
    before = None
    while True:
        sign = hooked.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sign == before:
            return hooked.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                hooked.select(F.col("b"), F.col("b"))).distinct()
        before = sign
        both = hooked.union(hooked.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        hooked = stored(smaller.union(least).distinct(), "links")
