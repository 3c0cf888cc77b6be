"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcase.session import scratch_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for all nodes of edges.

    ``edges`` has the long columns ``a`` and ``b``.  Every round points the neighbours of each node
    at the smallest of them, first the larger ones and then the smaller ones, until every edge
    leads to a smallest node.  The number of rounds grows with the logarithm of the longest
    chain.  Each round is stored in the shared checkpoint folder.
    """
    spark = edges.sparkSession
    folder = scratch_folder(spark, "components")

    def stored(links: DataFrame, step: int) -> tuple[DataFrame, tuple]:
        links.where("u != v").distinct().write.parquet(f"{folder}/{step}")
        links = spark.read.schema("u long, v long").parquet(f"{folder}/{step}")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        return links, tuple(state)

    links, state = stored(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")), 0)
    step, before = 0, None
    while state != before:
        step, before = step + 1, state
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links, state = stored(small.union(least), step)
    return links.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component")).union(
        links.select("v", "v").distinct())
