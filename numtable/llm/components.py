"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from numtable.llm.common import store


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for each id in ``links(a, b)``: the smallest id it can reach.

    Alternates large-star and small-star steps, which keep the number of links
    and need few rounds.  Minima are aggregated before the shuffle, and every
    round is written to the shared folder.
    """
    spark = links.sparkSession
    edges = store(spark, links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Links whose larger end is already a smallest id stay as they are, through its own minimum.
        large = large.unionByName(least.where("m < a").select("a", F.col("m").alias("b"))).where("a <> b").distinct()
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(down, "a").select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b")).unionByName(
            down.select("a", F.col("m").alias("b")))
        edges = store(spark, small.where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges.groupBy("a").agg(F.min("b").alias("component")).select(F.col("a").alias("id"), "component").unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        mark = now
