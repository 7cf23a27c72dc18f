"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.common import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``label`` (the smallest node reachable) of every node of ``links`` (a, b).

    Each round hangs the neighbours of a node on the smallest node near it, first the larger ones,
    then the smaller ones; the number of rounds grows with the logarithm of the longest chain. The
    links stay in tables of the shared folder, and hubs are pre-aggregated before each shuffle.
    """
    links = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.join(low, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        links = staged(small.select("b", "low").union(low.select("a", "low")).toDF("a", "b")
                       .where("a <> b").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("label", F.col("node"))
    return links.toDF("node", "label").union(roots)
