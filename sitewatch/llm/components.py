"""Connected components of a link table, without collecting links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewatch.sources.sinks import write_table


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable ``node`` as ``component``, for every node of ``a, b`` links.

    Alternates two steps until nothing changes: link every larger neighbour of a node
    to the smallest node around it, then do the same for the node and its smaller
    neighbours. That takes about log(n) rounds however long chains are. Each round is
    stored, so a lost executor costs one round at most. Links to itself and repeated
    links don't matter. Without links there are no rows.
    """
    spark = links.sparkSession
    edges = write_table(spark, links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    state = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()) != state:
        state = now
        both = edges.union(edges.select("v", "u")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        outer = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = outer.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        inner = outer.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        edges = write_table(spark, inner.where("u > v").distinct(), "links")
    stars = edges.groupBy("u").agg(F.min("v").alias("component")).withColumnRenamed("u", "node")
    return stars.union(edges.select("v", "v").distinct())
