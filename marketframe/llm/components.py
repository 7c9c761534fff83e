"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.session import reuse


def _least(links: DataFrame, both_ways: bool) -> DataFrame:
    """Hang the neighbours of each node on the least of them: all larger ones, or all smaller ones and the node."""
    around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else links
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    hung = around.join(least, "a")
    if both_ways:
        return hung.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    return hung.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
        least.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Component of each node in ``links`` (a, b): ``node`` and ``component``, its least node.

    Alternates two steps that hang neighbours on their least node until the
    links form stars. The steps shrink long chains fast, never gather a node's
    neighbours in one row and keep at most as many links as there were.
    """
    spark = links.sparkSession
    links = reuse(spark, links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        links = reuse(spark, _least(_least(links, True), False))
        now = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
