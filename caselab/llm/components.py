"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def connected_components(links: DataFrame, work: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (columns ``a``, ``b``).

    Each step hangs the neighbours of a node under the smallest of them, first
    the larger ones and then the smaller ones, until only stars are left; the
    number of steps grows with the logarithm of the longest chain.  Steps are
    written below ``work``, a new folder that all executors see.  Links from
    a node to itself count as nothing.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    before, step = None, 0
    while True:
        edges.write.parquet(f"{work}/{step}")
        edges = spark.read.parquet(f"{work}/{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before, step = now, step + 1
        edges = _smaller(_larger(edges))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def _larger(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a node hangs under the smallest neighbour (or the node itself)."""
    both = edges.union(edges.select("b", "a")).withColumn("least", F.least("a", F.min("b").over(Window.partitionBy("a"))))
    return both.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _smaller(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours hang under the smallest of them."""
    held = edges.withColumn("least", F.min("b").over(Window.partitionBy("a")))
    pairs = F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
    return held.select(pairs.alias("e")).select("e.a", "e.b").filter("a <> b").distinct()
