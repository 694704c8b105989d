"""Connected components of a table of links, by alternating star contraction."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareclass.session import run_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(id, component)`` for every id that occurs in ``links``, where
    ``component`` is the smallest id reachable from it.

    Each step links the larger neighbours of every node to its smallest
    neighbour, then the smaller ones; long chains halve, and a star is done
    at once.  Every step aggregates minima before it shuffles, so a node with
    very many links does not gather them in one task.  The links are written
    to the shared folder after each step."""
    spark = links.sparkSession
    work = run_dir(spark, "components")
    both = lambda e: e.select("a", "b").union(e.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def large_star(edges: DataFrame) -> DataFrame:
        near = both(edges)
        least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        return near.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))

    def small_star(edges: DataFrame) -> DataFrame:
        down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        joined = down.join(least, "a")
        return joined.select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                             F.col("m").alias("b"))

    def written(e: DataFrame, step: int) -> DataFrame:
        e.where("a != b").distinct().write.parquet(f"{work}/{step}")
        return spark.read.parquet(f"{work}/{step}")

    edges = written(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")), 0)
    before = None
    for step in count(1):
        edges = written(small_star(large_star(edges).distinct()), step)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("id")).distinct().select("id", F.col("id").alias("component"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
