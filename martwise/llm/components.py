"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwise.llm.storage import stored


def _hang_on_smallest(edges: DataFrame, upward: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest of them and the node itself.

    ``upward`` ties only the neighbours above the node; otherwise only those
    below it and the node itself.
    """
    if upward:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    tied = edges.join(lowest, "a")
    if upward:
        return tied.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    below = tied.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return below.union(lowest.select("a", F.col("low").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node with an edge.

    ``edges`` has two columns of longs, in any direction, repeats and loops
    allowed; an edge with a null end is ignored. Large-star and small-star
    steps alternate until no edge changes, each round a written table; the
    number of rounds grows with the logarithm of a component's width.
    """
    a, b = edges.columns
    edges = (edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") != F.col("b"))).distinct())
    edges, before = stored(edges, "edges"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        edges = stored(_hang_on_smallest(_hang_on_smallest(edges, True), False), "edges")
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
