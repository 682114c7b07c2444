"""Connected components of a graph held in a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import written


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node: (node, component).

    ``links`` has the columns a and b (long, not NULL); direction, repeats and links of a
    node with itself don't matter. Each round points every node to the smallest one seen
    among its neighbours and theirs, so chains halve; the links of a round are written
    before the next one, and no node ever gathers its whole component in one task.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a <> b").distinct(), "component-links")
    while True:
        # Large star: what is above a node links to the smallest neighbour of that node.
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        up = (edges.select(F.col("b").alias("node"), F.col("a").alias("above"))
              .join(least.withColumnRenamed("a", "node"), "node")
              .select(F.col("above").alias("a"), F.col("low").alias("b")))
        large = up.where("a <> b").distinct()
        # Small star: a node and what is below it link to the smallest of them.
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                 .select("e.a", "e.b").where("a <> b").distinct())
        following = written(small, "component-links")
        if _same(edges, following):
            return following.select(F.col("a").alias("node"), F.col("b").alias("component"))
        edges = following


def _same(left: DataFrame, right: DataFrame) -> bool:
    def digest(df: DataFrame):
        h = F.xxhash64("a", "b")
        return df.agg(F.count(F.lit(1)), F.sum(h.cast("decimal(20,0)")), F.bit_xor(h)).first()
    return digest(left) == digest(right)
