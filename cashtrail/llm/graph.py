"""Connected components of a large graph, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtrail.llm.tables import stored


def _star(neighbours: DataFrame, outward: bool) -> DataFrame:
    """Hang neighbours (larger ones if outward, else smaller ones and the node) on the least node around."""
    least = neighbours.groupBy("a").agg(F.min("b").alias("root")).withColumn("root", F.least("a", "root"))
    joined = neighbours.join(least, "a")
    if outward:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a != b").distinct()
    return joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b")).where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) that is not itself the least of its component.

    Each pass is two joins on the edges; the number of passes grows with the
    logarithm of the longest chain.  Minima are aggregated before the shuffle,
    and no node's neighbours are gathered in one place.
    """
    def total(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = total(edges)
    while seen[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = stored(_star(_star(both, outward=True), outward=False))
        if (now := total(edges)) == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
