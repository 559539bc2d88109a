"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import stored


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) of every node that has an edge; the component is its smallest node.

    ``edges`` has columns ``a`` and ``b``.  Nodes are hung under the smallest
    node they can see, first those above them and then those below, until
    nothing changes; the number of rounds grows with the logarithm of the longest
    path.  Each round is a written table, so a lost executor costs one round.
    """
    ordered = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars = stored(ordered, "component-edges")
    before = None
    while (now := _fingerprint(stars)) != before:
        before = now
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        above = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        below = above.groupBy("a").agg(F.min("b").alias("m"))
        hung = above.join(below, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = stored(below.select("a", F.col("m").alias("b")).union(hung).distinct(), "component-edges")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct())
