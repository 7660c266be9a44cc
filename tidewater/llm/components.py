"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node
    of the edges ``a``-``b``.

    Alternates two steps that hang each node's neighbours on the smallest one,
    until every component is a star.  Each round is a few joins and grouped
    minima, written to shared storage; the driver sees only two numbers per
    round.  Rounds grow with the logarithm of the longest path.
    """
    lower, upper = F.least("a", "b").alias("v"), F.greatest("a", "b").alias("u")
    stars = stored(edges.where("a <> b").select(upper, lower).distinct(), "edges")
    seen = None
    while True:
        now = tuple(stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first())
        if now == seen:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        seen = now
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        joined = large.join(least, "u")
        small = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
        stars = stored(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "edges")
