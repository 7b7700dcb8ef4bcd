"""Connected components of a link table, by alternating large and small stars.

Every round is two grouped minimums and joins over the links, so neither the
links nor a component ever sits in one task or on the driver. The number of
rounds grows with the logarithm of the number of nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.session import checkpoint_root


def _large_star(links: DataFrame) -> DataFrame:
    """Each node points its larger neighbours to its smallest neighbour (or itself)."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low"))
    return (both.join(low, "a").filter("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Each node points its smaller neighbours and itself to the smallest of them."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    joined = links.join(low, "a")
    return (joined.filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(low.select("a", F.col("low").alias("b"))).distinct())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every linked node.

    ``links`` has two bigint columns ``a`` and ``b``; direction, repeats and
    links of a node to itself don't matter. No links give no rows.
    """
    checkpoint_root(links.sparkSession)
    links = (links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        state = now
        links = _small_star(_large_star(links)).checkpoint()
