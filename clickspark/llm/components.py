"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickspark.llm.tables import stored


def _towards_smallest(pairs: DataFrame) -> DataFrame:
    """Hang everything that ``node`` touches on the smallest of it; ``pairs`` is (node, other)."""
    smallest = pairs.groupBy("node").agg(F.min("other").alias("least"))
    smallest = smallest.withColumn("least", F.least("node", "least"))
    return pairs.join(smallest, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns of one orderable type; rows with a null or with
    equal ends are ignored. Returns (node, root), one row per node that has a
    link, roots included. Each round lets all neighbours above a node, then all
    below it, point at its smallest neighbour, so the number of rounds grows with
    the logarithm of the longest chain. Only a count and a checksum reach the
    Spark driver.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
                   .where((a != b) & a.isNotNull() & b.isNotNull()).distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = edges.union(edges.select("other", "node"))
        above = (_towards_smallest(both).where(F.col("other") > F.col("node"))
                 .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        below = _towards_smallest(above)
        edges = stored(below.select("node", F.col("least").alias("other"))
                       .union(below.select(F.col("other").alias("node"), F.col("least").alias("other")))
                       .where("node != other").distinct(), "links")
    return edges.select("node", F.col("other").alias("root")).union(
        edges.select("other", "other").distinct())
