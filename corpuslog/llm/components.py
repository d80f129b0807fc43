"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a and b, long).

    A component is named by its least node. Links are drawn towards the least
    neighbour, first from greater nodes and then from smaller ones, until they
    form stars. Every turn is checkpointed, so a lost executor costs no more
    than the turn at hand, and the number of turns grows with the logarithm of
    the longest path.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("to").alias("b")).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("to"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("to").alias("b"))
        links = small.where("a != b").distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.toDF("node", "component").union(links.select("b", "b").distinct())
