"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _towards_least(links: DataFrame) -> DataFrame:
    """Links every node's neighbours, and the node, to the least of them all; links run from larger to smaller."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = both.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.withColumnRenamed("least", "b")).where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component): the least id that each linked node can reach, from links (a, b).

    Nodes without links do not appear.  Each round hooks whole neighbourhoods
    to their least member, so a chain of n nodes takes about log n rounds.
    """
    tips = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = links.select(*tips).where("a > b").distinct().checkpoint()
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before, links = now, _towards_least(links).checkpoint()
    ends = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(ends)
