"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.llm.common import saved


def _smallest(links: DataFrame) -> DataFrame:
    """``near``: the smallest of each node and its neighbours, for the links' first column."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("near"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for each node of ``links`` (a, b).

    In turn, every node's larger neighbours and then its smaller ones are linked to its smallest
    neighbour instead, until only stars are left.  Nodes without a link to another aren't listed.
    """
    links = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("near").alias("b")).distinct())
        near = _smallest(large)
        small = large.join(near, "a")
        links = saved(small.select(F.col("b").alias("a"), F.col("near").alias("b")).where("a != b")
                      .union(near.select("a", F.col("near").alias("b"))).distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
