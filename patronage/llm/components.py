"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.shared import stage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has the long columns ``a`` and ``b``.  Returns ``node`` and
    ``component`` for every node but those that are their component's smallest.
    Each round ties a node's larger neighbours, then its smaller ones, to the
    smallest node around it, until every component is a star.  Rounds grow with
    the logarithm of the size of the longest chain; no neighbour list is ever
    gathered, so one node may have any number of links.
    """
    stars = stage(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct(),
        "links",
    )
    mark = None
    while True:
        both = stars.union(stars.select("component", "node")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.least(F.min("other"), "node").alias("component"))
        tied = both.where("other > node").join(smallest, "node").select(F.col("other").alias("node"), "component")
        tied = stage(tied.distinct(), "links")
        smallest = tied.groupBy("node").agg(F.min("component").alias("low"))
        tied = tied.join(smallest, "node").select(F.explode(F.array("node", "component")).alias("node"), F.col("low").alias("component"))
        stars = stage(tied.where("node <> component").distinct(), "links")
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component")), F.sum(F.hash("node", "component"))).first()
        if now == mark:
            return stars
        mark = now
