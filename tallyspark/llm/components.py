"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: node, component.

    `links` has two id columns; direction, repetition and order don't matter.
    Each round hangs every node's larger neighbours, then its smaller ones, on
    the smallest id next to it, until no link changes.  All state is in written
    tables, so a lost executor costs at most one round.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where("node != low").distinct()
    edges = materialize(edges, "components")
    state = None
    while True:
        summary = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(20,0)"))).first()
        if summary == state or not summary[0]:
            return edges.select("node", F.col("low").alias("component")).union(edges.select("low", "low")).distinct()
        state = summary
        both = edges.union(edges.select("low", "node"))
        smallest = both.groupBy("node").agg(F.min("low").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = both.join(smallest, "node").where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low"))
        larger = larger.distinct()
        lowest = larger.groupBy("node").agg(F.min("low").alias("least"))
        smaller = larger.join(lowest, "node").where("low != least").select(F.col("low").alias("node"), F.col("least").alias("low"))
        edges = materialize(smaller.union(lowest).distinct(), "components")
