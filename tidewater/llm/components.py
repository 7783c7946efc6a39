"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import store


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a long, b long); a component is named by its smallest node.

    Each step hangs every node's larger neighbours on its smallest one, then
    its smaller neighbours likewise, until every component is a star. The
    number of steps grows with the logarithm of the longest path.
    """
    edges = store(_pairs(edges.where("a <> b"), "a", "b"), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        hung = _pairs(both.where("b > a").join(lowest, "a"), "b", "low")
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        rest = hung.join(lowest, "a").where("b <> low")
        edges = store(_pairs(lowest.unionByName(rest.select(F.col("b").alias("a"), "low")), "a", "low"), "edges")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if now == before:
            stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
        before = now


def _pairs(edges: DataFrame, a: str, b: str) -> DataFrame:
    return edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
