"""Connected components of a large graph, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcheck.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b), where
    ``component`` is the smallest node that can be reached.

    Each round ties the larger neighbours of every node to its smallest one,
    then does the same with the smaller neighbours. The number of rounds grows
    with the logarithm of the graph, no node's neighbours are gathered in one
    place, and each round is written, so a lost executor costs one round.
    """
    larger_first = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = written(larger_first.where("a != b").distinct(), "links")
    before = None
    while (now := _digest(edges)) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = larger.where("a != b").distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        smaller = edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        edges = written(smaller.union(lowest).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
