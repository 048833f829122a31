"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textscore.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in `links` (a, b); component is the smallest id reachable.

    Alternates between hanging every neighbour on the smallest neighbour and
    shortening the chains, until nothing changes.  Only the links are
    shuffled, hubs are pre-aggregated, and each step is written to the
    checkpoint folder.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges = cut_lineage(edges, "component-links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _hang(both, lambda v, u, low: v > u)
        edges = cut_lineage(_hang(edges, lambda v, u, low: v <= u), "component-links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots).distinct()


def _hang(edges: DataFrame, moves) -> DataFrame:
    """Link the neighbours b of each a that `moves` picks, and a itself, to the smallest of them all."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    joined = edges.join(lowest, "a")
    moved = joined.where(moves(F.col("b"), F.col("a"), F.col("low"))).select(F.col("b").alias("a"), F.col("low").alias("b"))
    own = lowest.select("a", F.col("low").alias("b"))
    return moved.union(own).where("a <> b").distinct()
