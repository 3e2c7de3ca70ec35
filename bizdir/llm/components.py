"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizdir.sources.store import write_table


def sizes(edges: DataFrame) -> tuple:
    """The number of edges and a sum over them, which differ once any edge has changed."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """Each node of ``edges`` (a, b) with the smallest node it is linked to: node, root.

    Every round links the neighbours of a node to the smallest among them,
    first the larger neighbours, then the smaller ones. Components turn into
    stars around their smallest node within few rounds, whatever their shape,
    and the number of edges never grows. Each round is written out, which cuts
    the lineage.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = write_table(edges, f"{folder}/edges-0")
    before, step = sizes(edges), 0
    while True:
        step += 1
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(low, "a")
        small = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        edges = write_table(small.union(low.select("a", "low")).distinct(), f"{folder}/edges-{step}")
        now = sizes(edges)
        if now == before:
            break
        before = now
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select("b", "b").distinct())
