"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.llm.store import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a, b)`` with the smallest node it can reach: ``(node, component)``.

    Each round hangs the larger neighbours of every node below its smallest neighbour, then the smaller
    ones, until all edges are stars around their component's smallest node; the number of rounds grows
    with the logarithm of the longest path. Nulls and loops are ignored. Nothing is collected but a
    checksum of the edges.
    """
    edges = stored(_tidy(edges.select("a", "b")), "edges")
    seen = None
    while (state := _state(edges)) != seen:
        seen = state
        edges = stored(_small_star(_large_star(edges)), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _tidy(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node to the smaller."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node below the smallest neighbour of that node (or the node itself)."""
    lowest = edges.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("lowest"))
    return _tidy(edges.join(lowest, "b", "left").select("a", F.coalesce("lowest", "b").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang every node and its smaller neighbours below the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("lowest"))
    moved = edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("lowest").alias("b"))
    return _tidy(moved.union(lowest.select("a", F.col("lowest").alias("b"))))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
