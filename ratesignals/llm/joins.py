"""Joins with a side whose size is known only at run time, and graph components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ratesignals.session import materialize

#: Rows, or entries of their arrays, of a few numbers that may be sent to every executor (about 50 MB).
BROADCAST_ROWS = 1_000_000


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Marks narrow rows for broadcast if they and their arrays' entries number at most ``rows``.

    Beyond that the join shuffles both sides, and adaptive execution splits
    hot keys.  Pass a table that was written already: it is counted here.
    """
    arrays = [F.sum(F.size(f.name)) for f in df.schema if isinstance(f.dataType, ArrayType)]
    held = sum(n or 0 for n in df.agg(F.count("*"), *arrays).first())
    return F.broadcast(df) if held <= rows else df


def without(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose ``doc_id`` isn't in ``dropped``; those without an id stay."""
    ids = materialize(dropped.select(F.col("doc_id").alias("_dropped")).distinct(), "dropped")
    return documents.join(small_side(ids), F.col("doc_id") == F.col("_dropped"), "left_anti")


def components(edges: DataFrame, checks: int = 60) -> DataFrame:
    """Smallest node reachable from each node of an undirected graph.

    ``edges`` has columns ``a`` and ``b``; the result has ``node`` and
    ``component``.  Alternates two star steps: every node hands its smallest
    neighbour first to its larger, then to its smaller neighbours, until each
    component is a star around its smallest node.  A step moves as many rows
    as there are edges, whatever the size of a component.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges = edges.checkpoint()
    before = None
    for _ in range(checks):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = edges.where("a > b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        near = edges.join(least, "a")
        edges = near.select(F.col("b").alias("a"), F.col("m").alias("b")).union(near.select("a", F.col("m").alias("b")))
        edges = edges.where("a > b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
    raise RuntimeError(f"components did not settle in {checks} steps")
