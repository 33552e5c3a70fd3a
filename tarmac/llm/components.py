"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.sources.tables import durable


def _smallest(edges: DataFrame) -> DataFrame:
    """Each ``a`` with the smallest ``b`` beside it."""
    return edges.groupBy("a").agg(F.min("b").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a node now points to the node's smallest neighbour (or itself)."""
    least = _smallest(edges).select(F.col("a").alias("b"), "m")
    return (edges.join(least, "b", "left")
            .select("a", F.least("b", "m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours now point to the smallest of them."""
    joined = edges.join(_smallest(edges), "a")
    return (joined.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                            F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
                          .alias("e")).select("e.a", "e.b").where("a > b").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of an undirected graph.

    ``edges`` has two long columns, ``a`` and ``b``. The result has one row per node that an edge
    joins to another: ``node`` and ``root``, the smallest node it can reach. Loops, repeated edges
    and edges with a null end are ignored; no edges give no rows.

    Each round shuffles edges only, a hot node is aggregated before the shuffle, and the number of
    rounds grows with the logarithm of the graph's width. Every round is checkpointed."""
    state = (edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                          F.least("a", "b").alias("b")).distinct())
    state, seen = durable(state), None
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            return state.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                state.select("b", "b").distinct())
        seen, state = now, durable(_small_star(_large_star(state)))
