"""Connected components of very large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanmart.session import checkpoint_root


def _to_least(edges: DataFrame, upward: bool) -> DataFrame:
    """Link each node's neighbours to the least node around it.

    ``upward``: only its greater neighbours; otherwise its lesser ones and itself.
    """
    if upward:
        around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    linked = around.join(least, "a")
    if upward:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    others = linked.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.union(least.select("a", F.col("m").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node reachable from it, for the nodes of ``edges(a, b)``.

    Alternates between linking the greater and the lesser neighbours of every node to the least one
    around it, until only stars remain.  The rounds grow with the logarithm of the longest path, and
    no node's neighbours are ever gathered in one place.  Edges from a node to itself are ignored.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = edges.checkpoint()
    state = None
    while True:
        mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == state:
            break
        state = mark
        edges = _to_least(_to_least(edges, upward=True), upward=False).checkpoint()
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
