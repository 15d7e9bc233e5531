"""Connected components of a large graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.session import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node in its neighbourhood.

    ``larger`` links the neighbours above the node, otherwise those below it and the node itself.
    """
    both = edges if not larger else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # The minimum is stored before it is joined, so that a node with very many links can be split.
    least = stored(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "star-least")
    linked = both.join(least, "a")
    if larger:
        moved = linked.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    return moved.where(F.col("a") > F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """From undirected edges (a, b): each linked node ``a`` above its component's smallest node ``b``.

    The smallest node itself has no row.  Node values can have any type that orders.
    """
    current = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .where(F.col("a") > F.col("b")).distinct(), "star")
    sign = F.struct(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x"))
    before = current.agg(sign.alias("s")).first()["s"]
    while True:
        current = stored(_star(stored(_star(current, True), "star"), False), "star")
        now = current.agg(sign.alias("s")).first()["s"]
        if now == before:
            return current
        before = now
