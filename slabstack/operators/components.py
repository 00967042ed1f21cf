"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slabstack.session import checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node next to it."""
    both = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionAll(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node that an edge joins to another node.

    ``component`` is the smallest node reachable. Null ends and loops are ignored; an
    empty edge table gives an empty result. Large-star and small-star steps alternate
    until no edge changes, which takes a number of rounds that grows with the logarithm
    of the graph's size, whatever the order of the nodes along a chain. A node's
    neighbours are only ever reduced to their minimum, never gathered. Each round's edges
    are checkpointed, so a lost executor replays one round at most.
    """
    checkpoint_dir(edges.sparkSession)
    ends = (edges.where(F.col(a) != F.col(b))
            .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")))
    current = ends.distinct().checkpoint()
    seen = None
    while True:
        mark = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == seen or mark[0] == 0:
            break
        seen = mark
        current = _small_star(_large_star(current)).checkpoint()
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
