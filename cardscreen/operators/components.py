"""Connected components of a graph given as edges between whole numbers.

Alternating large-star / small-star rounds (Kiveris et al., "Connected Components in MapReduce
and Beyond", SoCC 2014): each round is a few grouped minimums and joins, no round emits more edges
than it reads, and the number of rounds grows with the logarithm of the component size rather than
its diameter. Each round's edges are written to the shared checkpoint folder and read back, which
cuts the lineage; only an edge count and a hash per round reach the Spark driver.

A node with very many edges would meet its minimum in a single task. The joins therefore compare
an expression of the node (its complement) instead of the node, so that both sides are shuffled
for the join and adaptive execution can split a crowded key over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardscreen.session import stored


def join_minimum(rows: DataFrame, minimum: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` to a table with one row per ``key`` (a whole number) so that a key with very
    many rows can be split over tasks."""
    other = minimum.withColumnRenamed(key, "_minimum_key")
    matched = F.bitwise_not(F.col(key)) == F.bitwise_not(F.col("_minimum_key"))
    return rows.join(other, matched, how).drop("_minimum_key")


def both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest
    neighbourhood member (itself included)."""
    sym = both_ways(edges)
    smallest = sym.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least("u", "mv").alias("m"))
    larger = join_minimum(sym.where(F.col("v") > F.col("u")), smallest, "u")
    return larger.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    lower = both_ways(edges).where(F.col("v") < F.col("u"))
    smallest = lower.groupBy("u").agg(F.min("v").alias("m"))
    moved = join_minimum(lower, smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = smallest.select("u", F.col("m").alias("v"))
    return moved.unionByName(own).where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``u, component`` for every node that has an edge to another one; ``component`` is the
    smallest node of its group.

    A graph that has not settled after ``max_rounds`` rounds raises an error. The rounds needed
    grow with the logarithm of the largest group, so the default is out of reach for real data.
    """

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first())

    edges = stored(edges.select("u", "v").where(F.col("u") != F.col("v")).distinct(), "components")
    before = state(edges)
    for _ in range(max_rounds):
        edges = stored(small_star(large_star(edges)), "components")
        now = state(edges)
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"the links did not settle within {max_rounds} rounds")
    # settled: every node of a group links straight to the group's smallest node
    smallest = both_ways(edges).groupBy("u").agg(F.min("v").alias("v"))
    return smallest.select("u", F.least("u", "v").alias("component"))
