"""Connected components of an undirected graph held as an edge DataFrame.

Alternating star contractions: a large step links every larger neighbour of a node to the
smallest id the node knows, a small step links the node and its smaller neighbours to that
id.  Both keep the components and only ever shorten paths, so every component turns into a
star around its smallest id after a number of rounds that grows with the logarithm of the
component size, whatever the order of ids along a chain.  Each round is two aggregations
and two joins; rounds are checkpointed to keep the lineage short.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    """Edges are ``(hi, lo)``; every neighbour above a node moves to the node's minimum."""
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select(
        F.col("u").alias("lo"), F.least("u", "m").alias("m"))
    return edges.join(least, "lo").select("hi", F.col("m").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node and its lower neighbours move to the smallest of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    lower = edges.join(least, "hi").where(F.col("lo") > F.col("m")).select(
        F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return lower.unionByName(least.select("hi", F.col("m").alias("lo"))).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         on_round: Callable[[int], None] | None = None) -> DataFrame:
    """``(node, component)`` for every node of ``edges``; component = smallest node id.

    Self-edges are allowed and make isolated nodes appear in the result.  Edges with a
    null end are ignored.  ``on_round`` is called with the number of each finished round.
    """
    ends = edges.select(F.greatest(src, dst).alias("hi"), F.least(src, dst).alias("lo"),
                        (F.col(src).isNotNull() & F.col(dst).isNotNull()).alias("whole"))
    ends = ends.where("whole").select("hi", "lo").distinct().checkpoint(eager=True)
    alone = ends.where(F.col("hi") == F.col("lo")).select("hi")
    links = ends.where(F.col("hi") != F.col("lo"))

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())

    before, rounds = state(links), 0
    while before[0]:
        links = _small_star(_large_star(links)).checkpoint(eager=True)
        after, rounds = state(links), rounds + 1
        if on_round:
            on_round(rounds)
        if after == before:
            break
        before = after
    centres = links.select("lo").distinct().select(F.col("lo").alias("hi"), "lo")
    lone = alone.select("hi", F.col("hi").alias("lo"))
    return (links.unionByName(centres).unionByName(lone)
                 .groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("component")))
