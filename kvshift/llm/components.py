"""Connected components of a link table, found by aggregation and joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvshift.session import cut_lineage


def connected_components(links: DataFrame, a: str = "a", b: str = "b", max_rounds: int = 60) -> DataFrame:
    """``(node, component)`` for every node of the links; component is its smallest reachable node.

    Each round rewires every node to the smallest node next to it, first from its larger neighbours,
    then from its smaller ones, until every component is a star around its smallest node.  A node's
    neighbours are never gathered: their minimum is an aggregate, joined back.  The number of rounds
    grows with the logarithm of the longest chain.  Links with a null end are ignored; an empty table
    gives an empty result.
    """
    edges = _canonical(links.select(F.col(a).alias("u"), F.col(b).alias("v")))
    edges = cut_lineage(edges)
    state = _state(edges)
    for _ in range(max_rounds):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = _canonical(_point_to_least(both, larger_only=True))
        edges = cut_lineage(_canonical(_point_to_least(edges, larger_only=False)))
        previous, state = state, _state(edges)
        if state == previous:
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    members = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return members.unionByName(roots)


def _canonical(edges: DataFrame) -> DataFrame:
    """Each link once, larger end first, loops and nulls left out."""
    return edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _point_to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = edges.join(least, "u")
    if larger_only:
        return joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    moved = joined.select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v")))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))"), F.expr("sum(xxhash64(v, u) >> 24)")).first())
