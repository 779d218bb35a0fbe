"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubsheets.session import stage_table


def _with_lowest(pairs: DataFrame) -> DataFrame:
    """Each (u, v) with ``low``, the smallest v of its u.

    The minima are written first: Spark then knows their size, and either
    broadcasts them or joins with both sides shuffled, where it can split a hub.
    """
    low = stage_table(pairs.groupBy("u").agg(F.min("v").alias("low")), "component-minima")
    return pairs.join(low, "u")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) from edges ``u``, ``v``.

    Alternates two steps until the edges form stars: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Each step keeps
    the components, and the rounds grow with the logarithm of the longest path.
    Nodes can have any orderable type. Edges with a null end and loops are
    ignored; a root has no row of its own.
    """
    u, v = F.col("u"), F.col("v")
    edges = edges.filter(u != v).select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v"))
    edges = stage_table(edges.distinct(), "component-edges")
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select(v, u))
        large = _with_lowest(both).filter(v > u).select(v.alias("u"), F.least(u, F.col("low")).alias("v"))
        large = stage_table(large.distinct(), "component-edges")
        small = _with_lowest(large)
        small = small.select(u, F.col("low").alias("v")).union(
            small.filter(v != F.col("low")).select(v, F.col("low")))
        edges = stage_table(small.distinct(), "component-edges")
        now = _state(edges)
        if now == before:
            break
        before = now
    return edges.select(u.alias("node"), v.alias("root"))
