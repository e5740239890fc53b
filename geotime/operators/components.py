"""Connected components of a distributed graph, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotime.session import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: long); a component is its smallest node.

    In each round every node joins one neighbour, itself included, and each joined
    set becomes one node. Odd rounds choose the smallest neighbour, which collapses
    stars around their smallest node at once; even rounds choose the smallest hash,
    which leaves a fixed share of the nodes on average, so the number of rounds
    grows with the logarithm of the largest component. All tables stay distributed
    and are written between rounds.
    """
    left, maps, seed = written(edges.where("a <> b").distinct(), "edges"), [], 0
    while not left.isEmpty():
        seed += 1

        def ranked(node: str, seed: int = seed):
            order = F.col(node) if seed % 2 else F.xxhash64(F.col(node), F.lit(seed))
            return F.struct(order.alias("h"), F.col(node).alias("n"))

        both = left.select("a", "b").union(left.select("b", "a"))
        joined = written(both.groupBy("a").agg(F.min(ranked("b")).alias("_other"))
                         .select(F.col("a").alias("node"), F.least(ranked("a"), F.col("_other"))["n"].alias("parent")), "parents")
        maps.append(joined)
        ends = (left.join(joined.select(F.col("node").alias("a"), F.col("parent").alias("_a")), "a")
                .join(joined.select(F.col("node").alias("b"), F.col("parent").alias("_b")), "b"))
        left = written(ends.where("_a <> _b").select(F.col("_a").alias("a"), F.col("_b").alias("b")).distinct(), "edges")
    if not maps:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    whole = maps[-1]
    for lower in reversed(maps[:-1]):
        upper = whole.select(F.col("node").alias("parent"), F.col("parent").alias("_top"))
        whole = lower.join(upper, "parent", "left").select("node", F.coalesce("_top", "parent").alias("parent"))
    whole = written(whole, "components")
    names = whole.groupBy("parent").agg(F.min("node").alias("component"))
    return whole.join(names, "parent").select("node", "component")
