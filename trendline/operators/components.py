"""Connected components of a large graph, by repeated re-linking to smaller neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from trendline.session import stored


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours (the larger or the smaller ones) to its smallest neighbour."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
    linked = edges.join(least, "u")
    if larger_only:
        linked = linked.filter("v > u")
        out = linked.select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        out = linked.select(F.col("v").alias("u"), F.col("low").alias("v")).union(
            least.select("u", F.col("low").alias("v")))
    return out.filter("u > v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node with an edge; the component is its smallest node.

    ``edges`` has two columns of the same ordered type.  Self-loops, repeats and null ends
    are ignored.  Each round links neighbours to smaller nodes until only stars are left,
    which takes a number of rounds that grows with the logarithm of the longest path.
    """
    a, b = edges.columns
    now = stored(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                 .filter(F.col(a).isNotNull() & F.col(b).isNotNull()).filter("u > v").distinct())
    mark = None
    while True:
        both = now.union(now.select("v", "u"))
        now = stored(_to_smallest(_to_smallest(both, True), False))
        found = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == mark:
            break
        mark = found
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        now.select(F.col("v"), F.col("v")).distinct())
