"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.sources.storage import materialize


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """Labels every node of ``edges(a, b)`` with the smallest node it can reach.

    Alternates two steps until nothing changes: each node ties its larger neighbours to its
    smallest neighbour, then its smaller neighbours to the smallest of them.  Chains shrink
    geometrically, and a hub with very many links costs only partial aggregates and a join
    that can be split.  Every round is written under ``folder``, so a lost executor repeats
    one round at most.

    Null ends and loops are ignored; an empty table gives an empty result.  Returns
    ``node, component`` for nodes with a link.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    current = materialize(pairs.distinct(), f"{folder}/edges-0")
    mark, step = None, 0
    while True:
        seen = current.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("hi", "lo")).alias("x")).first()
        if (seen.n, seen.x) == mark or not seen.n:
            break
        mark, step = (seen.n, seen.x), step + 1
        both = current.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(current.select("lo", "hi"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (
            both.join(lowest, "u").where("v > u")
            .select(F.col("v").alias("hi"), F.least("u", "m").alias("lo")).distinct()
        )
        large = materialize(large, f"{folder}/edges-{step}-large")
        lowest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (
            large.join(lowest, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
            .union(lowest.select("hi", "m")).distinct()
        )
        current = materialize(small, f"{folder}/edges-{step}")
    roots = current.select("lo").distinct()
    return (
        current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        .union(roots.select(F.col("lo"), F.col("lo")))
    )
