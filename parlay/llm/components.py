"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlay.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of an edge (a, b).

    Alternates two steps until no edge changes: each node links its larger neighbours, then its
    smaller ones, to the smallest node next to it. The number of edges never grows, and a node with
    many neighbours is only ever aggregated or joined with one row.
    """
    def stars(links: DataFrame) -> DataFrame:
        """``links`` (node, to) with the smallest node next to each one."""
        least = links.groupBy("node").agg(F.min("to").alias("least"))
        return links.join(least, "node").withColumn("least", F.least("least", "node"))

    def checked(links: DataFrame) -> tuple[DataFrame, tuple]:
        links = links.distinct().transform(checkpointed)
        return links, tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, to))")).first())

    links, state = checked(edges.where("a != b").select(F.greatest("a", "b").alias("node"),
                                                        F.least("a", "b").alias("to")))
    while True:
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        larger = stars(both).where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        smaller = stars(larger.distinct())
        links, new_state = checked(
            smaller.select(F.explode(F.array(F.struct("node", F.col("least").alias("to")),
                                             F.struct(F.col("to").alias("node"), F.col("least").alias("to"))))
                           .alias("link")).select("link.*").where("node != to"))
        if new_state == state:
            break
        state = new_state
    return (links.select("node", F.col("to").alias("component"))
            .unionByName(links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()))
