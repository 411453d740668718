"""Connected components of a link table, as Spark joins.

Every node ends up pointing at the smallest node it can reach. Two steps
alternate (large star and small star): each node's larger neighbours are linked
to its smallest one, then each node's smaller neighbours are. Both keep the
components as they are and never gather a node's neighbours in one row, and
the number of rounds grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autotrail.llm.tables import staged


def _large_star(edges: DataFrame) -> DataFrame:
    both = (edges.select(F.col("node").alias("u"), F.col("root").alias("v"))
            .unionByName(edges.select(F.col("root").alias("u"), F.col("node").alias("v"))))
    smallest = both.groupBy("u").agg(F.min("v").alias("m"))
    return (both.join(smallest, "u").where("v > u")
            .select(F.col("v").alias("node"), F.least("u", "m").alias("root")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("node").agg(F.min("root").alias("m"))
    moved = (edges.join(smallest, "node").where("root > m")
             .select(F.col("root").alias("node"), F.col("m").alias("root")))
    return moved.unionByName(smallest.select("node", F.col("m").alias("root"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``links(a, b)`` to ``(node, root)``: one row per node that isn't its own root.

    Null ends and self-links are ignored; an empty table gives an empty one.
    """
    edges = staged(links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))")).first()
        if state == before or not state[0]:
            return edges
        before = state
        edges = staged(_small_star(_large_star(edges)), "components")
