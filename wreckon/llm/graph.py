"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckon.llm.store import stored


def _towards_minimum(edges: DataFrame) -> DataFrame:
    """Give every node's larger neighbours the smallest node next to it (or itself)."""
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _smaller_to_minimum(edges: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them. Has u > v."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v")))


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id per linked node.

    ``links`` has two long columns, the ends of undirected links; repeated links, loops
    and nulls are harmless. Returns ``node`` and ``component`` for every node with a link
    to another one. Minima are combined before each shuffle, so a node with very many
    neighbours is no burden, and the number of passes grows with the logarithm of the
    longest path. Each pass is written to the shared folder.
    """
    a, b = links.columns[:2]
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges = stored(edges.distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        before = state
        edges = stored(_smaller_to_minimum(_towards_minimum(edges).distinct()).distinct(), "links")
