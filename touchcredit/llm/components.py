"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.common import checkpointed


def _lowest(edges: DataFrame) -> DataFrame:
    """Each node's smallest neighbour below it. Stored, so that the joins with it
    have plain shuffles on both sides, which Spark splits where one node is hot."""
    return checkpointed(edges.groupBy("node").agg(F.min("component").alias("low")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node but the smallest of each component.

    ``links`` has columns a and b; a component is known by its smallest node. Each
    round hangs a node's smaller neighbours, and itself, below the smallest of them,
    and then every node below its neighbour's, until only stars are left. Links to
    itself and null are ignored.
    """
    edges = checkpointed(links.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct())
    state = None
    while True:
        found = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()
        if found == state:
            return edges
        state = found
        joined = edges.join(_lowest(edges), "node")
        hung = joined.select(F.explode(F.array("node", "component")).alias("node"), F.col("low").alias("component"))
        hung = checkpointed(hung.filter("node != component").distinct())
        above = _lowest(hung).withColumnRenamed("node", "component")
        edges = checkpointed(hung.join(above, "component", "left").select("node", F.coalesce("low", "component").alias("component")).distinct())
