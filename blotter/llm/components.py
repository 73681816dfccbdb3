"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.common import stored


def _nearest(links: DataFrame) -> DataFrame:
    """For each ``a``, the smallest node among itself and its ``b``."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))


def _linked_to_least(links: DataFrame) -> DataFrame:
    """Every link of a node moved to the smallest node it knows; both inputs of the join are stored."""
    return links.join(stored(_nearest(links), "components"), "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (``a``, ``b``), named by its smallest node.

    Alternates two steps until nothing changes: each node links its larger neighbours, then its
    smaller ones, to the smallest node it knows.  Links never outnumber the edges given, and the
    number of rounds grows with the logarithm of the longest chain.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                links.select("b", "b").distinct()
            )
        before = state
        both = stored(links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "components")
        large = _linked_to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = stored(large.where("a > b").distinct(), "components")
        moved = _linked_to_least(large)
        small = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(
            moved.select("a", F.col("least").alias("b"))
        )
        links = stored(small.where("a > b").distinct(), "components")
