"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpointed


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is its smallest node.

    Each round first links the larger neighbours of every node to its smallest
    neighbour, then the smaller ones.  The rounds end when every node is linked to
    the smallest of its component, after a number of rounds that grows with the
    logarithm of the longest chain.  Links with a null end and links from a node to
    itself are ignored; no links give an empty table.
    """
    links = checkpointed(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
    )
    before, now = None, _state(links)
    while now != before and now[0]:
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionAll(
            links.select("low", "high")
        )
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        large = (
            both.where("other > node")
            .join(least, "node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
            .distinct()
        )
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        links = checkpointed(
            large.join(least, "high")
            .where("low != least")
            .select(F.col("low").alias("high"), F.col("least").alias("low"))
            .unionAll(least)
            .distinct()
        )
        before, now = now, _state(links)
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(
        links.select("low", "low").distinct()
    )
