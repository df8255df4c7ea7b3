"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.llm.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``: the smallest id it reaches.

    Alternates two steps that hang neighbours onto the smallest node near
    them until the links form one star per component, which takes a number
    of rounds that grows with the logarithm of the longest path. Each step
    is a grouped minimum and an equi-join, so a node with very many links
    is summed up before the shuffle. Links with a NULL end are ignored.
    """
    current = materialize(_falling(links.select(F.col("a").alias("node"), F.col("b").alias("to"))), "links")
    state = _state(current)
    while True:
        following = materialize(_to_lowest(_spread_lowest(current)), "links")
        reached = _state(following)
        if reached == state:
            return following.withColumnRenamed("to", "component")
        current, state = following, reached


def _falling(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return (
        links.where(F.col("node") != F.col("to"))
        .select(F.greatest("node", "to").alias("node"), F.least("node", "to").alias("to"))
        .distinct()
    )


def _spread_lowest(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
    lowest = both.groupBy("node").agg(F.min("to").alias("lowest"))
    larger = both.where(F.col("to") > F.col("node")).join(lowest, "node")
    return larger.select(F.col("to").alias("node"), F.least("node", "lowest").alias("to")).distinct()


def _to_lowest(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("node").agg(F.min("to").alias("lowest"))
    others = links.join(lowest, "node").where(F.col("to") != F.col("lowest"))
    return (
        others.select(F.col("to").alias("node"), F.col("lowest").alias("to"))
        .unionByName(lowest.select("node", F.col("lowest").alias("to")))
        .distinct()
    )


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, to))")).first())
