"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import discard, materialize


def _to_smallest_neighbour(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest node in that node's neighbourhood."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.min("low").alias("low")).select("high", F.least("high", "low").alias("root"))
    return (
        both.join(smallest, "high")
        .where(F.col("low") > F.col("high"))
        .select(F.col("low").alias("high"), F.col("root").alias("low"))
        .distinct()
    )


def _to_smallest_root(links: DataFrame) -> DataFrame:
    """Point a node, and every smaller neighbour it has, at the smallest of those neighbours."""
    smallest = links.groupBy("high").agg(F.min("low").alias("root"))
    siblings = links.join(smallest, "high").where(F.col("low") > F.col("root"))
    return (
        smallest.select("high", F.col("root").alias("low"))
        .unionByName(siblings.select(F.col("low").alias("high"), F.col("root").alias("low")))
        .distinct()
    )


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The component of every node that has a link to another one: ``node``, ``component``.

    ``component`` is the smallest node reachable. Links have no direction; a link with a null end or from a node to
    itself links nothing. Two alternating rewrites shorten the paths until every node points straight at its
    component, so the number of rounds grows with the logarithm of the longest path, and there is no limit on it.
    Each round writes its links to the shared checkpoint folder and drops the round before.
    """
    a, b = F.col(left), F.col(right)
    current = materialize(
        links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links"
    )
    mark = None
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == mark or state[0] == 0:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        mark = state
        shortened = materialize(_to_smallest_root(_to_smallest_neighbour(current)), "links")
        discard(current)
        current = shortened
