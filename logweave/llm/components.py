"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.common import staged


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node's smaller neighbours, and the node itself, to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return (links.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            .where("a != b").distinct())


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links (a, b)`` that isn't itself the smallest of its component.

    Alternates two steps that pull nodes towards the smallest one, each a join and an
    aggregation, until the links no longer change; the number of rounds grows with the
    logarithm of the component size.
    """
    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before, now = None, state(current)
    while now != before and now[0]:
        current = staged(_small_star(_large_star(current)), "links")
        before, now = now, state(current)
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
