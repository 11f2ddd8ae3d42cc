"""Connected components of a graph given as links between numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamland.llm.tables import staged


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
    near = both.filter(F.col("b") > F.col("a")).join(least, F.col("a") == F.col("of"))
    return near.select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
    near = down.join(least, F.col("a") == F.col("of"))
    moved = near.filter(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select(F.col("of").alias("a"), F.col("least").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link: node, component (its smallest node).

    ``links`` has integer columns a and b; loops and repeats are allowed. Large
    and small star steps alternate until the links no longer change, which
    takes about as many rounds as the logarithm of the longest path. The
    driver sees only a count and a checksum of each round.
    """
    current = staged(links.filter("a != b").select("a", "b").distinct(), "links")
    seen = None
    while True:
        sums = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if sums == seen or not sums[0]:
            break
        seen = sums
        current = staged(_small_star(_large_star(current)), "links")
    nodes = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
