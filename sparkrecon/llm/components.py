"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_least(links: DataFrame, larger: bool) -> DataFrame:
    """Move links to each node's least neighbour: those of larger neighbours, or of the node and its smaller ones."""
    sides = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
    if not larger:
        sides = sides.where("b < a")
    least = sides.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    moved = sides.join(least, "a")
    moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")) if larger else (
        moved.where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        .union(least.select("a", F.col("root").alias("b")))
    )
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The least node that each linked node can reach: a (node), b (least node), without the least nodes.

    links: a and b, two long columns; links to itself and repeats do no harm, links with nulls are
    ignored. Links are moved to ever smaller neighbours in turns until none moves, which takes a number
    of turns that grows with the logarithm of the graph; every turn is a pair of joins, cut by a
    checkpoint.
    """
    links = links.select("a", "b").where("a <> b").distinct().checkpoint()
    state = None
    while True:
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state or not now[0]:
            return links
        state = now
        links = _to_least(_to_least(links, larger=True), larger=False).checkpoint()
