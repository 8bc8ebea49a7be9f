"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` for every node in links ``a, b``; root is the least node.

    Each round hands every node's neighbours to its least neighbour, first the larger ones,
    then the smaller ones, until only stars are left. No node's neighbours are collected.
    """
    links = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                               F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        links = saved(_to_least(_to_least(links, larger=True), larger=False))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _to_least(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger neighbours (or the smaller ones and the node) to the least of them."""
    both = links.union(links.select("b", "a")).toDF("a", "b") if larger else links
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    pairs = both.join(least, "a")
    if larger:
        pairs = pairs.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        pairs = (pairs.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.toDF("a", "b")))
    return pairs.where("a != b").distinct()
