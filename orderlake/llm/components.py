"""Connected components of a table of links, labelled by their smallest member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` of every node that some link (``a``, ``b``) touches.

    Each round hangs the larger neighbours of every node, then the smaller ones, on the smallest
    node seen there. Links end as stars around the smallest member of each component, after a
    number of rounds that grows with the logarithm of the longest chain. Minima are combined
    before the shuffle, so a node with very many links is no one task's work.
    """
    links = stored(_oriented(links))
    seen = None
    while seen != (now := _state(links)):
        seen = now
        links = stored(_hang_smaller(_hang_larger(links)))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _oriented(links: DataFrame) -> DataFrame:
    return (
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _state(links: DataFrame) -> tuple:
    mixed = F.xxhash64("a", "b")
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(mixed), F.sum(F.shiftright(mixed, 32))).first())


def _hang_larger(links: DataFrame) -> DataFrame:
    """Every node's larger neighbours, linked to the smallest of the node and its neighbours."""
    smallest = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    near = links.join(smallest, F.col("b") == F.col("node"), "left")
    return near.select("a", F.coalesce("low", "b").alias("b")).distinct()


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours, linked to the smallest of them."""
    smallest = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    near = links.join(smallest, F.col("a") == F.col("node")).where(F.col("b") != F.col("low"))
    return smallest.select(F.col("node").alias("a"), F.col("low").alias("b")).unionByName(
        near.select(F.col("b").alias("a"), F.col("low").alias("b"))
    ).distinct()
