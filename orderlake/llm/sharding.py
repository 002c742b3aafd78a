"""Sharding by a tree of weighted hash draws: region, then rack, then shard.

At each node a row draws one child. Child ``c`` of weight ``w`` scores ``-ln(u) / w``, where
``u`` is a hash of the row's key and the child's path, and the lowest score wins. A child's score
depends on nothing but its own weight, so a changed weight moves rows only into or out of the
subtrees whose weights changed. An inner node weighs as much as the shards below it.

A new shard that opens a region of its own changes no other subtree: it takes its share of rows
from everywhere and no row moves between the shards that were there before.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.lake import table_path
from orderlake.llm.tables import shuffle_width

LEVELS = 3


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. A weight of zero keeps the shard empty."""

    number: int
    region: str
    rack: str
    weight: float = 1.0

    def path(self, level: int) -> str:
        return "/".join([self.region, self.rack, str(self.number)][:level])


def with_new_region(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a region of its own, so that rows move only into it."""
    number = max(s.number for s in tree) + 1
    return [*tree, Shard(number, f"region-of-{number}", f"rack-of-{number}", weight)]


def even_tree(shards: int, founded: int = 16, racks_per_region: int = 2, shards_per_rack: int = 2) -> list[Shard]:
    """Shards 0 to ``shards - 1`` of equal weight.

    The first ``founded`` fill racks and regions in turn, every later one opens a region. The number
    of shards alone decides the tree, and from ``founded`` on one more takes rows only into itself.
    """
    tree = [
        Shard(n, f"region{n // (racks_per_region * shards_per_rack)}", f"rack{n // shards_per_rack}")
        for n in range(min(shards, founded))
    ]
    while len(tree) < shards:
        tree = with_new_region(tree)
    return tree


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The shard number that a key draws. Equal keys share a shard, and so do all null keys."""
    children: dict[str, dict[str, float]] = {}
    for shard in tree:
        if shard.weight > 0:
            for level in range(LEVELS):
                below = children.setdefault(shard.path(level), {})
                below[shard.path(level + 1)] = below.get(shard.path(level + 1), 0.0) + shard.weight
    if not children:
        raise ValueError("a shard tree needs at least one shard of positive weight")
    nodes = F.create_map(
        *[
            x
            for path, below in children.items()
            for x in (
                F.lit(path),
                F.array(*[F.struct(F.lit(p).alias("path"), F.lit(w).alias("weight")) for p, w in below.items()]),
            )
        ]
    )

    def score(child: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, child["path"]), 11)
        uniform = (draw + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(uniform) / child["weight"]).alias("score"), child["path"].alias("path"))

    path = F.lit("")
    for _ in range(LEVELS):
        path = F.array_min(F.transform(F.element_at(nodes, path), score))["path"]
    return F.substring_index(path, "/", -1).cast("int")


def numbered(rows: DataFrame, group: str, order: list[str], name: str = "slot") -> DataFrame:
    """Number the rows of each group from 0 without gaps, in a hashed order of ``order``.

    Each group is spread over as many buckets as the session has shuffle partitions. Rows are
    numbered within their bucket and moved up by the rows of the buckets before it, so no group
    has to fit in one task. Rows that agree in all of ``order`` take neighbouring numbers.
    """
    bucket, before = f"{name}_bucket", f"{name}_before"
    spread = rows.withColumn(bucket, F.pmod(F.xxhash64(*order), F.lit(shuffle_width(rows))))
    counts = spread.groupBy(group, bucket).agg(F.count(F.lit(1)).alias(before))
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0)))
    within = Window.partitionBy(group, bucket).orderBy(*order)
    return (
        spread.withColumn(name, F.row_number().over(within).cast("bigint") - 1)
        .join(offsets, [group, bucket])
        .withColumn(name, F.col(name) + F.col(before))
        .drop(bucket, before)
    )


def sharded(documents: DataFrame, tree: list[Shard]) -> DataFrame:
    """The documents with ``shard`` and ``slot``, their place in it; every row is kept.

    Columns of these names are replaced. The key is ``doc_id``: rows without one share a shard.
    """
    kept = [c for c in documents.columns if c.lower() not in ("shard", "slot")]
    placed = documents.select(
        F.struct(*kept).alias("document"), "doc_id", shard_of(F.col("doc_id"), tree).alias("shard")
    )
    return numbered(placed, "shard", ["doc_id"]).select("document.*", "shard", "slot")


def document_shards_job(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document, and the shard it would take with one shard more."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    text = F.coalesce("text", F.lit(""))
    described = documents.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return sharded(described, even_tree(shards)).select(
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        shard_of(F.col("doc_id"), even_tree(shards + 1)).alias("grown_shard"),
    )
