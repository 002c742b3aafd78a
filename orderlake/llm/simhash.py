"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Equal fingerprints are one point. Two points that differ in at most ``MOST_BITS`` of 64 bits agree
on all but ``MOST_BITS`` of any blocks the bits are cut into, so they share a group in at least one
of the groupings by such agreeing blocks. Every group is a vantage-point node: its points are put in order of
their Hamming distance to one of them, and by the triangle inequality only points whose distances
differ by at most ``MOST_BITS`` are compared. A group too large for one task is cut into shards by these
distances, and shards within the bound are searched together. Nothing else is left out, so no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from orderlake.lake import table_path
from orderlake.llm.components import components
from orderlake.llm.tables import small_side, stored

SHINGLE_WORDS = 4
MOST_BITS = 4
SEED = 42
# Most points that one shard may hold; two shards are searched together.
SHARD_POINTS = 1024
# Bits are cut into more blocks, which make smaller groups, when groups would exceed this size.
GROUP_POINTS = 1024
HASHES_AT_ONCE = 65_536


def simhash(text: str | None) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer; 0 without words.

    A-Z are lower-cased and words are split at ASCII white space. Repeated shingles count as often
    as they occur; a text shorter than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(SHINGLE_WORDS, len(words))
    starts, ends = starts[: len(words) - size + 1], ends[size - 1 :]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(starts), HASHES_AT_ONCE):
        spans = zip(starts[i : i + HASHES_AT_ONCE].tolist(), ends[i : i + HASHES_AT_ONCE].tolist())
        hashes = np.array([digest(line[a:b], SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


@F.pandas_udf(LongType())
def simhash_column(texts: pd.Series) -> pd.Series:
    return pd.Series([simhash(t) for t in texts], dtype="int64")


def fingerprinted(documents: DataFrame) -> DataFrame:
    """Stored ``doc_id`` and ``fingerprint`` of every document."""
    return stored(documents.select("doc_id", simhash_column("text").alias("fingerprint")))


def agreeing_blocks(points: int, most_bits: int = MOST_BITS) -> list[int]:
    """Bit masks such that any two close fingerprints agree on all bits of at least one.

    The 64 bits are cut into blocks; each mask leaves out ``most_bits`` of them. More blocks
    give longer masks and so smaller groups, but also more masks.
    """
    for blocks in range(most_bits + 1, 2 * most_bits + 1):
        if points >> (64 * (blocks - most_bits) // blocks) <= GROUP_POINTS:
            break
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(masks, blocks - most_bits)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def searched_together(points: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Each point once per search ``cell`` it takes part in; every close pair meets in one.

    ``points`` are stored rows of ``id`` and ``fingerprint``, each fingerprint once.
    """
    masks = agreeing_blocks(points.count(), most_bits)
    keyed = points.select(
        "id",
        "fingerprint",
        F.explode(
            F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(_signed(m)))) for i, m in enumerate(masks)])
        ).alias("block_group"),
    )
    crowded = small_side(
        stored(
            keyed.groupBy("block_group")
            .agg(F.count(F.lit(1)).alias("points"), F.min("fingerprint").alias("vantage"))
            .where(F.col("points") > SHARD_POINTS)
            .select("block_group", "vantage")
        )
    )
    placed = keyed.join(crowded, "block_group", "left")
    roomy = placed.where("vantage IS NULL").select("id", "fingerprint", F.col("block_group").alias("cell"))
    shelled = placed.where("vantage IS NOT NULL").select(
        "id", "fingerprint", "block_group", _distance(F.col("fingerprint"), F.col("vantage")).alias("shell")
    )
    # A shell with too many points is cut further, by hash.
    shells = stored(
        shelled.groupBy("block_group", "shell")
        .agg(F.ceil(F.count(F.lit(1)) / SHARD_POINTS).cast("int").alias("parts"))
    )
    shards = shells.select("block_group", "shell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    one, other = shards.alias("one"), shards.alias("other")
    overlapping = one.join(other, "block_group").where(
        F.abs(F.col("one.shell") - F.col("other.shell")) <= most_bits
    )

    def shard(side: str) -> Column:
        return F.struct(F.col(f"{side}.shell"), F.col(f"{side}.part"))

    cells = overlapping.select(
        "block_group",
        F.col("one.shell").alias("shell"),
        F.col("one.part").alias("part"),
        F.xxhash64("block_group", F.array_sort(F.array(shard("one"), shard("other")))).alias("cell"),
    )
    crowds = (
        shelled.join(small_side(shells), ["block_group", "shell"])
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int"))
        .join(small_side(stored(cells)), ["block_group", "shell", "part"])
        .select("id", "fingerprint", "cell")
    )
    return roomy.unionByName(crowds)


def merged_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels (the smallest index of each set) after joining the sets of ``a[i]`` and ``b[i]``."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        open_links = low != high
        if not open_links.any():
            return labels
        a, b, low, high = a[open_links], b[open_links], low[open_links], high[open_links]
        np.minimum.at(labels, high, low)
        while (jumped := labels[labels]).tobytes() != labels.tobytes():
            labels = jumped


def local_links(cells: np.ndarray, prints: np.ndarray, ids: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all close points within each cell; ``cells`` is sorted.

    A cell's first point is its vantage point. Points stand in order of their distance to it, so a point is compared
    with those after it until their distances differ by more than ``most_bits``. Instead of all close pairs, each
    point is linked to the first point of its set.
    """
    labels = np.arange(len(cells))
    prints = prints.view(np.uint64)  # bitwise_count would take a negative number's absolute value
    shell = np.bitwise_count(prints ^ prints[np.searchsorted(cells, cells)]).astype(np.int64)
    order = np.lexsort((shell, cells))
    prints, ids, shell = prints[order], ids[order], shell[order]
    ends = np.searchsorted(cells, cells, side="right")
    at, shift = labels.copy(), 1
    while len(at := at[at + shift < ends[at]]) and len(at := at[shell[at + shift] - shell[at] <= most_bits]):
        near = np.bitwise_count(prints[at] ^ prints[at + shift]) <= most_bits
        if near.any():
            labels = merged_labels(labels, at[near], at[near] + shift)
        shift += 1
    moved = labels != np.arange(len(labels))
    return ids[moved], ids[labels[moved]]


def _links_of_partition(most_bits: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search the cells of one sorted partition; the last cell of a batch waits for the next."""
    rest: list[np.ndarray] | None = None
    for batch in batches:
        columns = [batch.column(n).to_numpy(zero_copy_only=False) for n in ("cell", "fingerprint", "id")]
        if rest is not None:
            columns = [np.concatenate(pair) for pair in zip(rest, columns)]
        whole = np.searchsorted(columns[0], columns[0][-1]) if len(columns[0]) else 0
        rest = [c[whole:] for c in columns]
        if whole:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in local_links(*[c[:whole] for c in columns], most_bits)], ["a", "b"]
            )
    if rest is not None and len(rest[0]):
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in local_links(*rest, most_bits)], ["a", "b"])


def near_duplicate_groups(documents: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``most_bits`` bits are linked; the component is
    the smallest ``doc_id`` that links reach. Texts without words share fingerprint 0. Rows without
    a ``doc_id`` take part, and carry the component of the others in their group, if any.
    """
    prints = fingerprinted(documents)
    points = stored(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).where(F.col("id").isNotNull())
    )
    links = (
        searched_together(points, most_bits)
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(lambda batches: _links_of_partition(most_bits, batches), "a bigint, b bigint")
    )
    reached = components(links).withColumnRenamed("node", "id")
    groups = points.join(reached, "id", "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(groups, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(documents: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """One document of each group, the one with the smallest ``doc_id``, with all its columns.

    Of rows that repeat a ``doc_id``, one stays. Rows without a ``doc_id`` all stay.
    """
    groups = near_duplicate_groups(documents, most_bits).where("doc_id IS NOT NULL")
    judged = stored(
        groups.groupBy("doc_id").agg(
            F.min(F.col("doc_id") == F.col("component_id")).alias("first"), F.count(F.lit(1)).alias("rows")
        ).where("NOT first OR rows > 1")
    )
    kept = documents.join(small_side(judged.select("doc_id")), "doc_id", "left_anti").select(documents.columns)
    repeated = judged.where("first").select("doc_id")
    once = documents.join(small_side(repeated), "doc_id", "left_semi").select(documents.columns)
    return kept.unionByName(once.dropDuplicates(["doc_id"]))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return near_duplicate_groups(documents).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
