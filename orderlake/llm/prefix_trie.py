"""The trie of all prefixes of conversations, built from z-fast tries.

Conversations that begin with the same turns share a path from the root, so a model's cache or a store
needs each shared turn once. A node is a distinct sequence of first turns; its members are the
conversations that start with it.

A turn's hash depends on its position, and a prefix is named by the exclusive or of its turns' hashes (128
bits), so that Spark names every prefix in one running window. Conversations are then sorted by these names and
cut into ranges, each of which one task puts into a z-fast trie (``ZFastTrie``). Only the tries' expanded
nodes are shuffled: a prefix that very many conversations share costs one row per task, however hot it is.

Conversations are given as rows of ``conv_id``, ``position`` (from 1), ``role`` and ``text``; a row with a null
``position`` states a conversation that may have no turns. ``numbered_turns`` makes such rows of a raw table,
where null turns come first and ties are ordered by role and text. Null roles and texts count as empty. Rows
without a ``conv_id`` belong to no conversation and are left out. An empty table has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.tables import stored

ROOT = 0
NAME = ["high", "low"]
NODES = (
    "high bigint, low bigint, parent_high bigint, parent_low bigint, depth bigint, size bigint, n_convs bigint, conv_id bigint"
)


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Turns with their ``position`` from 1 in their conversation: by turn, null first, then role and text."""
    turns = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return turns.select("conv_id", F.row_number().over(order).alias("position"), "role", "text")


# --- the trie of one task ---------------------------------------------------------------------------


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that the largest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Node:
    """A compacted node: the path of ``names`` from below its parent's ``start`` to its own ``end``."""

    __slots__ = ("names", "sizes", "start", "end", "parent", "ends", "member")

    def __init__(self, names: list[int], sizes: list[int], start: int, end: int, parent: Node | None):
        self.names, self.sizes, self.start, self.end, self.parent = names, sizes, start, end, parent
        self.ends, self.member = 0, None

    def end_here(self, conv_id: int) -> None:
        self.ends += 1
        self.member = conv_id if self.member is None else min(self.member, conv_id)


class ZFastTrie:
    """A compacted trie whose nodes are found by hashing, at their two-fattest depth.

    A node covers the depths after its parent's end up to its own. Its handle is the name of its prefix
    at the two-fattest of these depths. A binary search over depths that only tries such depths finds
    the deepest node on a conversation's path with a logarithmic number of look-ups, and the node below
    it, if any, is the exit node, where the conversation leaves the trie or ends.
    """

    def __init__(self):
        self.root = Node([ROOT], [0], -1, 0, None)
        self.handles: dict[int, Node] = {}
        self.below: dict[int, Node] = {}  # nodes by the name of their first depth

    def exit_node(self, names: list[int]) -> Node:
        """The deepest node that shares its first depth with the path ``names``."""
        found, low, high = self.root, 0, len(names) - 1
        while low < high:
            depth = two_fattest(low, high)
            node = self.handles.get(names[depth])
            if node is None:
                high = depth - 1
            elif node.end < len(names) and node.names[node.end] == names[node.end]:
                found, low = node, node.end
            else:
                return node
        return self.below.get(names[found.end + 1], found) if found.end + 1 < len(names) else found

    def insert(self, batch: list[tuple[int, list[int], list[int]]]) -> None:
        """Insert conversations: their id, and the names and text sizes of their prefixes from the root on."""
        for conv_id, names, sizes in batch:
            node = self.exit_node(names)
            shared = self._shared_depth(node, names)
            if shared < node.end:
                node = self._split(node, shared)
            if shared < len(names) - 1:
                node = self._hang(Node(names, sizes, shared, len(names) - 1, node))
            node.end_here(conv_id)

    @staticmethod
    def _shared_depth(node: Node, names: list[int]) -> int:
        low, high = node.start, min(node.end, len(names) - 1)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if node.names[middle] == names[middle] else (low, middle - 1)
        return low

    def _hang(self, node: Node) -> Node:
        self.handles[node.names[two_fattest(node.start, node.end)]] = node
        self.below[node.names[node.start + 1]] = node
        return node

    def _split(self, node: Node, depth: int) -> Node:
        """Cut a node's edge at ``depth``; returns the new node above it."""
        del self.handles[node.names[two_fattest(node.start, node.end)]]
        above = self._hang(Node(node.names, node.sizes, node.start, depth, node.parent))
        node.start, node.parent = depth, above
        self._hang(node)
        return above

    def expanded(self) -> Iterator[tuple[int, int | None, int, int, int, int]]:
        """Name, parent's name, depth, text size, members and smallest member of every prefix."""
        members = {id(self.root): [self.root.ends, self.root.member]}
        nodes = sorted(self.below.values(), key=lambda n: -n.end)
        members.update((id(n), [n.ends, n.member]) for n in nodes)
        for node in nodes:  # deepest first, so a node is whole before its parent takes it over
            count, least = members[id(node)]
            total = members[id(node.parent)]
            total[0] += count
            total[1] = least if total[1] is None else min(total[1], least)
            for depth in range(node.start + 1, node.end + 1):
                yield node.names[depth], node.names[depth - 1], depth, node.sizes[depth], count, least
        if members[id(self.root)][0]:
            yield ROOT, None, 0, 0, *members[id(self.root)]


# --- over all conversations -------------------------------------------------------------------------


def prefixes(conversations: DataFrame) -> DataFrame:
    """One row per conversation and prefix with its name; every conversation has the empty prefix."""
    turns = conversations.where("conv_id IS NOT NULL AND position IS NOT NULL")
    described = [F.col("position").cast("bigint"), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    hashed = turns.select(
        "conv_id",
        F.col("position").cast("bigint").alias("depth"),
        F.octet_length(described[2]).cast("bigint").alias("size"),
        *[F.xxhash64(F.lit(part), *described).alias(part) for part in NAME],
    )
    roots = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct()
    zero = F.lit(0).cast("bigint")
    all_turns = hashed.unionByName(roots.select("conv_id", *[zero.alias(c) for c in ("depth", "size", *NAME)]))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return all_turns.select("conv_id", "depth", "size", *[F.bit_xor(part).over(so_far).alias(part) for part in NAME])


def _joined(high: list[int], low: list[int]) -> list[int]:
    return [(h << 64) | (w & 0xFFFFFFFFFFFFFFFF) for h, w in zip(high, low)]


def _parts(name: int | None) -> tuple[int | None, int | None]:
    if name is None:
        return None, None
    low = name & 0xFFFFFFFFFFFFFFFF
    return name >> 64, low - (1 << 64) if low >> 63 else low


def _trie_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie = ZFastTrie()
    for batch in batches:
        columns = batch.to_pydict()
        names = map(_joined, columns["high"], columns["low"])
        trie.insert(list(zip(columns["conv_id"], names, columns["size"])))
    rows = []

    def packed() -> pa.RecordBatch:
        fields = ["high", "low", "parent_high", "parent_low", "depth", "size", "n_convs", "conv_id"]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], fields)

    for name, parent, *rest in trie.expanded():
        rows.append((*_parts(name), *_parts(parent), *rest))
        if len(rows) == 10_000:
            yield packed()
            rows.clear()
    if rows:
        yield packed()


def trie_nodes(steps: DataFrame) -> DataFrame:
    """Every node with its parent's name, depth, last text's size, members and smallest member."""
    paths = steps.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("depth", "high", "low", "size"))).alias("path"))
    ranges = paths.select("conv_id", *[F.col(f"path.{c}").alias(c) for c in ("high", "low", "size")]).repartitionByRange("high", "conv_id")
    return (
        ranges.mapInArrow(_trie_nodes, NODES)
        .groupBy(*NAME)
        .agg(
            *[F.first(c).alias(c) for c in ("parent_high", "parent_low", "depth", "size")],
            F.sum("n_convs").alias("n_convs"),
            F.min("conv_id").alias("conv_id"),
        )
    )


def subtree_sums(steps: DataFrame, nodes: DataFrame) -> DataFrame:
    """Leaves and saved bytes in every node's subtree.

    A node belongs to its smallest member, so a conversation's own nodes are the last ones on its path.
    It adds their sums to all nodes on its path: to its own what lies below them, to those above all of it.
    """
    own = steps.join(
        nodes.select(*NAME, "conv_id", "n_children", ((F.col("n_convs") - 1) * F.col("size")).alias("saved")), [*NAME, "conv_id"], "left"
    )
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    adds = own.select(
        *NAME,
        F.sum(F.coalesce("saved", F.lit(0))).over(below).alias("saved_tokens"),
        F.max(F.coalesce((F.col("n_children") == 0).cast("bigint"), F.lit(0))).over(below).alias("n_leaves"),
    )
    return adds.groupBy(*NAME).agg(F.sum("saved_tokens").alias("saved_tokens"), F.sum("n_leaves").alias("n_leaves"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, which arrive together and in order; only the running digest is held."""
    node, digest = None, None

    def packed(done: list[tuple[int, int, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({c: [d[i] for d in done] for i, c in enumerate(["high", "low", "ends_sha256"])})

    for batch in batches:
        done = []
        for high, low, conv_id in zip(*[c.to_pylist() for c in batch.columns]):
            if (high, low) == node:
                digest.update(b",%d" % conv_id)
            else:
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = (high, low), hashlib.sha256(b"%d" % conv_id)
        if done:
            yield packed(done)
    if node is not None:
        yield packed([(*node, digest.hexdigest())])


def end_digests(steps: DataFrame) -> DataFrame:
    """For every node where conversations end, the SHA-256 of their ids in ascending order."""
    ends = steps.groupBy("conv_id").agg(F.max_by(F.struct(*NAME), "depth").alias("end")).select("end.*", "conv_id")
    ordered = ends.repartition(*NAME).sortWithinPartitions(*NAME, "conv_id")
    return ordered.mapInArrow(_digests, "high bigint, low bigint, ends_sha256 string")


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """One row per node of the trie of all conversations' prefixes.

    ``conv_id`` is its smallest member and ``parent_conv_id`` its parent's, ``n_convs`` its members,
    ``n_children`` its children, ``n_leaves`` the childless nodes in its subtree. ``saved_tokens`` are the UTF-8
    bytes of text that sharing saves there, ``ends_sha256`` the SHA-256 of the ids that end at the node,
    ascending and comma-joined.
    """
    steps = stored(prefixes(conversations))
    nodes = stored(trie_nodes(steps))
    children = nodes.groupBy(F.col("parent_high").alias("high"), F.col("parent_low").alias("low")).agg(
        F.count(F.lit(1)).alias("n_children")
    )
    counted = stored(nodes.join(children, NAME, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))
    parents = counted.select(
        F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("conv_id").alias("parent_conv_id")
    )
    return (
        counted.join(parents, ["parent_high", "parent_low"], "left")
        .join(subtree_sums(steps, counted), NAME)
        .join(end_digests(steps), NAME, "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
