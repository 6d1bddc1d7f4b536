"""A prefix trie of conversations: which of them begin alike, and what sharing the beginnings saves.

The prefix of a conversation after d turns is named by two 64-bit words, the XOR of the
hashes of its turns with their places, so that all prefixes come from running sums.  Every
task inserts its conversations, a batch at a time, into a z-fast trie: an edge of the trie
holds all prefixes between two branchings and is found in a hash table under its handle, the
prefix at the edge's two-fattest depth.  A conversation's exit from the trie is then found by a
binary search over depths, not by walking down.  The edges are expanded into one row per
prefix, and equal prefixes of different tasks are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from corvid.functions.joins import bounded_broadcast
from corvid.llm.storage import stored
from corvid.session import ship_package
from corvid.tables import read_table

#: Turns of one conversation that a task handles together.
BLOCK = 2048
#: Prefixes that a task's trie holds before it is written out and started anew.
TRIE_PREFIXES = 500_000
#: Characters of a list of conversation ids that travel as one row.
LIST_BYTES = 1 << 16

Prefix = tuple[int, int]
ROOT: Prefix = (0, 0)
NODE = ["hi", "lo"]


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that the greatest power of two divides."""
    return high & -1 << ((low ^ high).bit_length() - 1)


class Edge:
    """The prefixes of depths (above, above + len(path)], and the conversations that end at the last or below."""

    __slots__ = ("above", "path", "sizes", "children", "ended", "least")

    def __init__(self, above: int, path: list[Prefix], sizes: list[int]):
        self.above, self.path, self.sizes = above, path, sizes
        self.children: dict[Prefix, Edge] = {}
        self.ended, self.least = 0, None

    @property
    def depth(self) -> int:
        return self.above + len(self.path)

    def handle(self) -> Prefix:
        return self.path[two_fattest(self.above, self.depth) - self.above - 1]

    def end(self, conversation: int) -> None:
        self.ended += 1
        self.least = conversation if self.least is None else min(self.least, conversation)


class ZFastTrie:
    """Paths of prefixes from given starts; a path's prefixes name everything before them."""

    def __init__(self):
        self.starts: dict[tuple[int, Prefix], Edge] = {}
        self.handles: dict[Prefix, Edge] = {}
        self.prefixes = 0

    def exit(self, start: Edge, path: list[Prefix]) -> Edge:
        """The deepest edge whose last prefix is on ``path``, by fat binary search."""
        found, low, high = start, start.depth, start.depth + len(path)
        while low < high:
            middle = two_fattest(low, high)
            edge = self.handles.get(path[middle - start.depth - 1])
            if edge is None:
                high = middle - 1
            elif edge.depth <= start.depth + len(path) and path[edge.depth - start.depth - 1] == edge.path[-1]:
                found, low = edge, edge.depth
            else:
                # The path leaves the trie within this edge.
                high = edge.above
        return found

    def insert(self, depth: int, before: Prefix, path: list[Prefix], sizes: list[int], conversation: int) -> None:
        """Add a path that begins after the prefix ``before`` of ``depth`` turns."""
        start = self.starts.get((depth, before))
        if start is None:
            start = self.starts[depth, before] = Edge(depth, [], [])
        edge = self.exit(start, path)
        at = edge.depth - depth
        if at < len(path) and (child := edge.children.get(path[at])):
            # The path leaves the trie inside the child: cut the child there.
            same = self._common(child.path, path[at:])
            edge = self._cut(edge, child, same)
            at += same
        if at < len(path):
            edge.children[path[at]] = edge = self._add(Edge(depth + at, path[at:], sizes[at:]))
            self.prefixes += len(path) - at
        edge.end(conversation)

    @staticmethod
    def _common(a: list[Prefix], b: list[Prefix]) -> int:
        """How many prefixes two paths share; where they part once, they stay apart."""
        low, high = 1, min(len(a), len(b))
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if a[middle - 1] == b[middle - 1] else (low, middle - 1)
        return low

    def _add(self, edge: Edge) -> Edge:
        self.handles[edge.handle()] = edge
        return edge

    def _cut(self, parent: Edge, child: Edge, at: int) -> Edge:
        del self.handles[child.handle()]
        upper = Edge(child.above, child.path[:at], child.sizes[:at])
        child.above, child.path, child.sizes = upper.depth, child.path[at:], child.sizes[at:]
        parent.children[upper.path[0]] = upper
        upper.children[child.path[0]] = child
        self._add(child)
        return self._add(upper)

    def expanded(self) -> Iterator[tuple]:
        """(prefix, depth, prefix before it, size, conversations, least conversation) for every prefix."""
        for (_, before), start in self.starts.items():
            # Parents come before their children in this list.
            edges, above = [start], {id(start): before}
            for edge in edges:
                edges += edge.children.values()
                above |= {id(child): edge.path[-1] if edge.path else before for child in edge.children.values()}
            for edge in reversed(edges):
                for child in edge.children.values():
                    edge.ended += child.ended
                    edge.least = child.least if edge.least is None else min(edge.least, child.least)
            for edge in edges:
                last = above[id(edge)]
                for i, prefix in enumerate(edge.path):
                    yield *prefix, edge.above + i + 1, *last, edge.sizes[i], edge.ended, edge.least
                    last = prefix


class Running(NamedTuple):
    """A running aggregate: the function and how two of its results combine."""

    of: object
    join: object


TOTAL = Running(F.sum, lambda a, b: a + b)
FOLD = Running(F.bit_xor, lambda a, b: a.bitwiseXOR(b))


def accumulated(rows: DataFrame, group: str, order: str, columns: list[str], by: Running, down: bool = False) -> DataFrame:
    """``rows`` with each of ``columns`` aggregated over its ``group`` up to the row, in the order of a number.

    With ``down`` the order descends.  The blocks of a group are handled apart, so that a group that
    holds a large part of all rows does not end in one task.
    """
    sort = lambda name: F.col(name).desc() if down else F.col(name).asc()
    rows = rows.withColumn("_block", F.floor(F.col(order) / BLOCK))
    within = W.partitionBy(group, "_block").orderBy(sort(order)).rowsBetween(W.unboundedPreceding, 0)
    earlier = W.partitionBy(group).orderBy(sort("_block")).rowsBetween(W.unboundedPreceding, -1)
    blocks = rows.groupBy(group, "_block").agg(*[by.of(c).alias(c) for c in columns]) \
        .select(group, "_block", *[F.coalesce(by.of(c).over(earlier), F.lit(0)).alias("_" + c) for c in columns])
    return rows.withColumns({c: by.of(c).over(within) for c in columns}).join(blocks, [group, "_block"]) \
        .withColumns({c: by.join(F.col(c), F.col("_" + c)) for c in columns}).drop("_block", *["_" + c for c in columns])


def turns_in_order(conversations: DataFrame) -> DataFrame:
    """(conv_id, place from 0, turn_hi, turn_lo, size) for every row, ordered by turn, null first.

    Null roles and texts count as empty; equal turns are ordered by role and text.  Rows without
    a conv_id belong to no conversation and are left out.  All rows are sorted together, and a
    conversation may spread over many tasks.
    """
    rows = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    key = ["conv_id", "turn", "role", "text"]
    digest = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), F.col("role"), F.col("text")))
    half = lambda at: F.conv(F.substring(digest, at, 15), 16, 10).cast("long")
    number = F.monotonically_increasing_id()
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = stored(rows.repartitionByRange(parts, *key).sortWithinPartitions(*key).select(
        "conv_id", half(1).alias("turn_hi"), half(17).alias("turn_lo"), F.length("text").cast("long").alias("size"),
        number.alias("number")).withColumn("part", F.shiftright("number", 33)), "ordered-turns")
    earlier = W.partitionBy("conv_id").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    parts_of = placed.groupBy("conv_id", "part").agg(F.min("number").alias("first"), F.count("*").alias("n")) \
        .select("conv_id", "part", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return placed.join(parts_of, ["conv_id", "part"]).select(
        "conv_id", (F.col("number") - F.col("first") + F.col("before")).alias("place"), "turn_hi", "turn_lo", "size")


def prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, hi, lo, size): the name of every prefix of ``turns`` (conv_id, place, turn_hi, turn_lo, size)."""
    named = turns.select("conv_id", (F.col("place") + 1).alias("depth"), "size",
                         F.xxhash64("place", "turn_hi", "turn_lo").alias("hi"), F.xxhash64("turn_lo", "place", "turn_hi").alias("lo"))
    return accumulated(named, "conv_id", "depth", NODE, FOLD)


def trie_nodes(paths: DataFrame) -> DataFrame:
    """(hi, lo, depth, parent_hi, parent_lo, size, n_convs, conv_id) for every different prefix in ``paths``."""
    ship_package(paths.sparkSession)
    columns = ["hi", "lo", "depth", "parent_hi", "parent_lo", "size", "n_convs", "conv_id"]

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows_of(trie: ZFastTrie) -> Iterator[pa.RecordBatch]:
            expanded = trie.expanded()
            while found := list(islice(expanded, 50_000)):
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*found)], columns)

        trie = ZFastTrie()
        for batch in rows:
            for piece in batch.to_pylist():
                path = [(t["hi"], t["lo"]) for t in piece["path"]]
                trie.insert(piece["above"], (piece["before_hi"], piece["before_lo"]), path, [t["size"] for t in piece["path"]], piece["conv_id"])
                if trie.prefixes >= TRIE_PREFIXES:
                    yield from rows_of(trie)
                    trie = ZFastTrie()
        yield from rows_of(trie)

    # A path is cut into pieces of bounded length, which begin after the last prefix of the piece before.
    block = F.floor((F.col("depth") - 1) / BLOCK)
    pieces = paths.groupBy("conv_id", block.alias("block")).agg(F.array_sort(F.collect_list(F.struct("depth", "hi", "lo", "size"))).alias("path"))
    last = F.element_at("path", -1)
    before = pieces.where(F.size("path") == BLOCK).select("conv_id", (F.col("block") + 1).alias("block"), last["hi"].alias("before_hi"), last["lo"].alias("before_lo"))
    started = pieces.join(before, ["conv_id", "block"], "left").select(
        "conv_id", (F.col("block") * BLOCK).alias("above"), F.coalesce("before_hi", F.lit(0)).alias("before_hi"),
        F.coalesce("before_lo", F.lit(0)).alias("before_lo"), "path")
    partial = started.mapInArrow(batches, ", ".join(f"{c} long" for c in columns))
    return partial.groupBy(NODE).agg(*[F.first(c).alias(c) for c in columns[2:6]], F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))


def id_lists(ends: DataFrame) -> DataFrame:
    """(hi, lo, ends_sha256): the SHA-256 of the ascending, comma-joined conv_ids of each node in ``ends``.

    The ids are sorted over all tasks and travel as long strings, so that a node at which very many
    conversations end is hashed from few rows, one after another.
    """
    ship_package(ends.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(found: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found)], [*NODE, "first", "ids"])

        node, ids, size, rows = None, [], 0, []
        for batch in batches:
            for here in zip(*(column.to_pylist() for column in batch.columns)):
                if here[:2] != node or size > LIST_BYTES:
                    if ids:
                        rows.append((*node, ids[0], ",".join(map(str, ids))))
                    node, ids, size = here[:2], [], 0
                    if len(rows) >= 1000:
                        yield packed(rows)
                        rows = []
                ids.append(here[2])
                size += 12
        if ids:
            yield packed([*rows, (*node, ids[0], ",".join(map(str, ids)))])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            rows = []
            for hi, lo, _, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if (hi, lo) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    rows.append((*node, state.hexdigest()))
                node, state = (hi, lo), hashlib.sha256(ids.encode())
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], [*NODE, "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, state.hexdigest())], [*NODE, "ends_sha256"])

    parts = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = [*NODE, "conv_id"]
    lists = ends.select(key).repartitionByRange(parts, *key).sortWithinPartitions(*key).mapInArrow(pack, "hi long, lo long, first long, ids string")
    return lists.repartition(parts, *NODE).sortWithinPartitions(*NODE, "first").mapInArrow(digest, "hi long, lo long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node of the trie of ``turns``, from the root (depth 0) on.

    Columns: conv_id (the least of the node's members), depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens (characters that need not be read again when members
    share their beginnings, over the node's subtree) and ends_sha256 of the members that end here.
    ``conversations.conv_id`` names all members, also those without turns.  Without
    conversations there is no node.
    """
    paths = stored(prefixes(turns), "prefixes")
    nodes = stored(trie_nodes(paths), "trie-nodes")
    members = conversations.select("conv_id").distinct()
    least, n_members = members.agg(F.min("conv_id"), F.count("*")).first()

    children = nodes.groupBy(F.col("parent_hi").alias("hi"), F.col("parent_lo").alias("lo")).agg(F.count("*").alias("n_children"))
    own = (F.col("n_convs") - 1) * F.col("size")
    counted = stored(nodes.join(children, NODE, "left").na.fill(0, ["n_children"]).withColumn("saved_tokens", own)
                     .withColumn("n_leaves", (F.col("n_children") == 0).cast("long")), "counted-nodes")
    # The nodes of which one conversation is the least member form the lower end of its path.  Each
    # such chain is added up from below, and its total is added to the nodes above it on that path.
    chains = counted.groupBy("conv_id").agg(F.min("depth").alias("top"), F.sum("saved_tokens").alias("saved"), F.sum("n_leaves").alias("leaves"))
    below = paths.join(chains.where("top > 1"), "conv_id").where(F.col("depth") < F.col("top")) \
        .groupBy(NODE).agg(F.sum("saved").alias("saved_below"), F.sum("leaves").alias("leaves_below"))
    summed = accumulated(counted, "conv_id", "depth", ["saved_tokens", "n_leaves"], TOTAL, down=True) \
        .join(below, NODE, "left").na.fill(0, ["saved_below", "leaves_below"])
    parents = nodes.select(F.col("hi").alias("parent_hi"), F.col("lo").alias("parent_lo"), F.col("conv_id").alias("parent_conv"))
    inner = parents.join(children.toDF("parent_hi", "parent_lo", "n"), ["parent_hi", "parent_lo"], "left_semi")
    below_root = summed.join(bounded_broadcast(inner), ["parent_hi", "parent_lo"], "left").select(
        *NODE, "conv_id", "depth", F.coalesce("parent_conv", F.lit(least)).alias("parent_conv_id"), "n_convs", "n_children",
        (F.col("n_leaves") + F.col("leaves_below")).alias("n_leaves"), (F.col("saved_tokens") + F.col("saved_below")).alias("saved_tokens"))

    zero, total = F.lit(0).cast("long"), lambda name: F.coalesce(F.sum(name), F.lit(0))
    root = counted.agg(total("n_leaves").alias("n_leaves"), total("saved_tokens").alias("saved_tokens"),
                       F.count(F.when(F.col("depth") == 1, 1)).alias("n_children")).where(F.lit(n_members > 0)).select(
        zero.alias("hi"), zero.alias("lo"), F.lit(least).cast("long").alias("conv_id"), zero.alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"), F.lit(n_members).cast("long").alias("n_convs"), "n_children",
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), "saved_tokens")

    deepest = paths.groupBy("conv_id").agg(F.max(F.struct("depth", *NODE)).alias("end")).select("conv_id", "end.hi", "end.lo")
    ends = members.join(deepest, "conv_id", "left").na.fill(0, NODE)
    return root.unionByName(below_root).join(id_lists(ends), NODE, "left").drop(*NODE) \
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))


def shared_turns(conv_id: Column) -> Column:
    """How many turns a conversation takes over from the first one of its hundred."""
    return F.crc32(conv_id.cast("string").cast("binary")) % 6


def with_shared_openings(turns: DataFrame) -> DataFrame:
    """``turns`` with the first few of each conversation replaced by those of the first conversation of its hundred."""
    openings = turns.where((F.col("conv_id") % 100 == 0) & (F.col("place") < 5)).groupBy(F.col("conv_id").alias("opener")).agg(
        F.array_sort(F.collect_list(F.struct("place", "turn_hi", "turn_lo", "size"))).alias("opening"))
    members = turns.select("conv_id").distinct().withColumn("opener", F.col("conv_id") - F.col("conv_id") % 100)
    taken = F.slice(F.coalesce("opening", F.array()), F.lit(1), F.col("h").cast("int"))
    plan = members.join(openings, "opener", "left").withColumn("h", shared_turns(F.col("conv_id"))).select("conv_id", "h", taken.alias("opening"))
    first = plan.select("conv_id", F.inline("opening"))
    shift = plan.select("conv_id", "h", F.size("opening").alias("taken"))
    own = turns.join(shift, "conv_id").where(F.col("place") >= F.col("h")) \
        .select("conv_id", (F.col("place") - F.col("h") + F.col("taken")).alias("place"), "turn_hi", "turn_lo", "size")
    return first.unionByName(own)


def trie_report(spark: SparkSession, tables: str) -> DataFrame:
    """The prefix trie of all conversations, each beginning with turns of the first one of its hundred."""
    turns = stored(turns_in_order(read_table(spark, tables, "conversations")), "turns")
    return prefix_trie(with_shared_openings(turns), turns)
