"""The prefix trie of conversations: which openings are shared and what
storing each only once saves.

A node is a distinct sequence of first turns. Turns travel as checksums, so
texts never leave the task that reads them, and equal conversations become one
sequence with a count. The sequences are dealt to range shards. A shard gives
its turns small integers and holds them in a ternary search tree: each node
has the next turn below it and smaller and larger turns beside it. Sequences
go in median first, which keeps the tree flat. A pass from the last node made
to the first adds up members, leaves and savings.

Only openings of a shard's first and last sequence can continue in another
shard. These nodes are handed over open and merged in one pass in shard order
that remembers no more than the current path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epispark.llm.storage import stored

SHARD_TURNS = 500_000  # turns of distinct conversations in a shard, about
ID_BLOCK = 100_000  # width of an id range that is written as one text
NONE = -1

_COUNTS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in _COUNTS]
    + [("ends", pa.string()), ("above", pa.binary()), ("at", pa.binary()), ("bytes", pa.int64()), ("shard", pa.int64()), ("step", pa.int64())]
)
_COLUMNS = ", ".join(f"{c} long" for c in _COUNTS) + ", ends string, above binary, at binary, bytes long, shard long, step long"


@dataclass
class SearchTree:
    """A ternary search tree over integer turns; node 0 is the textless root.

    ``parent`` is the node of the turn before, which is always older than the
    node itself.
    """

    turn: list[int] = field(default_factory=lambda: [NONE])
    smaller: list[int] = field(default_factory=lambda: [NONE])
    larger: list[int] = field(default_factory=lambda: [NONE])
    below: list[int] = field(default_factory=lambda: [NONE])
    parent: list[int] = field(default_factory=lambda: [NONE])

    def _new(self, turn: int, parent: int) -> int:
        for column, value in ((self.turn, turn), (self.smaller, NONE), (self.larger, NONE), (self.below, NONE), (self.parent, parent)):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, sequence: list[int]) -> list[int]:
        """Add a sequence; returns its nodes from the root on."""
        path = [0]
        for turn in sequence:
            links, holder = self.below, path[-1]
            while links[holder] != NONE and self.turn[links[holder]] != turn:
                holder = links[holder]
                links = self.smaller if turn < self.turn[holder] else self.larger
            if links[holder] == NONE:
                links[holder] = self._new(turn, path[-1])
            path.append(links[holder])
        return path


def medians_first(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of every range before its halves."""
    ranges = [(0, n)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(middle + 1, high), (low, middle)]


def _shard_nodes(rows: list[dict], shard: int) -> Iterator[dict]:
    """Nodes of a shard's sequences. Those that other shards may share come
    without their parent and final sums, and with ``at`` set."""
    code = {turn: k for k, turn in enumerate(sorted({t for r in rows for t in r["path"]}))}
    rows = sorted(rows, key=lambda r: [code[t] for t in r["path"]])
    tree, ends, paths, size = SearchTree(), {}, {}, [0]
    for k in medians_first(len(rows)):
        path = tree.insert([code[t] for t in rows[k]["path"]])
        size += [0] * (len(tree.turn) - len(size))
        for node, n_bytes in zip(path[1:], rows[k]["sizes"]):
            size[node] = n_bytes
        ends[path[-1]] = rows[k]
        if k in (0, len(rows) - 1):
            paths[k] = path
    number = len(tree.turn)
    depth, children, leaves, saved = ([0] * number for _ in range(4))
    for node in range(1, number):
        depth[node] = depth[tree.parent[node]] + 1
    first = [ends[k]["conv_id"] if k in ends else None for k in range(number)]
    members = [ends[k]["n"] if k in ends else 0 for k in range(number)]

    turns, at = list(code), {}
    for path in paths.values():  # the nodes that other shards may share, named by their whole opening
        name = b""
        for node in path:
            name = at[node] = hashlib.md5(name + (turns[tree.turn[node]] if node else b"")).digest()
    step = {node: k for k, node in enumerate(dict.fromkeys([*paths[0], *paths[len(rows) - 1]]))}
    for node in range(number - 1, -1, -1):
        above = tree.parent[node]
        if node not in at:
            leaves[node] = leaves[node] or 1
            saved[node] += (members[node] - 1) * size[node]
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]
        if node:
            members[above] += members[node]
            first[above] = first[node] if first[above] is None else min(first[above], first[node])
    for node in range(number):
        above = tree.parent[node]
        yield {
            "conv_id": first[node], "depth": depth[node], "n_convs": members[node], "n_children": children[node], "n_leaves": leaves[node], "saved_bytes": saved[node],
            "ends": ends[node]["ends"] if node in ends else None, "above": at.get(above), "parent_conv_id": None if above in at or not node else first[above],
            "at": at.get(node), "bytes": size[node], "shard": shard, "step": step.get(node),
        }


def _batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == 10_000:
            yield pa.RecordBatch.from_pylist(held, schema=_SCHEMA)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema=_SCHEMA)


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [row for batch in batches for row in batch.to_pylist()]
    if rows:
        yield from _batches(_shard_nodes(rows, TaskContext.get().partitionId()))


def _merged(rows: Iterator[dict]) -> Iterator[dict]:
    """Whole nodes from the open ones of all shards, which come in shard order
    and within a shard along its first and then its last sequence."""
    path: list[dict] = []

    def close(depth: int) -> Iterator[dict]:
        while len(path) > depth:
            node = path.pop()
            node["n_leaves"] = node["n_leaves"] or 1
            node["saved_bytes"] += (node["n_convs"] - 1) * node["bytes"]
            if path:
                path[-1]["n_children"] += 1
                path[-1]["n_leaves"] += node["n_leaves"]
                path[-1]["saved_bytes"] += node["saved_bytes"]
            yield node

    for row in rows:
        depth = row["depth"]
        if depth < len(path) and path[depth]["at"] == row["at"]:
            open_node = path[depth]
            for name in ("n_convs", "n_children", "n_leaves", "saved_bytes"):
                open_node[name] += row[name]
            open_node["conv_id"] = min(open_node["conv_id"], row["conv_id"])
            open_node["ends"] = open_node["ends"] or row["ends"]
        else:
            yield from close(depth)
            path.append(row)
    yield from close(0)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _batches(_merged(row for batch in batches for row in batch.to_pylist()))


@dataclass
class PrefixTrie:
    """``nodes`` of the trie, and where each conversation ends in it:
    ``conversations`` (conv_id, ends) with ``ends`` as in the nodes."""

    nodes: DataFrame
    conversations: DataFrame


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> PrefixTrie:
    """The trie over ``turns`` (conv_id, turn, role, text).

    Turns are taken by number, null first; those that share a number have a
    fixed order. A null role or text is an empty one, and a repeated row is a
    turn of its own. ``conversations`` may name further conv_ids, which have
    no turns and end at the root. Rows without a conv_id are left out; without
    any conversation there is no node.

    Each node has conv_id (its smallest member, which with depth names it),
    depth, parent_conv_id, n_convs (members), n_children, n_leaves and
    saved_bytes (over its subtree, itself included: the bytes of each last
    text that members after the first repeat) and ``ends``, set where a
    conversation ends.
    """
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    turn = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    told = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", turn.alias("key"), F.octet_length(text).cast("long").alias("bytes")).alias("told"))
    if conversations is not None:
        silent = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast(told.schema["told"].dataType).alias("told"))
        told = told.unionByName(silent)
    ordered = told.groupBy("conv_id").agg(F.sort_array(F.collect_list("told")).alias("told"))
    path = F.transform("told", lambda t: t["key"])
    whole = F.md5(F.concat_ws("", F.transform("told", lambda t: F.hex(t["key"]))).cast("binary"))
    paths = stored(ordered.select("conv_id", path.alias("path"), F.transform("told", lambda t: t["bytes"]).alias("sizes"), whole.alias("ends")), "conversation-paths")
    distinct = paths.groupBy("ends").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.first("path").alias("path"), F.first("sizes").alias("sizes"))
    distinct = stored(distinct, "distinct-conversations")

    total = distinct.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    sharded = distinct.repartitionByRange(max(1, -(-total // shard_turns)), "path")
    found = stored(sharded.select("conv_id", "n", "path", "sizes", "ends").mapInArrow(_build, _COLUMNS), "shard-nodes")
    shared = found.where("at IS NOT NULL").repartition(1).sortWithinPartitions("shard", "step")
    merged = stored(shared.mapInArrow(_merge, _COLUMNS), "shared-nodes")
    return PrefixTrie(_with_parents(found.where("at IS NULL").unionByName(merged), merged), paths.select("conv_id", "ends"))


def _with_parents(nodes: DataFrame, merged: DataFrame) -> DataFrame:
    """Fill in the parents that were still open when their shard was done."""
    known = merged.select(F.col("at").alias("parent"), F.col("conv_id").alias("found"))
    parent = F.coalesce("parent_conv_id", "found").alias("parent_conv_id")
    return nodes.join(known, nodes["above"] == known["parent"], "left").select(*[parent if c == "parent_conv_id" else c for c in _COUNTS], "ends")


def end_digests(conversations: DataFrame) -> DataFrame:
    """(ends, ends_sha256): SHA-256 of the ascending conv_ids that end at a
    node, in decimal and comma-joined. The ids are written out in blocks first,
    so that one much repeated conversation is no single long list."""
    block = F.floor(F.col("conv_id") / ID_BLOCK).alias("block")
    blocks = conversations.groupBy("ends", block).agg(F.concat_ws(",", F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))).alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        done = lambda: pa.RecordBatch.from_arrays([pa.array([current]), pa.array([state.hexdigest()])], names=["ends", "ends_sha256"])
        for batch in batches:
            for ends, ids in zip(batch["ends"].to_pylist(), batch["ids"].to_pylist()):
                if ends != current:
                    if current is not None:
                        yield done()
                    current, state = ends, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
        if current is not None:
            yield done()

    ordered = blocks.repartition("ends").sortWithinPartitions("ends", "block").select("ends", "ids")
    return ordered.mapInArrow(digest, "ends string, ends_sha256 string")
