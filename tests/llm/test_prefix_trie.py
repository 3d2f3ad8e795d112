"""The conversation trie against a plain walk, over one and many shards."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from epispark.llm import prefix_trie as trie


def plain_trie(conversations):
    """Nodes of {conv_id: [(role, text), ...]}, from the definition."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    inside = lambda path: [p for p in members if p[: len(path)] == path]
    rows = []
    for path, held in members.items():
        below = inside(path)
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        leaves = sum(not any(len(q) == len(p) + 1 and q[:-1] == p for q in below) for p in below)
        children = sum(len(p) == len(path) + 1 for p in below)
        ends = sorted(c for c, turns in conversations.items() if tuple(turns) == path)
        parent = min(members[path[:-1]]) if path else None
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest() if ends else None
        rows.append((min(held), len(path), parent, len(held), children, leaves, saved, digest))
    return sorted(rows, key=str)


# Made-up chat turns: few different ones, so that many openings are shared.
def chats(n):
    say = lambda k: [("user", f"question {k % 3}"), ("assistant", f"é{k % 2}"), ("user", "x" * (k % 4))]
    found = {k: (say(k) + say(k // 3) + say(k // 7))[: k % 9] for k in range(n)}
    found[1000] = [("user", "question 0")] * 60
    found[1001] = [("user", "question 0")] * 61
    return found


def found_trie(spark, conversations, shard_turns):
    rows = [(c, k, *turn, "x") for c, turns in conversations.items() for k, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, n string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    made = trie.prefix_trie(turns, ids, shard_turns)
    nodes = made.nodes.join(trie.end_digests(made.conversations), "ends", "left").drop("ends")
    return sorted(map(tuple, nodes.collect()), key=str)


@pytest.mark.parametrize("shard_turns", [1_000_000, 40])
def test_matches_a_plain_walk(spark, shard_turns):
    conversations = chats(150)
    assert found_trie(spark, conversations, shard_turns) == plain_trie(conversations)


def test_ids_in_several_blocks_make_one_digest(spark, monkeypatch):
    monkeypatch.setattr(trie, "ID_BLOCK", 7)
    rows = spark.range(-5, 40).select(F.col("id").alias("conv_id"), F.lit("same").alias("ends"))
    text = ",".join(map(str, range(-5, 40)))
    assert [r.ends_sha256 for r in trie.end_digests(rows).collect()] == [hashlib.sha256(text.encode()).hexdigest()]


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, None, "", ""), (None, 1, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    nodes = sorted((r.depth, r.conv_id, r.n_convs) for r in trie.prefix_trie(turns).nodes.collect())
    assert nodes == [(0, 1, 2), (1, 1, 2), (2, 1, 1), (3, 1, 1)]
    assert trie.prefix_trie(turns.limit(0)).nodes.count() == 0


def test_medians_come_first():
    order = list(trie.medians_first(7))
    assert order[0] == 3 and sorted(order) == list(range(7))
