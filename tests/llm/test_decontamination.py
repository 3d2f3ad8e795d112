"""Benchmark passages against a search over all aligned windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from epispark.llm import decontamination as dec


def shingles(text):
    w = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(w[i : i + 5]) for i in range(len(w) - 4)]


def similarity(a, b):
    a, b = Counter(a), Counter(b)
    return (a & b).total() / (a | b).total()


def test_finds_whole_and_edited_passages_only(spark):
    rng = random.Random(5)
    prose = lambda n: [rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randrange(400)) for _ in range(n)]
    items = [(i, " ".join(prose(rng.randint(15, 50)))) for i in range(30)] + [(90, "too short"), (91, None), (92, "")]
    rows = [(1000, None), (1001, ""), (1002, "one two"), (1003, "same " * 3000), (None, items[4][1].upper())]
    for k in range(80):
        words = prose(rng.randint(0, 300))
        if k % 2:
            passage = items[rng.randrange(30)][1].split()
            for _ in range(k % 4 - 1):
                passage[rng.randrange(len(passage))] = "edited"
            at = rng.randint(0, len(words))
            words[at:at] = [w.title() + "," for w in passage]
        rows.append((k, "\n".join(words)))
    expected = {}
    for doc_id, text in rows:
        s = shingles(text)
        for item_id, item in items:
            t = shingles(item)
            starts = {max(0, a - b) for a, x in enumerate(s) for b, y in enumerate(t) if x == y}
            best = max((similarity(s[a : a + len(t)], t) for a in starts), default=0)
            if best >= dec.SIMILARITY:
                expected[doc_id, item_id] = best
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows + rows[:20]], "doc_id long, text string, length int")
    found = dec.benchmark_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): pytest.approx(r.similarity) for r in found} == expected
    assert len(found) == len(expected) >= 30
    assert dec.benchmark_leaks(docs.limit(0), docs.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
    assert dec.benchmark_leaks(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_large_benchmarks_are_held_in_parts(spark, monkeypatch):
    docs = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(100)))], "doc_id long, text string")
    items = spark.createDataFrame([(k, " ".join(f"w{i}" for i in range(k, k + 20))) for k in range(0, 80, 10)], "item_id long, text string")
    monkeypatch.setattr(dec, "BROADCAST_SHINGLES", 40)
    assert sorted(tuple(r) for r in dec.benchmark_leaks(docs, items).collect()) == [(1, k, k, 1.0) for k in range(0, 80, 10)]


def test_short_items_and_scripts_without_spaces(spark):
    items = [(1, "Photosynthesis"), (2, "Who wrote Hamlet?"), (3, "水的沸点是多少度"), (4, "法国首都"), (5, "...")]
    rows = [(1, "photosynthesis!"), (2, "Tell me: who wrote Hamlet, and who wrote Hamlet first?"), (3, "who wrote it"), (4, "问题:水的沸点是多少度?一百度"), (5, "巴黎是法国首都。"), (6, None)]
    found = dec.benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1, 0, 1.0), (2, 2, 2, 1.0), (4, 3, 2, 1.0), (5, 4, 3, 1.0)]
