"""Importance resampling against a plain computation over the same rows."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

from epispark.llm import ngram_counts, resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lowered)
    runs = [words[i : i + n] for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(" ".join(r).encode()) % resampling.BUCKETS for r in runs]


def plain_resample(docs, target, percent, seed):
    corpus, wanted = Counter(), Counter()
    for _, text in docs:
        corpus.update(buckets(text)[1])
    for text in target:
        wanted.update(buckets(text)[1])
    s_all, t_all = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10000) / ((corpus[b] + 1) * (t_all + 10000))))
    rows = []
    for doc_id, text in docs:
        words, found = buckets(text)
        weight = sum(map(gain, found))
        rows.append([doc_id, len(found), weight, weight + resampling.noise(doc_id, seed), words])
    able = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    ranks = {id(r): k + 1 for k, r in enumerate(able[: percent * len(able) // 100])}
    return sorted(((*r[:4], ranks.get(id(r))) for r in rows), key=str)


def test_matches_the_plain_computation(spark):
    docs = [(k, f"Word{k % 7} the Zürich-{k % 3} of " * (k % 9)) for k in range(300)]
    docs += [(900, None), (901, ""), (902, "..."), (903, "ÄÖ " * 30000), (904, "x" * 100000)]
    target = ["word3 the zürich of", None, "the of the of"]
    found = resampling.resample(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(5),
        spark.createDataFrame([(t,) for t in target], "text string"),
        percent=30,
    )
    assert sorted(map(tuple, found.collect()), key=str) == plain_resample(docs, target, 30, 42)


def test_features_do_not_depend_on_the_cuts_of_long_texts(monkeypatch):
    texts = ["One two, three " * 20, None, "é" * 70 + " last"]
    monkeypatch.setattr(ngram_counts, "PIECE", 16)
    found = {k: [] for k in range(3)}
    for text, _, bucket in ngram_counts.feature_buckets(texts, 10000):
        for k, b in zip(text.tolist(), bucket.tolist()):
            found[k].append(b)
    assert [sorted(found[k]) for k in range(3)] == [sorted(buckets(t)[1]) for t in texts]


def test_ranks_hold_across_segments_and_ties(spark):
    keys = [(k * 7919 % 50, k % 400) for k in range(2000)] + [(49, None)] * 3
    rows = spark.createDataFrame(keys, "score long, doc_id long")
    found = resampling.highest_ranked(rows, 700, stride=10, segment=50).collect()
    order = sorted(keys, key=lambda r: (-r[0], r[1] is None, r[1] or 0))
    assert [(r.score, r.doc_id) for r in sorted(found, key=lambda r: r["rank"])] == order[:700]
    assert sorted(r["rank"] for r in found) == list(range(1, 701))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b"), (1, "a b")], "doc_id long, text string")
    assert resampling.resample(none, some).count() == 0
    assert [r["rank"] for r in resampling.resample(some, none).collect()] == [None, None]
