"""Weights, budgets and order of a source mix."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from epispark.llm import mixing

SIZES = {"web": 600, "books": 60, "code": 20, None: 5}


def corpus(spark):
    rows = [(i, s, "two words" if i % 3 else "one", 1) for s, n in SIZES.items() for i in range(n)]
    return spark.createDataFrame(rows + [(None, "code", None, 1), (7, "code", "", 1)], "doc_id long, source string, text string, block long")


def test_exponent_meets_entropy_and_repetition_limits():
    shares = {"a": 0.9, "b": 0.09, "c": 0.01}
    exponent = mixing.fit_exponent(shares, 0.7, None)
    assert mixing.entropy(mixing.weights_at(shares, exponent)) == pytest.approx(0.7)
    exponent = mixing.fit_exponent(shares, None, 4)
    assert max(mixing.repetitions(shares, mixing.weights_at(shares, exponent)).values()) == pytest.approx(4)
    assert mixing.fit_exponent(shares, math.log(3), None) == 0.0
    assert mixing.fit_exponent(shares, None, 1) == pytest.approx(1.0)


def test_every_document_is_used_and_none_too_often(spark):
    docs = corpus(spark)
    rows = mixing.mix_sources(docs, most_passes=3, block_words=50).collect()
    uses = Counter(r.row for r in rows)
    assert len(uses) == docs.count() and set(uses.values()) <= {1, 2, 3}
    words = Counter()
    for r in rows:
        words[r.source] += r.words
        assert 0 <= r.place < 1
    own = Counter()
    for s, t in ((r.source, r.text) for r in docs.collect()):
        own[s] += max(1, len((t or "").split()))
    assert words["web"] == own["web"]
    assert words[None] / own[None] == pytest.approx(3, abs=0.3)
    # Any stretch of the mix holds the sources in about the same weights.
    half = Counter(r.source for r in rows if r.place < 0.5)
    assert half["web"] / len([r for r in rows if r.source == "web"]) == pytest.approx(0.5, abs=0.02)


def test_a_small_budget_takes_whole_documents_up_to_it(spark):
    rows = mixing.mix_sources(corpus(spark), budget_words=100, block_words=50).collect()
    assert 100 <= sum(r.words for r in rows) <= 100 + len(SIZES)
    assert rows and max(Counter(r.row for r in rows).values()) == 1
    assert mixing.mix_sources(corpus(spark).limit(0)).count() == 0


def test_lengths_of_unspaced_scripts_and_given_lengths(spark):
    docs = spark.createDataFrame([(1, "a", "中文" * 100), (2, "b", "two words"), (3, "b", None)], "doc_id long, source string, text string")
    assert {r.doc_id: r.words for r in mixing.mix_sources(docs).collect()} == {1: 200, 2: 2, 3: 1}
    known = mixing.mix_sources(docs.withColumn("tokens", F.col("doc_id") * 7), length=F.col("tokens"))
    assert {r.doc_id: r.words for r in known.collect()} == {1: 7, 2: 14, 3: 21}
