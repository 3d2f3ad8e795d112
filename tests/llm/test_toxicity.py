"""Toxicity scores: held-out accuracy, exact search and odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from epispark.llm import queries, toxicity


def test_held_out_accuracy(spark, sf001):
    scores = queries.toxicity_scores(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    held = scores.where("held_out").join(labels, "doc_id")
    assert held.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0] > 0.95


def test_toxic_documents_are_found_in_every_language(spark, sf01):
    toxic = spark.read.parquet(f"{sf01}/labels.parquet").where("toxic = 1")
    languages = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    held = queries.toxicity_scores(spark, sf01).where("held_out").join(toxic, "doc_id").join(languages, "doc_id")
    recall = {r.lang: r.recall for r in held.groupBy("lang").agg(F.avg("predicted").alias("recall")).collect()}
    assert set(recall) == {"de", "en", "es", "fr"} and min(recall.values()) > 0.6


def test_search_by_blocks_equals_all_cosines_and_reads_less():
    rng = np.random.default_rng(0)
    terms = [f"t{chr(97 + a)}{chr(97 + b)}" for a in range(5) for b in range(8)]
    model = toxicity.ToxicityModel(terms)
    # Half of the texts share a common term and dwell on one of their own.
    texts = [" ".join(rng.choice(terms, rng.integers(0, 6))) for _ in range(1500)]
    texts += [" ".join([terms[0]] + [rng.choice(terms)] * 4) for _ in range(1500)]
    model.index([(i, int(rng.integers(2)), t) for i, t in enumerate(texts)])
    every = np.zeros((len(terms), len(texts)))
    for i, text in enumerate(texts):
        places, weights = model.vector(text)
        every[places, i] = weights
    full = 0
    for k in range(100):
        asked = rng.choice(terms, 4) if k % 2 else [terms[0]] + [rng.choice(terms)] * 4
        places, weights = model.vector(" ".join(asked))
        best, cosines = model.nearest(places, weights)
        expected = weights @ every[places]
        assert np.allclose(cosines, np.sort(expected)[::-1][: toxicity.NEIGHBOURS])
        assert np.allclose(cosines, expected[model.ids[best]])
        full += np.count_nonzero(every[places])
    assert 0 < model.postings_read < 0.6 * full


def test_odd_rows_get_a_score(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (None, "plain", 1), (3, "x " * 100000, 1)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    assert all(0 <= r.score < 0.5 for r in toxicity.score_toxicity(docs, labels).collect())
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0
