"""Language detection: held-out accuracy, long texts and odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from epispark.llm import language, queries


def test_held_out_accuracy(spark, sf001):
    found = queries.document_languages(spark, sf001)
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    held = found.where("held_out AND accepted").join(truth, "doc_id").select((F.col("lang_pred") == F.col("lang")).cast("int").alias("right"))
    assert held.agg(F.avg("right")).first()[0] > 0.98
    assert held.count() > 200
    assert found.count() == truth.count()


def test_a_long_text_counts_like_its_parts(monkeypatch):
    text = "Größe über alles, ça va 12 ok. " * 40
    whole = language.subword_counts(text)
    monkeypatch.setattr(language, "PIECE", 7)
    assert np.array_equal(whole, language.subword_counts(text))
    assert whole.sum() > 0 and not language.subword_counts("12 ... _ ½").any()


def test_odd_rows(spark):
    # Made-up words stand for two languages.
    rows = [(k, "the then that this " * (k % 4 + 1), "aa", 1.0) for k in range(40)]
    rows += [(100 + k, "queux leaux pour oué " * (k % 4 + 1), "bb", 1.0) for k in range(40)]
    rows += [(200, None, "aa", 1.0), (201, "", None, 1.0), (202, "12 !", "aa", 1.0), (None, "that then", None, 1.0), (7, "oué queux", "bb", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    found = {(r.doc_id, r.lang_pred) for r in language.detect_languages(docs, docs).collect()}
    assert {(200, "und"), (201, "und"), (202, "und"), (None, "aa"), (7, "aa"), (7, "bb")} <= found
    assert language.detect_languages(docs.limit(0), docs).count() == 0
    unlearned = language.detect_languages(docs, docs.limit(0)).collect()
    assert {r.lang_pred for r in unlearned} == {"und"} and not any(r.accepted for r in unlearned)
    assert len(unlearned) == len(rows)
