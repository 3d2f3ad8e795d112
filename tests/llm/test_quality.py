"""Quality scores: held-out accuracy and odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from epispark.llm import queries, quality


def test_held_out_accuracy(spark, sf001):
    scores = queries.quality_scores(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    held = scores.where("held_out").join(labels, "doc_id").select((F.col("predicted") == F.col("quality")).cast("int").alias("right"))
    assert held.agg(F.avg("right")).first()[0] > 0.95
    assert scores.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()


def test_odd_rows_get_a_score(spark):
    rows = [(1, None, 0.0), (2, "", 0.0), (None, "plain words", 0.0), (4, "x " * 200000, 0.0), (4, "x", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(2, 0), (4, 1), (None, 1), (1, None)], "doc_id long, quality int")
    found = quality.score_quality(docs, labels, ["doc_id", "score"]).collect()
    assert len(found) == 5 and all(0 <= r.score <= 1 for r in found)
    unlabelled = quality.score_quality(docs, labels.limit(0), ["doc_id"]).collect()
    assert [r.score for r in unlabelled] == [0.5] * 5
    assert quality.score_quality(docs.limit(0), labels, ["doc_id"]).count() == 0
