"""Drawing the documents that look most like a target text collection.

Every document gets a weight: the sum, over its hashed word n-grams, of how
much likelier each is in the target than in the corpus. Gumbel noise drawn
from the document's id is added, so that taking the highest scores samples
without replacement in proportion to the exponentials of the weights.

The scores are put in order by regular sampling. Each partition sorts its own
run, every so many rows of a run become samples, evenly spaced samples split
the scores into segments of similar size, and each segment sorts what it
receives. Counts of the segments before it turn places within a segment into
exact ranks; segments behind the last drawn rank are never exchanged.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epispark.llm.ngram_counts import feature_buckets
from epispark.llm.storage import stored

BUCKETS = 10_000
LEAST_WORDS = 20  # shorter documents are scored but never drawn
STRIDE = 1_000  # rows of a run that one sample stands for
SEGMENT = 1_000_000  # rows in a segment, about


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Features per bucket over all texts. One count per bucket and task
    leaves the tasks, so what is fetched never grows with the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, bucket in feature_buckets(batch.column(0).to_pylist(), BUCKETS):
                total += np.bincount(bucket, minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(BUCKETS, np.int64)
    for row in found:
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log of how much likelier a bucket's features are in
    the target, each bucket counted once more than it occurs; rounded down."""
    s_all, t_all = int(corpus.sum()), int(target.sum())
    gain = lambda s, t: math.floor(1000 * math.log((t + 1) * (s_all + BUCKETS) / ((s + 1) * (t_all + BUCKETS))))
    return np.array([gain(s, t) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise in thousandths, fixed by the seed and the id."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def _scored(docs: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(gains)
    names = ["doc_id", "n_words", "n_features", "weight", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            words, features, weight = (np.zeros(len(ids), np.int64) for _ in range(3))
            for text, length, bucket in feature_buckets(texts, BUCKETS):
                np.add.at(words, text[length == 1], 1)
                np.add.at(features, text, 1)
                np.add.at(weight, text, shared.value[bucket])
            score = weight + np.array([noise(i, seed) for i in ids], np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (words, features, weight, score))], names=names)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, ", ".join(f"{n} long" for n in names))


def _order() -> list:
    return [F.desc("score"), F.asc_nulls_last("doc_id")]


def _splitters(rows: DataFrame, stride: int, segment: int) -> list[tuple]:
    """The keys at which segments begin, from regular samples of sorted runs."""
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    runs = rows.sortWithinPartitions(*_order()).select("score", "doc_id", place.alias("place"))
    samples = runs.where(F.col("place") % stride == stride - 1).select("score", "doc_id")
    every = max(1, segment // stride)
    chosen = samples.withColumn("nth", F.row_number().over(Window.orderBy(*_order()))).where(F.col("nth") % every == 0)
    return sorted({_key(r.score, r.doc_id) for r in chosen.collect()})


def _key(score: int, doc_id: int | None) -> tuple:
    return -score, doc_id is None, doc_id or 0


def highest_ranked(rows: DataFrame, number: int, stride: int = STRIDE, segment: int = SEGMENT) -> DataFrame:
    """``rows`` of the ``number`` highest scores with their ``rank`` from 1;
    ties go to the smaller doc_id, and null ids come last among them.

    ``rows`` must be stored, as it is read several times.
    """
    splitters = rows.sparkSession.sparkContext.broadcast(_splitters(rows, stride, segment))
    names = [*rows.columns, "segment"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = map(_key, batch["score"].to_pylist(), batch["doc_id"].to_pylist())
            part = [bisect_left(splitters.value, key) for key in keys]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part, pa.int64())], names=names)

    placed = rows.mapInArrow(place, f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in rows.schema)}, segment long")
    before, starts = 0, []
    for found in sorted(placed.groupBy("segment").count().collect()):
        if before < number:
            starts.append((found["segment"], before))
        before += found["count"]
    starts = rows.sparkSession.createDataFrame(starts, "segment long, before long")
    merged = Window.partitionBy("segment").orderBy(*_order())
    ranked = placed.join(F.broadcast(starts), "segment").withColumn("rank", F.col("before") + F.row_number().over(merged))
    return ranked.where(F.col("rank") <= number).select(*rows.columns, "rank")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with n_features, weight, score and
    its ``rank`` in the draw, null if it is not drawn.

    Of the documents with at least ``LEAST_WORDS`` words ``percent`` in a
    hundred are drawn, rounded down. ``target`` needs a text column. Null and
    empty texts have no features and weight 0. Rows that share an id are
    documents of their own with the same noise.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = stored(_scored(docs, gains, seed).withColumn("row", F.monotonically_increasing_id()), "resampling-scores")
    able = scored.where(F.col("n_words") >= LEAST_WORDS).select("score", "doc_id", "row")
    drawn = stored(highest_ranked(able, percent * able.count() // 100).select("row", "rank"), "resampling-draw")
    return scored.join(drawn, "row", "left").select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))
