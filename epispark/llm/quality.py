"""Text quality by a vote of the nearest labelled documents.

A text becomes counts of hashed byte triples plus a few measures of its shape
(capitals, digits, symbols, repetition, length). A truncated singular value
decomposition turns these into short latent vectors. Every document is
compared with all labelled vectors by exact cosine, in blocks, and the labels
of the nearest ones vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epispark.llm.labelled import training_rows, with_score
from epispark.llm.storage import stored

TERMS = 4096
SHAPES = 5
SHAPE_WEIGHT = 0.2
RANK = 32
NEIGHBOURS = 9
LABELLED = 8192  # labelled documents that vote, at most
BASIS = 1024  # of these, the ones that the decomposition is fitted to


def features(text: str) -> np.ndarray:
    """Log counts of hashed byte triples, then the shape measures."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    x = data.astype(np.int64)
    triples = (x[:-2] * 65537 + x[1:-1] * 257 + x[2:]) * 2654435761 >> 13 & TERMS - 1
    counts = np.bincount(triples, minlength=TERMS).astype(np.float32)
    kinds, n, total = np.bincount(data, minlength=256), len(data) + 1, len(triples) + 1
    upper, lower, digits = kinds[65:91].sum(), kinds[97:123].sum(), kinds[48:58].sum()
    other = len(data) - upper - lower - digits - kinds[32] - kinds[9:14].sum() - kinds[128:].sum()
    repeats = np.log1p(np.square(counts).sum() / total) / np.log1p(total)
    return np.concatenate((np.log1p(counts), np.array([upper / n, digits / n, other / n, repeats, np.log1p(total)], np.float32)))


def corpus_statistics(docs: DataFrame) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Over all documents: their number, how many hold each term, and mean
    and deviation of the shape measures."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + TERMS + 2 * SHAPES)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                x = features(text or "")
                total += np.concatenate(([1], x[:TERMS] > 0, x[TERMS:], np.square(x[TERMS:], dtype=np.float64)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["k", "v"])

    found = docs.select("text").mapInArrow(sums, "k int, v double").groupBy("k").agg(F.sum("v").alias("v")).collect()
    total = np.zeros(1 + TERMS + 2 * SHAPES)
    for k, v in found:
        total[k] = v
    n = max(1.0, total[0])
    mean = total[1 + TERMS : 1 + TERMS + SHAPES] / n
    spread = np.sqrt(np.maximum(total[1 + TERMS + SHAPES :] / n - mean**2, 1e-8))
    return int(total[0]), total[1 : 1 + TERMS], mean, spread


@dataclass
class QualityModel:
    """Term weights, latent basis and the labelled vectors that vote."""

    idf: np.ndarray
    shape_mean: np.ndarray
    shape_spread: np.ndarray
    centre: np.ndarray | float = 0.0
    basis: np.ndarray | None = None
    vectors: np.ndarray | None = None
    labels: np.ndarray | None = None

    def weighted(self, texts: list[str]) -> np.ndarray:
        x = np.stack([features(t) for t in texts])
        terms = x[:, :TERMS] * self.idf
        terms /= np.linalg.norm(terms, axis=1, keepdims=True) + 1e-9
        shape = np.clip((x[:, TERMS:] - self.shape_mean) / self.shape_spread, -4, 4) * SHAPE_WEIGHT
        return np.hstack((terms, shape)).astype(np.float32) - self.centre

    def latent(self, texts: list[str]) -> np.ndarray:
        z = self.weighted(texts) @ self.basis
        return z / (np.linalg.norm(z, axis=1, keepdims=True) + 1e-9)

    def score(self, texts: list[str]) -> np.ndarray:
        """The share of the nearest labelled documents' votes for label 1."""
        if self.vectors is None:
            return np.full(len(texts), 0.5)
        cosines = self.latent(texts) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(cosines, nearest, 1), 0).astype(np.float64) ** 4 + 1e-9
        return (votes * self.labels[nearest]).sum(1) / votes.sum(1)


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Term statistics come from all documents; the basis and the voters from
    at most ``LABELLED`` labelled ones. Without labels every score is 0.5."""
    n, holding, mean, spread = corpus_statistics(docs)
    model = QualityModel((np.log((n + 1) / (holding + 1)) + 1).astype(np.float32), mean, spread)
    rows = stored(training_rows(docs, labels, "quality", LABELLED).repartition(12, "doc_id"), "quality-labelled")
    basis = rows.orderBy(F.xxhash64("doc_id")).limit(BASIS)
    sample = [
        np.frombuffer(r.x, np.float16)
        for r in basis.mapInArrow(_rows(lambda texts: model.weighted(texts).astype(np.float16)), "label int, x binary").collect()
    ]
    if not sample:
        return model
    matrix = np.stack(sample).astype(np.float32)
    model.centre = matrix.mean(0)
    _, _, directions = np.linalg.svd(matrix - model.centre, full_matrices=False)
    model.basis = np.ascontiguousarray(directions[:RANK].T)
    voters = rows.mapInArrow(_rows(model.latent), "label int, x binary").collect()
    model.vectors = np.stack([np.frombuffer(r.x, np.float32) for r in voters])
    model.labels = np.array([r.label for r in voters], np.float64)
    return model


def _rows(vectors):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                x = vectors(part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays([part["label"], pa.array([v.tobytes() for v in x], pa.binary())], names=["label", "x"])

    return run


def score_quality(docs: DataFrame, labels: DataFrame, keep: list[str], name: str = "score") -> DataFrame:
    """``keep`` columns of every document with its quality score from 0 to 1.

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality. A null
    text scores as an empty one; repeated rows each get their score.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_quality(docs, labels))
    return with_score(docs, keep, name, lambda texts: model.value.score(texts))
