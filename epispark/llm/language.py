"""The language of a text, from averaged embeddings of hashed subwords.

A text's letters, lower-cased and with one space between words, give runs of
two to four characters. Each run hashes to a bucket, each bucket has a short
vector, and the mean vector of a text goes through a linear softmax. Vectors
and softmax are trained together by stochastic gradient descent. A part of the
labelled texts is kept aside to set how far scores can be trusted and below
which score an answer is not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epispark.llm.storage import stored

UNDETERMINED = "und"
BUCKETS = 1 << 14
DIMENSIONS = 16
PER_LANGUAGE = 600  # labelled texts of a language that are learned from, at most
PIECE = 1 << 16  # characters hashed at once; bounds the working memory
EPOCHS = 12
BATCH = 32
RATE = 40.0  # step of the gradient descent at its start
TRUSTED = 0.99  # share of right answers wanted among those that are accepted

_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def subword_counts(text: str | None) -> np.ndarray:
    """How often each bucket is hit by the subwords of a whole text. Only
    zeros say that it has no letter."""
    counts = np.zeros(BUCKETS, np.float32)
    letters = f" {' '.join(_WORD.findall((text or '').lower()))} "
    for at in range(0, len(letters) - 2, PIECE):
        x = np.frombuffer(letters[at : at + PIECE + 3].encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        space, run = x == 32, x
        for n in (2, 3, 4):
            if len(x) < n:
                break
            run = run[: len(x) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + x[n - 1 :]
            whole = np.ones(len(run), bool)
            for k in range(1, n - 1):  # a subword stays within its word
                whole &= ~space[k : k + len(run)]
            own = run[:PIECE][whole[:PIECE]]
            counts += np.bincount((own ^ own >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(50), minlength=BUCKETS)
    return counts


@dataclass
class LanguageModel:
    """Bucket vectors and softmax; ``warmth`` divides the softmax inputs and
    answers that score below ``least`` are not to be trusted."""

    languages: list[str]
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    warmth: float = 1.0
    least: float = 0.0

    def inputs(self, means: np.ndarray) -> np.ndarray:
        return means @ self.vectors @ self.weights + self.bias

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; without letters ``und`` and 0."""
        counts = np.stack([subword_counts(t) for t in texts])
        total = counts.sum(1)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        chances = _softmax(self.inputs(counts / np.maximum(total, 1)[:, None]) / self.warmth)
        best = chances.argmax(1)
        names = [self.languages[k] if n else UNDETERMINED for k, n in zip(best, total)]
        return names, np.where(total > 0, chances.max(1), 0.0).astype(np.float64)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def train(means: np.ndarray, labels: np.ndarray, languages: list[str], seed: int = 0) -> LanguageModel:
    """Stochastic gradient descent over mean bucket counts. Every fifth row is
    kept for the calibration."""
    random = np.random.default_rng(seed)
    model = LanguageModel(
        languages,
        random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32),
        random.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    kept = np.arange(len(labels)) % 5 == 4
    rows, target = np.flatnonzero(~kept), np.eye(len(languages), dtype=np.float32)[labels]
    for epoch in range(EPOCHS):
        rate = np.float32(RATE * (1 - epoch / EPOCHS))
        random.shuffle(rows)
        for at in range(0, len(rows), BATCH):
            part = rows[at : at + BATCH]
            x = means[part]
            hidden = x @ model.vectors
            error = (_softmax(hidden @ model.weights + model.bias) - target[part]) / len(part)
            back = error @ model.weights.T
            model.weights -= rate / 100 * hidden.T @ error
            model.bias -= rate / 100 * error.sum(0)
            model.vectors -= rate * x.T @ back
    if kept.any():
        _calibrate(model, model.inputs(means[kept]), labels[kept])
    return model


def _calibrate(model: LanguageModel, inputs: np.ndarray, labels: np.ndarray) -> None:
    """Set the warmth under which the kept rows are likeliest, then the least
    score at which enough of the answers are right."""
    at = np.arange(len(labels))
    surprise = lambda warmth: -np.log(_softmax(inputs / warmth)[at, labels] + 1e-12).mean()
    model.warmth = float(min(np.geomspace(0.25, 8, 41), key=surprise))
    chances = _softmax(inputs / model.warmth)
    order = np.argsort(-chances.max(1))
    right = (chances.argmax(1) == labels)[order].cumsum() / (at + 1)
    enough = np.flatnonzero(right >= TRUSTED)
    model.least = float(chances.max(1)[order][enough[-1]]) if len(enough) else 1.0


def fit_languages(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang): at most ``per_language``
    texts of each language, taken by a hash of the id. Null languages and
    texts without letters teach nothing."""
    draw = Window.partitionBy("lang").orderBy("drawn", "doc_id")
    known = labelled.where("lang IS NOT NULL").select("doc_id", "lang", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)).alias("drawn"))
    # A share that leaves about twice as many as wanted goes on to be put in order.
    share = known.groupBy("lang").agg(((1 << 31) * F.lit(per_language) / F.count("*")).alias("share"))
    few = known.join(F.broadcast(share), "lang").where("drawn <= share")
    chosen = few.withColumn("place", F.row_number().over(draw)).where(F.col("place") <= per_language)
    chosen = stored(chosen.select("doc_id", "lang").distinct(), "language-sample")
    texts = labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [subword_counts(t) for t in batch["text"].to_pylist()]
            held = [np.flatnonzero(x).astype(np.int32) for x in rows]
            share = [(x[k] / max(1.0, x.sum())).astype(np.float32) for x, k in zip(rows, held)]
            packed = [pa.array([v.tobytes() for v in part], pa.binary()) for part in (held, share)]
            yield pa.RecordBatch.from_arrays([batch["lang"], batch["doc_id"], *packed], names=["lang", "doc_id", "held", "share"])

    ids = labelled.schema["doc_id"].dataType.simpleString()
    rows = [r for r in texts.select("lang", "doc_id", "text").mapInArrow(counted, f"lang string, doc_id {ids}, held binary, share binary").collect() if r.held]
    rows.sort(key=lambda r: (str(r.doc_id), r.lang, r.held))  # the order in which tasks end must not matter
    languages = sorted({r.lang for r in rows})
    means = np.zeros((len(rows), BUCKETS), np.float32)
    for x, r in zip(means, rows):
        x[np.frombuffer(r.held, np.int32)] = np.frombuffer(r.share, np.float32)
    return train(means, np.array([languages.index(r.lang) for r in rows], np.int64), languages)


def detect_languages(docs: DataFrame, labelled: DataFrame, per_language: int = PER_LANGUAGE) -> DataFrame:
    """(doc_id, lang_pred, score, accepted) for every row of ``docs``.

    ``docs`` needs doc_id and text. ``score`` is the chance that the language
    is right; ``accepted`` says whether answers of that score are right often
    enough to rely on. A text that is null or has no letter is ``und`` with
    score 0 and never accepted, as is every text if nothing could be learned.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_languages(labelled, per_language))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 250):
                part = batch.slice(at, 250)
                names, scores = model.value.predict(part["text"].to_pylist())
                accepted = (scores >= model.value.least) & (scores > 0)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(names), pa.array(scores), pa.array(accepted)], names=["doc_id", "lang_pred", "score", "accepted"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {ids}, lang_pred string, score double, accepted boolean")
