"""Toxicity by the nearest labelled examples under exact TF-IDF cosine.

Words, and word beginnings that stand for their inflected forms, count as
terms when labelled toxic documents hold them far more often than others. The
examples' terms lie in an inverted index: a list of examples and weights for
each term, cut into blocks that know their largest weight. A search reads only
blocks that can still reach the best examples found. These vote with their
similarity.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epispark.llm.labelled import training_rows
from epispark.llm.storage import stored

LABELLED = 20_000  # labelled documents to learn from, at most
LEAST_TOXIC = 4  # toxic documents that hold a term; a share would grow past what small languages have
LIFT = 20  # times as common in toxic documents as in others
BEGINNINGS = (4, 5, 6)
NEIGHBOURS = 15
BLOCK = 64
PRIOR = 0.25  # similarity's worth of vote for the rate among examples without terms
_WORD = re.compile(r"[^\W\d_]+")


def terms_of(word: str) -> list[str]:
    return [word, *(word[:k] + "*" for k in BEGINNINGS if len(word) > k)]


def _ranges(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All whole numbers from each begin up to its end, one range after another."""
    sizes = end - begin
    return np.arange(sizes.sum()) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)


class ToxicityModel:
    """Selected terms with their weights, and the examples' inverted index."""

    def __init__(self, terms: list[str]):
        self.place = {t: i for i, t in enumerate(terms)}
        self.terms = terms
        self.seen: dict[str, list[int]] = {}
        self.idf = np.ones(len(terms))
        self.ids = self.labels = np.empty(0)
        self.rest = 0.0
        self.postings_read = 0

    def counts(self, text: str) -> dict[int, int]:
        """How often a text holds each selected term."""
        found: Counter = Counter()
        if len(self.seen) > 500_000:
            self.seen.clear()
        for word in _WORD.findall(text.lower()):
            places = self.seen.get(word)
            if places is None:
                places = self.seen[word] = [self.place[t] for t in terms_of(word) if t in self.place]
            for k in places:
                found[k] += 1
        return found

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Term places and normalised weights."""
        found = self.counts(text)
        places = np.array(sorted(found), np.int64)
        weights = np.array([1 + np.log(found[k]) for k in places]) * self.idf[places]
        return places, weights / (np.linalg.norm(weights) or 1)

    def index(self, examples: list[tuple[int, int, str]]) -> None:
        """Invert the examples (id, label, text); similar ones share blocks."""
        held = [(i, y, *self.vector(t)) for i, y, t in examples]
        without = [y for _, y, places, _ in held if not len(places)]
        self.rest = (sum(without) + 0.01) / (len(without) + 1)
        held = sorted((x for x in held if len(x[2])), key=lambda x: (x[2][np.argmax(x[3])], x[0]))
        self.ids = np.array([x[0] for x in held], np.int64)
        self.labels = np.array([x[1] for x in held], float)
        lengths = [len(x[2]) for x in held]
        terms = np.concatenate([np.empty(0, np.int64), *(x[2] for x in held)])
        order = np.argsort(terms, kind="stable")
        self.example = np.repeat(np.arange(len(held)), lengths)[order]
        self.weight = np.concatenate([np.empty(0), *(x[3] for x in held)])[order]
        # A list's postings within one block of examples stand together.
        part = terms[order] * (len(held) // BLOCK + 1) + self.example // BLOCK
        self.begin = np.flatnonzero(np.diff(part, prepend=-1))
        self.end = np.append(self.begin[1:], len(part))[: len(self.begin)]
        self.block = self.example[self.begin] // BLOCK
        self.largest = np.maximum.reduceat(self.weight, self.begin) if len(part) else self.weight
        self.lists = np.searchsorted(terms[order][self.begin], np.arange(len(self.terms) + 1))

    def nearest(self, places: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The exact ``NEIGHBOURS`` best examples and their cosines. Blocks are
        read by falling bound, twice as many each time, until none left can
        reach the worst of the best."""
        parts = _ranges(self.lists[places], self.lists[places + 1])
        times = np.repeat(weights, self.lists[places + 1] - self.lists[places])
        bound = np.bincount(self.block[parts], times * self.largest[parts])
        order = np.argsort(-bound, kind="stable")[: np.count_nonzero(bound)]
        best, cosines, at, step = np.empty(0, np.int64), np.empty(0), 0, 1
        while at < len(order):
            worst = cosines[-1] - 1e-9 if len(best) == NEIGHBOURS else 0
            chosen = np.zeros(len(bound), bool)
            chosen[order[at : at + step]] = True
            chosen &= bound >= worst
            if not chosen.any():
                break
            now = chosen[self.block[parts]]
            begin, end = self.begin[parts[now]], self.end[parts[now]]
            postings = _ranges(begin, end)
            self.postings_read += len(postings)
            sums = np.bincount(self.example[postings], np.repeat(times[now], end - begin) * self.weight[postings])
            found = np.flatnonzero(sums)
            best, cosines = np.concatenate((best, found)), np.concatenate((cosines, sums[found]))
            first = np.lexsort((self.ids[best], -cosines))[:NEIGHBOURS]
            best, cosines, at, step = best[first], cosines[first], at + step, step * 2
        return best, cosines

    def judge(self, text: str) -> tuple[float, list[int], list[str]]:
        """Score, nearest toxic examples and the terms found."""
        places, weights = self.vector(text)
        if not len(places) or not len(self.ids):
            return float(self.rest), [], []
        best, cosines = self.nearest(places, weights)
        score = (cosines @ self.labels[best] + PRIOR * self.rest) / (cosines.sum() + PRIOR)
        return float(score), self.ids[best][self.labels[best] == 1][:3].tolist(), [self.terms[k] for k in places]


def select_terms(rows: DataFrame) -> list[str]:
    """Terms that mark the texts of label 1."""
    sizes = {r.label: r.n for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, others = sizes.get(1, 0), sizes.get(0, 0)

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: tuple[Counter, Counter] = (Counter(), Counter())
            for label, text in zip(batch["label"].to_pylist(), batch["text"].to_pylist()):
                counts[label].update({t for w in set(_WORD.findall(text.lower())) for t in terms_of(w)})
            terms = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_pydict({"term": terms, "plain": [counts[0][t] for t in terms], "toxic": [counts[1][t] for t in terms]})

    found = rows.select("label", "text").mapInArrow(held, "term string, plain long, toxic long").groupBy("term").agg(F.sum("plain").alias("plain"), F.sum("toxic").alias("toxic"))
    marked = (F.col("toxic") >= LEAST_TOXIC) & (F.col("toxic") / max(1, toxic) >= LIFT * (F.col("plain") + 0.5) / (others + 1))
    return sorted(r.term for r in found.where(marked).select("term").collect())


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Terms and examples come from at most ``LABELLED`` labelled documents,
    term frequencies from all documents."""
    rows = stored(training_rows(docs, labels, "toxic", LABELLED).repartition(12, "doc_id"), "toxic-labelled")
    model = ToxicityModel(select_terms(rows))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(model.terms) + 1, np.int64)
        for batch in batches:
            total[-1] += batch.num_rows
            for text in batch.column(0).to_pylist():
                total[list(model.counts(text or ""))] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["k", "n"])

    found = dict(docs.select("text").mapInArrow(frequencies, "k int, n long").groupBy("k").agg(F.sum("n")).collect())
    total = found.pop(len(model.terms), 0)
    for k, n in found.items():
        model.idf[k] = np.log((total + 1) / (n + 1)) + 1

    def useful(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [" ".join(w for w in _WORD.findall(t.lower()) if model.counts(w)) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], pa.array(texts, pa.string())], names=["doc_id", "label", "text"])

    model.index([tuple(r) for r in rows.select("doc_id", "label", "text").mapInArrow(useful, "doc_id long, label int, text string").collect()])
    model.seen = {}
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score, examples, terms) for every row of ``docs``.

    ``examples`` are the nearest toxic documents and ``terms`` the marked
    terms found, the evidence behind a score. Null, empty and very long texts
    are scored like others; a text without marked terms gets the share of
    toxic examples among those without them, 0.01 if there are no labels.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_toxicity(docs, labels))
    schema = T.StructType([docs.schema["doc_id"]]).add("score", "double").add("examples", T.ArrayType(T.LongType())).add("terms", T.ArrayType(T.StringType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = [model.value.judge(t or "") for t in batch.column(1).to_pylist()]
            scores, examples, terms = zip(*judged) if judged else ((), (), ())
            columns = [pa.array(scores, pa.float64()), pa.array(examples, pa.list_(pa.int64())), pa.array(terms, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)
