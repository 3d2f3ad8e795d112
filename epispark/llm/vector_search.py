"""Exact top-k inner products over whole-number vectors.

Components become floor(1024 x). Vectors are searched from the longest down.
The longest ones give each query a first set of k best scores; vectors too
short to reach any of these are never read. After a rotation that puts most of
the spread into the first dimensions, a partial product plus the lengths of
the two remainders (Cauchy-Schwarz) bounds each score from above. The sum is
carried on in steps for the pairs that can still enter a query's best k, and
only what is left after the last step gets its exact product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epispark.llm.storage import stored

QUERIES = 4096  # held by each task at once; more take further passes
LONGEST = 2048  # vectors that give each query its first bound
STEPS = (8, 24)  # dimensions summed before each look at the bounds
MOSTLY_OPEN = 0.1  # share of open pairs above which one product of all is cheaper


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    out = np.zeros((len(column), width))
    for k, x in enumerate(column.to_pylist()):
        out[k, : len(x)] = x
    return out


class QueryBlock:
    """Queries with the best scores found so far. ``products`` counts the
    exact products that were worked out."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, k: int):
        self.ids, self.vectors, self.rotation, self.k = ids, vectors, rotation, k
        self.turned, self.lengths, self.rests = self._parts(vectors)
        self.floor = np.full(len(ids), -np.inf)
        self.products = 0
        self.clear()

    def clear(self) -> None:
        self.scores = np.full((len(self.ids), self.k), -np.inf)
        self.found = np.full((len(self.ids), self.k), 2**63 - 1)

    def _parts(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        turned = vectors @ self.rotation
        return turned, np.linalg.norm(vectors, axis=1), [np.linalg.norm(turned[:, d:], axis=1) for d in STEPS]

    def least_length(self) -> float:
        """Vectors shorter than this cannot enter any query's best k."""
        reach = self.floor / np.maximum(self.lengths, 1e-9)
        return float(reach.min(initial=np.inf)) * (1 - 1e-9) - 1e-6

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        turned, lengths, rests = self._parts(vectors)
        least = np.maximum(self.floor, self.scores[:, -1])
        slack = 1e-3 + 1e-9 * self.lengths * lengths.max(initial=0)  # of rounding in the rotated sums
        rows = np.flatnonzero(self.lengths * lengths.max(initial=0) + slack >= least)
        if not len(rows):
            return
        least = (least - slack)[rows]
        partial = self.turned[rows, : STEPS[0]] @ turned[:, : STEPS[0]].T
        open_ = (partial + np.outer(self.rests[0][rows], rests[0]) >= least[:, None]) & (self.ids[rows, None] != ids)
        if open_.mean() > MOSTLY_OPEN:
            self.products += open_.size
            exact = self.vectors[rows] @ vectors.T
            open_ &= exact >= least[:, None]
            row, column = np.nonzero(open_)
            self._take(rows[row], ids[column], exact[row, column])
            return
        row, column = np.nonzero(open_)
        sums = partial[row, column]
        for step, (start, end) in enumerate(zip(STEPS, STEPS[1:]), 1):
            sums = sums + np.einsum("ij,ij->i", self.turned[rows[row], start:end], turned[column, start:end])
            still = sums + self.rests[step][rows[row]] * rests[step][column] >= least[row]
            row, column, sums = row[still], column[still], sums[still]
        self.products += len(row)
        self._take(rows[row], ids[column], np.einsum("ij,ij->i", self.vectors[rows[row]], vectors[column]))

    def _take(self, row: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge scores into the best k of their queries, ties to the smaller
        id."""
        touched = np.unique(row)
        row = np.concatenate((np.repeat(touched, self.k), row))
        ids = np.concatenate((self.found[touched].ravel(), ids))
        scores = np.concatenate((self.scores[touched].ravel(), scores))
        order = np.lexsort((ids, -scores, row))
        first = np.searchsorted(row[order], touched)
        best = order[first[:, None] + np.arange(self.k)]
        self.scores[touched], self.found[touched] = scores[best], ids[best]


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k best other vectors,
    ties to the smaller vec_id.

    ``vectors`` needs vec_id and embedding. Rows with a null id, a null or
    empty vector, or a null or non-finite component take no part. A shorter
    vector counts as filled up with zeros. Rows that repeat an id are one
    vector each but never match a query of that id. Products are exact up to
    2 to the power 53.
    """
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * 1024).cast("double"))
    odd = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    length = F.sqrt(F.aggregate("x", F.lit(0.0), lambda a, v: a + v * v))
    usable = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & ~odd)
    rows = usable.select("vec_id", x.alias("x"), is_query.alias("is_query")).select("*", length.alias("length"))
    rows = stored(rows.repartitionByRange(F.desc("length")).sortWithinPartitions(F.desc("length")), "vectors")
    width = rows.agg(F.max(F.size("x"))).first()[0] or 1

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            m = _matrix(batch.column(0), width)
            total += m.T @ m
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], names=["k", "v"])

    spread = np.zeros(width * width)
    for at, v in rows.select("x").mapInArrow(products, "k long, v double").groupBy("k").agg(F.sum("v")).collect():
        spread[at] = v
    rotation = np.linalg.eigh(spread.reshape(width, width))[1][:, ::-1]

    longest = rows.orderBy(F.desc("length"), "vec_id").limit(LONGEST).select("vec_id", "x").toArrow()
    queries = rows.where("is_query").select("vec_id", "x").distinct()
    parts = 1 + queries.count() // QUERIES
    found = None
    for part in range(parts):
        mine = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).toArrow()
        if mine.num_rows:
            block = QueryBlock(mine["vec_id"].to_numpy(), _matrix(mine["x"], width), rotation, k)
            block.search(longest["vec_id"].to_numpy(), _matrix(longest["x"], width))
            block.floor = block.scores[:, -1].copy()
            block.clear()
            one = _search(rows.where(F.col("length") >= block.least_length()), block, width)
            found = one if found is None else found.union(one)
    if found is None:
        found = rows.sparkSession.createDataFrame([], "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(rows: DataFrame, block: QueryBlock, width: int) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(block)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        mine = QueryBlock(held.ids, held.vectors, held.rotation, held.k)
        mine.floor = held.floor
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                mine.search(part.column(0).to_numpy(), _matrix(part.column(1), width))
        row, column = np.nonzero(np.isfinite(mine.scores))
        scores = np.clip(mine.scores[row, column], -(2.0**62), 2.0**62).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (mine.ids[row], mine.found[row, column], scores)], names=["query_id", "vec_id", "score"])

    return rows.select("vec_id", "x").mapInArrow(run, "query_id long, vec_id long, score long")
