"""Shared parts of the scorers that learn from labelled documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the third of ids kept out of training, by the id's checksum.
    A null id is never held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Texts with a 0/1 label, at most ``most`` documents, taken by a hash of
    the id so that a rerun takes the same ones. Held-out rows, null labels
    and ids labelled both ways are left out."""
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
        .groupBy("doc_id")
        .agg(F.min(label).cast("int").alias("label"), F.max(label).alias("other"))
        .where("label = other")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
        .select("doc_id", "label")
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])


def with_score(docs: DataFrame, keep: list[str], name: str, score: Callable[[list[str]], np.ndarray]) -> DataFrame:
    """``keep`` columns plus a score of each whole text; an existing column
    of the score's name is replaced."""
    keep = [c for c in keep if c != name]
    schema = T.StructType([docs.schema[c] for c in keep] + [T.StructField(name, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [t or "" for t in part.column(0).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(score(texts), pa.float64())], names=schema.names)

    return docs.select(F.col("text").alias("scored text"), *keep).mapInArrow(run, schema)
