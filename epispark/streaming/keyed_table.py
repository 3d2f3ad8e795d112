"""A stored table with one row per key that micro-batches are merged into.

The table is a short list of Parquet segments. A micro-batch becomes a new
segment holding its first row of every key. Newer segments that are no longer
much smaller than the one before them are merged with it, so there are only a
few at any time and a row is rewritten a few times in its life, however many
batches arrive. Readers take the first row of a key over all segments. No key
is ever held in memory between batches.

Each batch ends by writing the list of its segments as one file, which is what
makes the batch count. A batch that Spark replays after a stop starts again
from the list before it. The newest ``LISTS`` lists are kept in turn, so their
number does not grow.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

from epispark.operators.dedup import first_per_key
from epispark.session import remember_made

RATIO = 4  # a segment stays apart while it has more rows than this times all newer ones
LISTS = 16
LIST_SCHEMA = "batch_id long, place int, segment string, n_rows long"


class KeyedTable:
    """The rows of ``schema`` with the smallest ``order_col`` per ``keys``,
    NULL keys being equal, under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, keys: Sequence[str], order_col: str):
        self.spark, self.folder, self.schema = spark, folder.rstrip("/"), schema
        self.keys, self.order_col = list(keys), order_col

    def segments(self, before_batch: int | None = None) -> list[Row]:
        """The newest list of segments, oldest segment first; with
        ``before_batch`` the newest of an earlier batch."""
        return newest_list(self.spark, self.folder, before_batch)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a micro-batch; doing it again with the same id changes
        nothing."""
        held = self.segments(batch_id)
        new = self._write(first_per_key(batch, self.keys, self.order_col), batch_id)
        total, first = new.n_rows, len(held)
        while first > 0 and held[first - 1].n_rows <= RATIO * total:
            first -= 1
            total += held[first].n_rows
        if first < len(held):
            new = self._write(self._first_rows([*held[first:], new]), batch_id)
        listed = [(batch_id, k, s.segment, s.n_rows) for k, s in enumerate([*held[:first], new])]
        entries = self.spark.createDataFrame(listed, LIST_SCHEMA).coalesce(1)
        entries.write.mode("overwrite").parquet(f"{self.folder}/lists/{batch_id % LISTS}")

    def read(self) -> DataFrame:
        """The whole table; empty before the first batch."""
        segments = self.segments()
        return self._first_rows(segments) if segments else self.spark.createDataFrame([], self.schema)

    def _first_rows(self, segments: list[Row]) -> DataFrame:
        parts = [self.spark.read.schema(self.schema).parquet(s.segment) for s in segments]
        return parts[0] if len(parts) == 1 else first_per_key(reduce(DataFrame.unionByName, parts), self.keys, self.order_col)

    def _write(self, rows: DataFrame, batch_id: int) -> Row:
        path = f"{self.folder}/segments/{batch_id}-{uuid.uuid4().hex}"
        remember_made(self.spark, path)
        rows.write.parquet(path)
        return Row(segment=path, n_rows=self.spark.read.schema(self.schema).parquet(path).count())


def newest_list(spark: SparkSession, folder: str, before_batch: int | None = None) -> list[Row]:
    """The segments that make up the table under ``folder``."""
    lists = spark.read.schema(LIST_SCHEMA).option("recursiveFileLookup", "true")
    try:
        found = lists.parquet(f"{folder}/lists").collect()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return []
        raise
    found = [r for r in found if before_batch is None or r.batch_id < before_batch]
    newest = max((r.batch_id for r in found), default=None)
    return sorted((r for r in found if r.batch_id == newest), key=lambda r: r.place)
