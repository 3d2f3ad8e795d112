"""Streaming queries that merge their micro-batches into a keyed table.

A streaming aggregation runs in update mode: each micro-batch holds the new
value of every group it touched, and the latest value of a group is the valid
one. A plain stream of rows keeps no state at all; the table itself decides
which row of a key stays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epispark.streaming.keyed_table import KeyedTable

AGE = "_age"  # minus the batch id, so that the latest value comes first


def _run_available(stream: DataFrame, table: KeyedTable, state_dir: str, prepare) -> None:
    """Process everything that has arrived, then stop. Progress is kept under
    ``state_dir``, so the next call goes on from there."""

    def take_in(batch: DataFrame, batch_id: int) -> None:
        table.merge(prepare(batch, batch_id), batch_id)

    writer = stream.writeStream.outputMode("update").option("checkpointLocation", f"{state_dir}/checkpoint")
    writer.foreachBatch(take_in).trigger(availableNow=True).start().awaitTermination()


def maintain_first(spark: SparkSession, stream: DataFrame, keys: Sequence[str], order_col: str, state_dir: str) -> DataFrame:
    """The stored table of each key's row with the smallest ``order_col``."""
    table = KeyedTable(spark, f"{state_dir}/table", stream.schema, keys, order_col)
    _run_available(stream, table, state_dir, lambda batch, _: batch)
    return table.read()


def maintain_latest(spark: SparkSession, groups: DataFrame, keys: Sequence[str], state_dir: str) -> DataFrame:
    """The stored table of the latest value of each group of a streaming
    aggregation."""
    schema = T.StructType([*groups.schema.fields, T.StructField(AGE, T.LongType())])
    table = KeyedTable(spark, f"{state_dir}/table", schema, keys, AGE)
    _run_available(groups, table, state_dir, lambda batch, batch_id: batch.withColumn(AGE, F.lit(-batch_id).cast("long")))
    return table.read().drop(AGE)
