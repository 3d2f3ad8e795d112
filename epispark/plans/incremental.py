"""Batch-by-arrival-day loading into persistent clean tables, restartable.

Arrival days are the batches. Pending days (after the last committed day)
are applied in ascending order, the days of one calendar span (a day, month
or year; a year by default, which keeps a backfill of the whole history to a
few commits) per commit. A commit writes into a folder of its own and then
records a progress entry; readers follow only the entries. A stop before the
entry leaves the table as it was, and the commit is done again on restart.

* A discharge commit writes new versions of the admission months its rows fall
  in, merged with the valid version on the raw (mrn, admit_date) key, the
  smaller load sequence winning. The newest entry naming a month has its valid
  version.
* A registry commit holds the reports of its days. A later commit that starts
  on the same day replaces it.

Applying the days of a span together gives the same table as applying them
one by one, because a key's survivor depends only on load sequences. Earlier
versions stay on disk for a retention job to remove.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epispark.operators.dedup import first_per_key
from epispark.plans import discharges as dis
from epispark.plans import registry as reg
from epispark.session import remember_made
from epispark.sources.schemas import CLEAN_DISCHARGES, CLEAN_REGISTRY

PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("commit_seq", T.LongType()),
        T.StructField("first_day", T.DateType()),
        T.StructField("last_day", T.DateType()),
        T.StructField("rows_in", T.LongType()),
        T.StructField("months", T.ArrayType(T.StringType())),
    ]
)

KEY_COLS = ["_key_mrn", "_key_admit_date"]
PARTITION_COL = "_admit_month"
COMMIT_COL = "_commit"


def _progress_dir(table_dir: str) -> str:
    return f"{table_dir}/_progress"


def read_progress(spark: SparkSession, table_dir: str) -> DataFrame:
    """Committed batches: one row per commit."""
    try:
        return spark.read.schema(PROGRESS_SCHEMA).parquet(_progress_dir(table_dir))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], PROGRESS_SCHEMA)
        raise


def _last_commit(spark: SparkSession, table_dir: str):
    row = read_progress(spark, table_dir).agg(F.max("commit_seq").alias("seq"), F.max("last_day").alias("day")).first()
    return (row["seq"] or 0), row["day"]


def _record(spark: SparkSession, table_dir: str, seq: int, first_day, last_day, rows_in: int, months: list[str] | None) -> None:
    entry = spark.createDataFrame([(seq, first_day, last_day, rows_in, months)], PROGRESS_SCHEMA)
    entry.coalesce(1).write.mode("overwrite").parquet(f"{_progress_dir(table_dir)}/commit_seq={seq}")


SPANS = ("day", "month", "year")


def _span_start(day, span: str):
    return day if span == "day" else F.trunc(day, span)


def _arrived(raw: DataFrame, since: dt.date | None, until: dt.date | None = None) -> DataFrame:
    """Rows received from the day ``since`` to before the day ``until``, as
    plain bounds that reach the Parquet filter."""
    for day, bound in ((since, F.col("received_at").__ge__), (until, F.col("received_at").__lt__)):
        if day is not None:
            raw = raw.where(bound(F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")))
    return raw


def _next(day: dt.date | None) -> dt.date | None:
    return None if day is None else day + dt.timedelta(days=1)


def _pending_spans(raw: DataFrame, after_day: dt.date | None, span: str) -> list[dt.date]:
    """Calendar spans with arrivals after ``after_day``, ascending (a list
    bounded by the calendar, not by the data)."""
    start = _span_start(F.to_date("received_at"), span).alias("s")
    return [r["s"] for r in _arrived(raw, _next(after_day)).select(start).distinct().orderBy("s").collect()]


def _span_batch(raw: DataFrame, start: dt.date, after_day: dt.date | None, span: str) -> DataFrame:
    longest = {"day": 1, "month": 31, "year": 366}[span]
    later = start + dt.timedelta(days=longest)
    until = {"day": later, "month": later.replace(day=1), "year": dt.date(start.year + 1, 1, 1)}[span]
    return _arrived(raw, max(start, _next(after_day) or start), until)


def _take_in_late_rows(spark: SparkSession, raw: DataFrame, table_dir: str, apply_batch) -> None:
    """Commit the days of the last commit again if more rows have arrived on
    them, as happens when a load runs before a day is over."""
    last = read_progress(spark, table_dir).orderBy(F.desc("commit_seq")).first()
    if last is None:
        return
    batch = _arrived(raw, last["first_day"], _next(last["last_day"]))
    n_rows = batch.count()
    if n_rows != last["rows_in"]:
        seq = last["commit_seq"] + 1
        _record(spark, table_dir, seq, last["first_day"], last["last_day"], n_rows, apply_batch(batch, seq))


def _commit_loop(
    spark: SparkSession, raw: DataFrame, table_dir: str, apply_batch, max_commits: int | None, span: str
) -> None:
    if span not in SPANS:
        raise ValueError(f"span must be one of {SPANS}")
    _take_in_late_rows(spark, raw, table_dir, apply_batch)
    seq, last_day = _last_commit(spark, table_dir)
    for start in _pending_spans(raw, last_day, span)[:max_commits]:
        batch = _span_batch(raw, start, last_day, span)
        day = F.to_date("received_at")
        stats = batch.agg(F.count("*").alias("n"), F.min(day).alias("first"), F.max(day).alias("last")).first()
        seq += 1
        _record(spark, table_dir, seq, stats["first"], stats["last"], stats["n"], apply_batch(batch, seq))
        last_day = stats["last"]


def _discharge_rows(batch: DataFrame) -> DataFrame:
    std = dis.standardize(batch)
    return std.select(
        F.col("raw_mrn").alias("_key_mrn"),
        F.col("raw_admit_date").alias("_key_admit_date"),
        *[c for c in dis.CLEAN_COLUMNS if c != "mrn"],
        F.coalesce(F.date_format("admit_date", "yyyy-MM"), F.lit("unparsed")).alias(PARTITION_COL),
    )


def incremental_discharge_load(
    spark: SparkSession,
    discharge_raw: DataFrame,
    table_dir: str,
    max_commits: int | None = None,
    span: str = "year",
) -> DataFrame:
    """Merge pending arrival days into the persistent clean discharge table
    and return the table. ``max_commits`` stops early (the rest is picked
    up by the next call)."""

    def apply_batch(batch: DataFrame, seq: int) -> list[str]:
        incoming = _discharge_rows(batch)
        months = [r[PARTITION_COL] for r in incoming.select(PARTITION_COL).distinct().collect()]
        touched = read_discharge_table(spark, table_dir, raw_keys=True).where(F.col(PARTITION_COL).isin(months))
        # The month follows from the key. Put first, it sorts the rows as the partitioned write needs them.
        rows = touched.unionByName(incoming).withColumn(PARTITION_COL, F.coalesce(PARTITION_COL, F.lit("unparsed")))
        merged = first_per_key(rows, [PARTITION_COL, *KEY_COLS], "record_seq")
        remember_made(spark, f"{table_dir}/data/{COMMIT_COL}={seq}")
        versions = merged.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(PARTITION_COL)
        versions.parquet(f"{table_dir}/data/{COMMIT_COL}={seq}")
        return months

    _commit_loop(spark, discharge_raw, table_dir, apply_batch, max_commits, span)
    return read_discharge_table(spark, table_dir)


def read_discharge_table(spark: SparkSession, table_dir: str, raw_keys: bool = False) -> DataFrame:
    """The persistent clean discharge table (clean columns, or with the raw
    merge keys and partition column for merging)."""
    schema = _discharge_schema()
    versions = read_progress(spark, table_dir).select("commit_seq", F.explode("months").alias(PARTITION_COL))
    valid = versions.groupBy(PARTITION_COL).agg(F.max("commit_seq").alias(COMMIT_COL))
    if valid.isEmpty():
        table = spark.createDataFrame([], schema)
    else:
        stored = spark.read.schema(T.StructType([*schema.fields, T.StructField(COMMIT_COL, T.LongType())]))
        # One row per calendar month, so always small enough to broadcast.
        table = stored.parquet(f"{table_dir}/data").join(F.broadcast(valid), [PARTITION_COL, COMMIT_COL]).select(*schema.names)
    if raw_keys:
        return table
    return table.withColumn("mrn", F.col("_key_mrn")).select(*dis.CLEAN_COLUMNS)


def _discharge_schema() -> T.StructType:
    fields = [T.StructField("_key_mrn", T.StringType()), T.StructField("_key_admit_date", T.StringType())]
    fields += [f for f in CLEAN_DISCHARGES.fields if f.name != "mrn"]
    fields.append(T.StructField(PARTITION_COL, T.StringType()))
    return T.StructType(fields)


def incremental_registry_load(
    spark: SparkSession,
    registry_raw: DataFrame,
    table_dir: str,
    max_commits: int | None = None,
    span: str = "year",
) -> DataFrame:
    """Append pending arrival days, cleaned, to the persistent clean
    registry and return the table (repeated reports stay repeated)."""

    def apply_batch(batch: DataFrame, seq: int) -> None:
        remember_made(spark, f"{table_dir}/data/{COMMIT_COL}={seq}")
        reg.clean_registry(batch).write.mode("overwrite").parquet(f"{table_dir}/data/{COMMIT_COL}={seq}")

    _commit_loop(spark, registry_raw, table_dir, apply_batch, max_commits, span)
    return read_registry_table(spark, table_dir)


def read_registry_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The persistent clean registry, committed batches only."""
    newest = read_progress(spark, table_dir).groupBy("first_day").agg(F.max("commit_seq").alias("seq"))
    committed = [r["seq"] for r in newest.collect()]
    schema = T.StructType(list(CLEAN_REGISTRY.fields) + [T.StructField(COMMIT_COL, T.LongType())])
    if not committed:
        return spark.createDataFrame([], CLEAN_REGISTRY)
    table = spark.read.schema(schema).parquet(f"{table_dir}/data")
    return table.where(F.col(COMMIT_COL).isin(committed)).select(*CLEAN_REGISTRY.names)
