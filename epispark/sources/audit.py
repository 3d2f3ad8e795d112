"""Append-only audit history of runs.

Rows are stored partitioned by run stamp. Writing a run's rows replaces only
that run's partition (dynamic partition overwrite), so repeating a run, also
after a stop midway, leaves exactly one set of rows for it, and earlier runs
are never touched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("run_timestamp", T.TimestampNTZType()),
        T.StructField("step", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.LongType()),
    ]
)


def run_key(run_ts: dt.datetime) -> str:
    """Partition value naming a run: its stamp to the microsecond."""
    return run_ts.strftime("%Y%m%dT%H%M%S%f")


def append_audit(rows: DataFrame, audit_dir: str, run_ts: dt.datetime) -> None:
    """Store ``rows`` (step, metric, value) as the audit set of ``run_ts``."""
    stamped = rows.select(
        F.lit(run_ts.isoformat(sep=" ")).cast("timestamp_ntz").alias("run_timestamp"),
        "step",
        "metric",
        F.col("value").cast("long").alias("value"),
        F.lit(run_key(run_ts)).alias("run_key"),
    )
    (
        stamped.coalesce(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_key")
        .parquet(audit_dir)
    )


def read_audit(spark: SparkSession, audit_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """The audit history, or one run's rows."""
    schema = T.StructType(list(AUDIT_SCHEMA.fields) + [T.StructField("run_key", T.StringType())])
    try:
        history = spark.read.schema(schema).parquet(audit_dir)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], AUDIT_SCHEMA)
        raise
    if run_ts is not None:
        history = history.where(F.col("run_key") == run_key(run_ts))
    return history.select(*AUDIT_SCHEMA.names)
