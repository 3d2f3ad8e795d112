"""Who and where per arrival day, kept as small sketches.

For every arrival day a set sketch of patients, counties or other values is
stored. Sketches of any days and tables can be united and intersected, so
questions such as "how many of this month's patients also came last month" or
"which share of the reporting counties also sends discharges" need no second
look at the submissions. Taking in a day twice changes nothing, as the sets
stay the same.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "dataset string, value string, received_date date, sketch binary"
LOG_ENTRIES = 13  # 8,192 kept hashes: sets up to that size are exact, larger ones within about 2 %


def stored_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """(dataset, value, received_date, sketch); several rows of a day belong
    together. Empty before the first day."""
    try:
        return spark.read.schema(SCHEMA).parquet(folder)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], SCHEMA)
        raise


def take_in_arrivals(raw: DataFrame, dataset: str, values: dict[str, Column], folder: str) -> None:
    """Add sketches of the days that ``raw`` has beyond the stored ones, the
    last stored day included, as it may not have been over. ``values`` names
    what to count and how to read it from a row; nulls are not counted."""
    last = stored_sketches(raw.sparkSession, folder).where(F.col("dataset") == dataset).agg(F.max("received_date")).first()[0]
    if last is not None:
        raw = raw.where(F.col("received_at") >= F.lit(dt.datetime.combine(last, dt.time())).cast("timestamp_ntz"))
    days = raw.groupBy(F.to_date("received_at").alias("received_date")).agg(*[F.theta_sketch_agg(c, LOG_ENTRIES).alias(name) for name, c in values.items()])
    long = days.unpivot(["received_date"], list(values), "value", "sketch")
    long.select(F.lit(dataset).alias("dataset"), "value", "received_date", "sketch").write.mode("append").parquet(folder)


def arrival_overlaps(sketches: DataFrame) -> DataFrame:
    """Per dataset, value and arrival month: distinct values, how many of them
    also came the month before, and how many the other dataset has in the same
    month (NULL where there is nothing to compare with). All are estimates."""
    month = F.to_date(F.date_trunc("month", "received_date")).alias("month")
    months = sketches.groupBy("dataset", "value", month).agg(F.theta_union_agg("sketch", LOG_ENTRIES).alias("sketch"))
    before = months.select("dataset", "value", F.add_months("month", 1).alias("month"), F.col("sketch").alias("before"))
    other = months.select(F.col("dataset").alias("other_dataset"), "value", "month", F.col("sketch").alias("other"))
    joined = months.join(before, ["dataset", "value", "month"], "left").join(other, ["value", "month"], "left")
    size = F.theta_sketch_estimate
    shared = lambda c: F.when(F.col(c).isNotNull(), size(F.theta_intersection("sketch", c)))
    apart = F.col("other_dataset") != F.col("dataset")
    return (
        joined.groupBy("dataset", "value", "month")
        .agg(
            F.max(size("sketch")).alias("est_distinct"),
            F.max(shared("before")).alias("est_in_month_before"),
            F.max(F.when(apart, shared("other"))).alias("est_in_other_dataset"),
        )
    )
