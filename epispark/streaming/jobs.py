"""Streaming jobs over arriving discharge submissions and case reports.

Each job declares a streaming aggregation with the same cleaning rules as
the batch jobs, runs it with an available-now trigger (the same code runs
continuously with a processing-time trigger), and returns the maintained
table. No watermark is set: no row is ever dropped for lateness. The state of
an aggregation keeps one entry per group, which is bounded by the number of
groups, not the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epispark.functions import DISCHARGE_DATE_FORMATS, parse_date, title_case
from epispark.plans import discharges as dis
from epispark.plans import rates
from epispark.plans import registry as reg
from epispark.streaming.sinks import maintain_first, maintain_latest


def outbreak_pairs(registry_stream: DataFrame) -> DataFrame:
    """Running reports and arrival span per (outbreak, case)."""
    oid = F.col("outbreak_id")
    return (
        registry_stream.where(oid.isNotNull() & (oid != ""))
        .groupBy("outbreak_id", "case_id")
        .agg(
            F.count(F.lit(1)).alias("n_reports"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def stream_outbreak_reports(spark: SparkSession, registry_stream: DataFrame, state_dir: str) -> DataFrame:
    """Per outbreak: reports, distinct cases and first and latest arrival.

    State is kept per (outbreak, case), which makes the distinct case count
    exact; the outbreak roll-up is a partial aggregate over that table.
    """
    pairs = maintain_latest(spark, outbreak_pairs(registry_stream), ["outbreak_id", "case_id"], state_dir)
    return pairs.groupBy("outbreak_id").agg(
        F.sum("n_reports").alias("n_reports"),
        F.count(F.lit(1)).alias("n_cases"),
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
    )


def stream_registry_cells(spark: SparkSession, registry_stream: DataFrame, state_dir: str) -> DataFrame:
    """Running county x year x condition case and outcome counts."""
    cells = rates.case_cells(reg.clean_registry(registry_stream))
    return maintain_latest(spark, cells, rates.CELL_KEYS, state_dir)


def stream_weekly_case_counts(spark: SparkSession, registry_stream: DataFrame, state_dir: str) -> DataFrame:
    """Reports per condition and arrival week (weeks start on Monday)."""
    weekly = (
        registry_stream.select(
            title_case("condition_name").alias("condition_name"),
            F.to_date(F.date_trunc("week", F.col("received_at"))).alias("week_start"),
            reg.is_outbreak_case(F.col("outbreak_id")).alias("is_outbreak_case"),
        )
        .where(F.col("condition_name").isNotNull())
        .groupBy("condition_name", "week_start")
        .agg(
            F.count(F.lit(1)).alias("n_reports"),
            F.sum("is_outbreak_case").cast("long").alias("outbreak_reports"),
        )
    )
    return maintain_latest(spark, weekly, ["condition_name", "week_start"], state_dir)


def stream_daily_arrivals(
    spark: SparkSession, discharge_stream: DataFrame, registry_stream: DataFrame, state_dir: str
) -> DataFrame:
    """Rows received per arrival day and source, and how many of them have
    an unreadable main date."""
    discharges = discharge_stream.select(
        F.lit(dis.DATASET).alias("dataset"),
        F.to_date("received_at").alias("received_date"),
        parse_date(F.col("admit_date"), DISCHARGE_DATE_FORMATS).isNull().alias("bad_date"),
    )
    reports = registry_stream.select(
        F.lit(reg.DATASET).alias("dataset"),
        F.to_date("received_at").alias("received_date"),
        reg.report_date().isNull().alias("bad_date"),
    )
    daily = (
        discharges.unionByName(reports)
        .groupBy("dataset", "received_date")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if("bad_date").alias("n_bad_date"))
    )
    return maintain_latest(spark, daily, ["dataset", "received_date"], state_dir)


def stream_discharge_dedup(spark: SparkSession, discharge_stream: DataFrame, state_dir: str) -> DataFrame:
    """The clean discharge table maintained from a stream of submissions.

    Each arrival is cleaned on its own. Micro-batches are merged into the
    stored table, which keeps the smallest load sequence per raw (mrn,
    admit_date); an earlier submission that arrives later replaces the kept
    row. The stream itself has no state, so memory does not grow with the
    number of keys.
    """
    std = dis.standardize(discharge_stream).select(*dis.CLEAN_COLUMNS, F.col("raw_admit_date").alias("_key_admit_date"), F.col("raw_mrn").alias("_key_mrn"))
    table = maintain_first(spark, std, ["_key_mrn", "_key_admit_date"], dis.ORDER_COL, state_dir)
    return table.select(*dis.CLEAN_COLUMNS)
