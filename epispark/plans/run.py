"""The surveillance run: raw inputs to clean tables, rate tables, the
quality report and audit rows, written as one unit.

Outputs are written into a fresh attempt folder; only when every output is
complete does the run publish it by replacing a one-row pointer table
(``_current``). Readers resolve outputs through the pointer, so a failed run
never exposes half-written outputs, and a rerun with the same inputs and run
stamp replaces the published outputs with identical rows. Denominator keys
are validated before anything is written.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epispark.operators.joins import validate_denominator_keys
from epispark.plans import DEFAULT_RUN_TS
from epispark.plans import discharges as dis
from epispark.plans import publish, rates
from epispark.plans import registry as reg
from epispark.session import remember_made, work_location
from epispark.sources.audit import append_audit, read_audit, run_key
from epispark.sources.csv import read_csv, write_csv
from epispark.sources.schemas import CLEAN_DISCHARGES
from epispark.sources.tables import SurveillanceInputs, load_csv_inputs

LOG = logging.getLogger("epispark.run")

OUTPUTS = [
    "clean_discharges",
    "clean_registry",
    "incidence_master",
    "county_year_rates",
    "condition_summary",
    "annual_trend",
    "dq_report",
]


def _summary_rows(dq: DataFrame) -> DataFrame:
    return dq.select(
        F.when(F.col("dataset") == dis.DATASET, F.lit("clean_discharges"))
        .otherwise(F.lit("clean_registry"))
        .alias("step"),
        F.col("check").alias("metric"),
        F.col("n_affected").alias("value"),
    )


def combined_ledger(discharge_ledger: DataFrame, registry_ledger: DataFrame) -> DataFrame:
    """Discharge ledger rows followed by registry ledger rows, with their
    emission order in ``_order``."""
    return discharge_ledger.withColumn("_order", F.col("position")).unionByName(
        registry_ledger.withColumn("_order", F.col("position") + F.lit(100))
    ).drop("position")


def clean_tables(inputs: SurveillanceInputs, folder: str, run_ts: dt.datetime) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write both clean tables into ``folder``; return them with the combined
    quality ledger, which is counted while they are written."""
    discharges, ours = publish.clean_discharges_with_ledger(inputs.discharge_raw, f"{folder}/clean_discharges", run_ts)
    reports, theirs = publish.clean_registry_with_ledger(inputs.registry_raw, f"{folder}/clean_registry", run_ts)
    return discharges, reports, combined_ledger(ours, theirs)


def audit_rows(
    discharge_raw: DataFrame,
    clean_discharges: DataFrame,
    registry_raw: DataFrame,
    clean_registry: DataFrame,
    dq: DataFrame,
    master: DataFrame,
) -> DataFrame:
    """Audit metrics (step, metric, value) of one run."""

    def count_row(df: DataFrame, step: str, metric: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("value")).select(
            F.lit(step).alias("step"), F.lit(metric).alias("metric"), "value"
        )

    parts = [
        count_row(discharge_raw, "clean_discharges", "raw_rows"),
        count_row(clean_discharges, "clean_discharges", "clean_rows"),
        count_row(registry_raw, "clean_registry", "raw_rows"),
        count_row(clean_registry, "clean_registry", "clean_rows"),
        _summary_rows(dq),
        master.agg(
            F.count(F.lit(1)).alias("cells"),
            F.count_if(F.col("population_total").isNull()).alias("cells_without_denominator"),
        ).select(
            F.lit("incidence_master").alias("step"),
            F.inline(
                F.array(
                    F.struct(F.lit("cells").alias("metric"), F.col("cells").alias("value")),
                    F.struct(
                        F.lit("cells_without_denominator").alias("metric"),
                        F.col("cells_without_denominator").alias("value"),
                    ),
                )
            ),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("step", "metric", F.col("value").cast("long").alias("value"))


POINTER_SCHEMA = "location string, run_timestamp timestamp_ntz, published_at timestamp_ntz"


def _pointer_path(out_dir: str) -> str:
    return f"{out_dir}/_current"


def published_runs(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per published run: its folder, run stamp and time."""
    try:
        return spark.read.schema(POINTER_SCHEMA).parquet(_pointer_path(out_dir))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], POINTER_SCHEMA)
        raise


def published_location(spark: SparkSession, out_dir: str) -> str | None:
    """The attempt folder of the last published run, if any."""
    last = published_runs(spark, out_dir).orderBy(F.desc("published_at")).first()
    return last["location"] if last else None


def read_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read one published output of a surveillance run."""
    location = published_location(spark, out_dir)
    if location is None:
        raise FileNotFoundError(f"no published surveillance run under {out_dir}")
    return spark.read.parquet(f"{location}/{name}")


def surveillance_run(
    spark: SparkSession,
    inputs: SurveillanceInputs,
    out_dir: str,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    audit_dir: str | None = None,
) -> DataFrame:
    """One full run; returns (output, n_rows) for every published output.

    Each stage reads the previous stage's written table, so work is never
    repeated across outputs: the quality ledgers are counted while the clean
    tables are written, and the written master feeds the county-year and
    condition tables.
    """
    n_denominators = validate_denominator_keys(inputs.population)
    attempt = f"{out_dir}/_attempts/{run_key(run_ts)}-{uuid.uuid4().hex}"
    remember_made(spark, attempt)

    def write(df: DataFrame, name: str, single_file: bool = False) -> DataFrame:
        (df.coalesce(1) if single_file else df).write.mode("overwrite").parquet(f"{attempt}/{name}")
        return spark.read.parquet(f"{attempt}/{name}")

    clean_d, clean_r, dq_all = clean_tables(inputs, attempt, run_ts)
    cells = rates.case_cells(clean_r)
    master = write(rates.incidence_master(cells, inputs.population, n_denominators), "incidence_master")
    unmatched = master.where(F.col("population_total").isNull()).count()
    if unmatched:
        LOG.warning("%d county-year-condition cells have no usable population denominator", unmatched)
    write(rates.county_year_rates(master), "county_year_rates")
    write(rates.condition_summary(master), "condition_summary", single_file=True)
    write(rates.annual_trend(master), "annual_trend")
    dq = write(dq_all.orderBy("_order").drop("_order"), "dq_report", single_file=True)

    counts = {name: spark.read.parquet(f"{attempt}/{name}").count() for name in OUTPUTS}
    audit = audit_rows(inputs.discharge_raw, clean_d, inputs.registry_raw, clean_r, dq, master)
    append_audit(audit, audit_dir or f"{out_dir}/_audit", run_ts)

    # Entries are only added, so a stop here leaves the run before published.
    published_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    pointer = spark.createDataFrame([(attempt, run_ts, published_at)], POINTER_SCHEMA)
    pointer.coalesce(1).write.mode("append").parquet(_pointer_path(out_dir))
    return spark.createDataFrame([(name, counts[name]) for name in OUTPUTS], "output string, n_rows bigint")


def run_audit_log(
    spark: SparkSession, inputs: SurveillanceInputs, audit_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Compute a run's audit metrics, store them as that run's set in the
    append-only history and return the stored rows of ``run_ts``."""
    n_denominators = validate_denominator_keys(inputs.population)
    clean_d, clean_r, dq = clean_tables(inputs, work_location(spark, "run_audit_log/clean", fresh=True), run_ts)
    master = rates.incidence_master(rates.case_cells(clean_r), inputs.population, n_denominators)
    append_audit(audit_rows(inputs.discharge_raw, clean_d, inputs.registry_raw, clean_r, dq, master), audit_dir, run_ts)
    return read_audit(spark, audit_dir, run_ts)


def raw_csv_run(spark: SparkSession, csv_dir: str, out_dir: str, run_ts: dt.datetime) -> DataFrame:
    """A full surveillance run from raw CSV files (see ``load_csv_inputs``)
    into ``out_dir``; returns the run's audit rows. The audit rows of runs
    with another stamp stay."""
    inputs = load_csv_inputs(spark, csv_dir, work_location(spark, "raw_csv_run", fresh=True))
    surveillance_run(spark, inputs, out_dir, run_ts)
    return read_audit(spark, f"{out_dir}/_audit", run_ts)


def clean_csv_roundtrip(spark: SparkSession, discharge_raw: DataFrame, export_dir: str) -> DataFrame:
    """Export clean discharges as header CSV (replacing any earlier export)
    and read them back with the declared schema."""
    write_csv(dis.clean_discharges(discharge_raw), export_dir)
    return read_csv(spark, export_dir, CLEAN_DISCHARGES)
