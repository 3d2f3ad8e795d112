"""Jobs that store their table.

Each writer computes a table, writes it as Parquet into an output folder
(replacing an earlier write of the same table there) and returns the stored
table, so callers read what was written instead of recomputing the plan.
Tables that belong together come from one call over one pass of the input:
a clean table with its quality ledger, and a quarantine next to its clean
table in the same folder.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from epispark.operators.joins import validate_denominator_keys
from epispark.operators.quality import dq_ledger, ledger_aggregates, observed_counts
from epispark.plans import DEFAULT_RUN_TS
from epispark.plans import discharges as dis
from epispark.plans import eligibility as elig
from epispark.plans import rates
from epispark.plans import registry as reg
from epispark.session import location_for
from epispark.sources.tables import SurveillanceInputs

LOG = logging.getLogger("epispark.publish")


def output_folder(spark: SparkSession, data_dir: str) -> str:
    """Where jobs over ``data_dir`` store their tables: the folder set in
    ``epispark.output.dir`` if any, else a stable folder per input under the
    shared checkpoint root, so a rerun replaces the same tables."""
    chosen = spark.conf.get("epispark.output.dir", None)
    return chosen.rstrip("/") if chosen else location_for(spark, "tables", data_dir)


def save(df: DataFrame, path: str, order: list[Column] | None = None) -> DataFrame:
    """Write ``df`` at ``path``, replacing an earlier write, and return the
    stored table. An ordered table is small report output; it is written as
    one file and its order is applied again on reading."""
    (df.coalesce(1) if order else df).write.mode("overwrite").parquet(path)
    stored = df.sparkSession.read.parquet(path)
    return stored.orderBy(*order) if order else stored


def clean_discharges_with_ledger(
    raw: DataFrame, path: str, run_ts: dt.datetime = DEFAULT_RUN_TS
) -> tuple[DataFrame, DataFrame]:
    """Write the clean discharges at ``path``; return the stored table and
    the discharge quality ledger of the same pass (with ``position``).

    The ledger's counts over the standardised survivors are observed while
    the clean table is written (in the result stage of that write, so each
    task's counts are taken once even when tasks are retried); the
    keep-first shuffle and the standardisation run once, and only the raw
    row count is a separate, column-free scan.
    """
    checks = dis.discharge_checks()
    observation = Observation("discharge_dq")
    std = dis.standardize(dis.survivors(raw)).observe(observation, *ledger_aggregates(checks, dis.dq_totals()))
    clean = save(std.select(*dis.CLEAN_COLUMNS), path)
    counts = observed_counts(raw.sparkSession, observation)
    return clean, dq_ledger(None, checks, dis.DATASET, run_ts, base_counts=dis.raw_rows(raw), counts=counts)


def write_clean_discharges(raw: DataFrame, out_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Store clean_discharges and discharge_dq_report of the same run."""
    clean, ledger = clean_discharges_with_ledger(raw, f"{out_dir}/clean_discharges", run_ts)
    save(ledger.drop("position"), f"{out_dir}/discharge_dq_report")
    return clean


def write_discharge_quarantine(raw: DataFrame, out_dir: str) -> DataFrame:
    """Store the discharge quarantine next to the clean discharges."""
    return save(dis.discharge_quarantine(raw), f"{out_dir}/discharge_quarantine")


def clean_registry_with_ledger(
    raw: DataFrame, path: str, run_ts: dt.datetime = DEFAULT_RUN_TS
) -> tuple[DataFrame, DataFrame]:
    """Write the clean registry at ``path``; return the stored table and the
    registry quality ledger (with ``position``). Cleaning keeps every report,
    so the ledger's counts over the raw reports are observed in the one
    narrow pass that writes the clean table."""
    checks = reg.registry_checks()
    observation = Observation("registry_dq")
    clean = save(reg.clean_registry(raw.observe(observation, *ledger_aggregates(checks))), path)
    counts = observed_counts(raw.sparkSession, observation)
    return clean, dq_ledger(None, checks, reg.DATASET, run_ts, counts=counts)


def write_clean_registry(raw: DataFrame, out_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Store clean_registry and registry_dq_report of the same run."""
    clean, ledger = clean_registry_with_ledger(raw, f"{out_dir}/clean_registry", run_ts)
    save(ledger.drop("position"), f"{out_dir}/registry_dq_report")
    return clean


def write_registry_date_quarantine(raw: DataFrame, out_dir: str) -> DataFrame:
    """Store the reports whose report date cannot be read as their own table."""
    return save(reg.registry_date_quarantine(raw), f"{out_dir}/registry_date_quarantine")


def write_incidence_master(inputs: SurveillanceInputs, out_dir: str) -> DataFrame:
    """Store the incidence master after validating the denominator keys, and
    log how many cells have no usable denominator."""
    master = rates.build_master(reg.clean_registry(inputs.registry_raw), inputs.population)
    master = save(master, f"{out_dir}/incidence_master")
    unmatched = master.where(F.col("population_total").isNull()).count()
    LOG.warning("%d county-year-condition cells have no usable population denominator", unmatched)
    return master


def write_county_year_rates(inputs: SurveillanceInputs, out_dir: str) -> DataFrame:
    """Store the all-condition county-year rate table."""
    master = rates.build_master(reg.clean_registry(inputs.registry_raw), inputs.population)
    return save(rates.county_year_rates(master), f"{out_dir}/county_year_rates")


def write_condition_summary(inputs: SurveillanceInputs, out_dir: str) -> DataFrame:
    """Store the condition summary in its reporting order."""
    master = rates.build_master(reg.clean_registry(inputs.registry_raw), inputs.population)
    order = [F.desc("total_cases"), F.asc("condition_name")]
    return save(rates.condition_summary(master), f"{out_dir}/condition_summary", order=order)


def write_eligible_incidence(
    inputs: SurveillanceInputs, out_dir: str, year_from: int = elig.YEAR_FROM, year_to: int = elig.YEAR_TO
) -> DataFrame:
    """Store strict incidence over eligible cases and matched cells."""
    n = validate_denominator_keys(inputs.population)
    table = elig.eligible_incidence(
        reg.clean_registry_extended(inputs.registry_raw), inputs.population, year_from, year_to, n_denominator_rows=n
    )
    return save(table, f"{out_dir}/eligible_incidence")
