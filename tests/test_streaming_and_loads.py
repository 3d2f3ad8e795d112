"""Streams, incremental loads and the run job: stop, restart, rerun.

Inputs are split into parts written one after another into a fresh input
folder, so a restarted job sees new files arrive after its first run.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_same_rows, spark_records
from epispark.plans import discharges as dis
from epispark.plans import epidemiology as epi
from epispark.plans import incremental
from epispark.plans import rates
from epispark.plans import registry as reg
from epispark.plans import run
from epispark.sources.schemas import RAW_SCHEMAS
from epispark.sources.tables import load_inputs, read_table, stream_table
from epispark.streaming import jobs as streams


def fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"epispark-{prefix}-")


def split_into_folder(df, folder, parts=2):
    """Write ``df`` as ``parts`` files by arrival time; returns the writers
    so a test can add them one at a time."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("received_at")))
    writers = []
    for p in range(1, parts + 1):
        piece = ordered.where(F.col("_part") == p).drop("_part")
        writers.append(lambda piece=piece, p=p: piece.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{p}"))
    return writers


def staged_stream(spark, folder, name):
    return spark.readStream.schema(RAW_SCHEMAS[name]).option("recursiveFileLookup", "true").parquet(folder)


def same(a, b, cols):
    assert_same_rows(spark_records(a.select(*cols)), spark_records(b.select(*cols)), cols)


@pytest.fixture(scope="module")
def staged(spark, sf0001):
    """Registry and discharge inputs split into two arrival halves."""
    reg_dir, dis_dir = fresh("reg-in"), fresh("dis-in")
    reg_writers = split_into_folder(read_table(spark, sf0001, "registry_raw"), reg_dir)
    dis_writers = split_into_folder(read_table(spark, sf0001, "discharge_raw"), dis_dir)
    return reg_dir, reg_writers, dis_dir, dis_writers


def test_streams_resume_after_restart_and_match_batch(spark, sf0001, staged):
    reg_dir, reg_writers, dis_dir, dis_writers = staged
    reg_writers[0]()
    dis_writers[0]()
    states = {k: fresh(k) for k in ["cells", "outbreaks", "weekly", "daily", "dedup"]}

    def run_all():
        r = staged_stream(spark, reg_dir, "registry_raw")
        d = staged_stream(spark, dis_dir, "discharge_raw")
        return {
            "cells": streams.stream_registry_cells(spark, r, states["cells"]),
            "outbreaks": streams.stream_outbreak_reports(spark, r, states["outbreaks"]),
            "weekly": streams.stream_weekly_case_counts(spark, r, states["weekly"]),
            "daily": streams.stream_daily_arrivals(spark, d, r, states["daily"]),
            "dedup": streams.stream_discharge_dedup(spark, d, states["dedup"]),
        }

    first = run_all()
    half_cells = first["cells"].count()
    reg_writers[1]()
    dis_writers[1]()
    final = run_all()
    assert final["cells"].count() >= half_cells

    raw_r = read_table(spark, sf0001, "registry_raw")
    raw_d = read_table(spark, sf0001, "discharge_raw")
    clean_r = reg.clean_registry(raw_r)
    same(final["cells"], rates.case_cells(clean_r), rates.CELL_KEYS + ["case_count", "hospitalized_n", "hospitalized_unk", "died_n", "died_unk", "outbreak_cases"])
    batch_outbreaks = epi.outbreak_summary(clean_r).select("outbreak_id", "n_reports", "n_cases")
    same(final["outbreaks"], batch_outbreaks, ["outbreak_id", "n_reports", "n_cases"])
    same(final["dedup"], dis.clean_discharges(raw_d), dis.CLEAN_COLUMNS)
    daily_rows = final["daily"].agg(F.sum("n_rows")).first()[0]
    assert daily_rows == raw_r.count() + raw_d.count()
    assert final["weekly"].agg(F.sum("n_reports")).first()[0] == clean_r.where("condition_name IS NOT NULL").count()


def test_weekly_counts_start_on_monday(spark, sf0001):
    weekly = streams.stream_weekly_case_counts(
        spark, stream_table(spark, f"{sf0001}/registry_raw.parquet", "registry_raw"), fresh("weekly-mon")
    )
    assert weekly.where(F.dayofweek("week_start") != 2).count() == 0


def test_incremental_loads_restart_and_equal_batch(spark, sf0001):
    raw_d = read_table(spark, sf0001, "discharge_raw")
    raw_r = read_table(spark, sf0001, "registry_raw")
    d_dir, r_dir = fresh("inc-d"), fresh("inc-r")
    # Stop after two commits, then resume: nothing is loaded twice or skipped.
    incremental.incremental_discharge_load(spark, raw_d, d_dir, max_commits=2)
    incremental.incremental_registry_load(spark, raw_r, r_dir, max_commits=2)
    table_d = incremental.incremental_discharge_load(spark, raw_d, d_dir)
    table_r = incremental.incremental_registry_load(spark, raw_r, r_dir)
    same(table_d, dis.clean_discharges(raw_d), dis.CLEAN_COLUMNS)
    cols = reg.CLEAN_COLUMNS
    assert_same_rows(spark_records(table_r), spark_records(reg.clean_registry(raw_r)), cols)
    # A further call with no new arrivals changes nothing.
    again = incremental.incremental_registry_load(spark, raw_r, r_dir)
    assert again.count() == raw_r.count()


def test_a_stop_before_the_progress_entry_loses_nothing(spark, sf0001, monkeypatch):
    raw = read_table(spark, sf0001, "discharge_raw")
    folder = fresh("inc-stop")
    before = incremental.incremental_discharge_load(spark, raw, folder, max_commits=2).count()

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(incremental, "_record", stop)
        with pytest.raises(KeyboardInterrupt):
            incremental.incremental_discharge_load(spark, raw, folder)
    assert incremental.read_discharge_table(spark, folder).count() == before
    same(incremental.incremental_discharge_load(spark, raw, folder), dis.clean_discharges(raw), dis.CLEAN_COLUMNS)


def test_redone_registry_commit_lands_once(spark, sf0001):
    raw_r = read_table(spark, sf0001, "registry_raw")
    r_dir = fresh("inc-redo")
    incremental.incremental_registry_load(spark, raw_r, r_dir, max_commits=1, span="year")
    # Simulate a stop after the data of commit 2 was written but before its
    # progress entry: write the data, do not record progress.
    seq, last_day = incremental._last_commit(spark, r_dir)
    nxt = incremental._pending_spans(raw_r, last_day, "year")[0]
    batch = incremental._span_batch(raw_r, nxt, last_day, "year")
    reg.clean_registry(batch).write.mode("overwrite").parquet(f"{r_dir}/data/_commit={seq + 1}")
    table = incremental.incremental_registry_load(spark, raw_r, r_dir, span="year")
    assert table.count() == raw_r.count()


def test_surveillance_run_publishes_and_reruns_identically(spark, sf0001):
    out = fresh("run")
    inputs = load_inputs(spark, sf0001)
    ts = dt.datetime(2024, 6, 1, 8, 30)
    summary = {r.output: r.n_rows for r in run.surveillance_run(spark, inputs, out, ts).collect()}
    assert summary["clean_discharges"] == dis.clean_discharges(inputs.discharge_raw).count()
    assert summary["dq_report"] == 11
    dq = run.read_output(spark, out, "dq_report").collect()
    datasets = [r.dataset for r in dq]
    assert datasets == sorted(datasets, key=lambda d: d != "hospital_discharge")
    first_master = sorted(map(tuple, run.read_output(spark, out, "incidence_master").collect()))
    run.surveillance_run(spark, inputs, out, ts)
    assert sorted(map(tuple, run.read_output(spark, out, "incidence_master").collect())) == first_master
    from epispark.sources.audit import read_audit

    audit = read_audit(spark, f"{out}/_audit", ts)
    assert audit.count() == audit.select("step", "metric").distinct().count()


def test_failed_run_writes_nothing(spark, sf0001):
    from epispark.operators.joins import DuplicateDenominatorError
    from epispark.sources.tables import SurveillanceInputs

    out = fresh("run-fail")
    inputs = load_inputs(spark, sf0001)
    bad_pop = inputs.population.unionByName(inputs.population.limit(1))
    with pytest.raises(DuplicateDenominatorError):
        run.surveillance_run(spark, SurveillanceInputs(inputs.discharge_raw, inputs.registry_raw, bad_pop), out)
    assert run.published_location(spark, out) is None


def test_audit_log_keeps_one_set_per_run(spark, sf0001):
    audit_dir = fresh("audit")
    inputs = load_inputs(spark, sf0001)
    ts1, ts2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    first = run.run_audit_log(spark, inputs, audit_dir, ts1).count()
    run.run_audit_log(spark, inputs, audit_dir, ts1)
    run.run_audit_log(spark, inputs, audit_dir, ts2)
    from epispark.sources.audit import read_audit

    history = read_audit(spark, audit_dir)
    assert history.count() == 2 * first
    cells = read_audit(spark, audit_dir, ts1).where("metric = 'cells'").first().value
    assert cells == rates.build_master(reg.clean_registry(inputs.registry_raw), inputs.population).count()


def test_csv_round_trip_keeps_values(spark, sf0001):
    raw = read_table(spark, sf0001, "discharge_raw")
    back = run.clean_csv_roundtrip(spark, raw, fresh("csv"))
    clean = dis.clean_discharges(raw)
    text_cols = [f.name for f in clean.schema.fields if f.dataType.simpleString() == "string"]
    blank_as_null = clean.select(
        *[F.when(F.col(c) != "", F.col(c)).alias(c) if c in text_cols else F.col(c) for c in clean.columns]
    )
    same(back, blank_as_null, dis.CLEAN_COLUMNS)


def test_csv_round_trip_of_awkward_text(spark):
    from epispark.sources.csv import read_csv, write_csv
    from epispark.sources.schemas import CLEAN_DISCHARGES

    rows = [
        (1, "MRN1", None, None, None, None, "A02.0", 'J1;"K2", L3\nM4', None, "Male", "02680", " FAC\t1 ", None, 0, 0, "Unknown"),
        (2, None, dt.date(2021, 1, 5), None, 3.0, -2, "", None, 45.5, "Female", "00123", "FAC2", 2021, 1, 1, "Skin"),
    ]
    df = spark.createDataFrame(rows, CLEAN_DISCHARGES)
    path = fresh("csv-odd")
    write_csv(df, path)
    back = read_csv(spark, path, CLEAN_DISCHARGES)
    got = sorted(back.collect(), key=lambda r: r.record_seq)
    assert got[0].secondary_dx_icd10 == 'J1;"K2", L3\nM4' and got[0].facility_id == " FAC\t1 "
    assert got[1].patient_zip == "00123" and got[1].admit_date == dt.date(2021, 1, 5)
    assert got[1].primary_dx_icd10 in ("", None)
