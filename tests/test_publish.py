"""Jobs that store their table: what is written, where, and that a rerun
replaces it."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from epispark import catalog
from epispark.plans import discharges as dis
from epispark.plans import publish
from epispark.plans import registry as reg
from epispark.sources.tables import read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_clean_discharges_stores_table_and_ledger_of_one_run(spark, sf0001):
    out = tempfile.mkdtemp(prefix="epispark-out-")
    stored = catalog.clean_discharges(spark, sf0001, out_dir=out)
    raw = read_table(spark, sf0001, "discharge_raw")
    assert rows(stored) == rows(dis.clean_discharges(raw))
    assert rows(spark.read.parquet(f"{out}/clean_discharges")) == rows(stored)
    ledger = spark.read.parquet(f"{out}/discharge_dq_report")
    assert rows(ledger) == rows(dis.discharge_dq_report(raw))


def test_quarantine_lands_next_to_clean_table(spark, sf0001):
    out = tempfile.mkdtemp(prefix="epispark-out-")
    catalog.clean_discharges(spark, sf0001, out_dir=out)
    q = catalog.discharge_quarantine(spark, sf0001, out_dir=out)
    assert sorted(os.listdir(out)) == ["clean_discharges", "discharge_dq_report", "discharge_quarantine"]
    assert q.count() == dis.discharge_quarantine(read_table(spark, sf0001, "discharge_raw")).count()


def test_clean_registry_and_date_quarantine_are_stored(spark, sf0001):
    out = tempfile.mkdtemp(prefix="epispark-out-")
    raw = read_table(spark, sf0001, "registry_raw")
    assert rows(catalog.clean_registry(spark, sf0001, out_dir=out)) == rows(reg.clean_registry(raw))
    assert rows(spark.read.parquet(f"{out}/registry_dq_report")) == rows(reg.registry_dq_report(raw))
    q = catalog.registry_date_quarantine(spark, sf0001, out_dir=out)
    assert q.count() == reg.registry_date_quarantine(raw).count()


def test_rerun_replaces_stored_tables(spark, sf0001):
    out = tempfile.mkdtemp(prefix="epispark-out-")
    first = catalog.incidence_master(spark, sf0001, out_dir=out).count()
    again = catalog.incidence_master(spark, sf0001, out_dir=out).count()
    assert first == again == spark.read.parquet(f"{out}/incidence_master").count()


def test_condition_summary_keeps_its_order_when_stored(spark, sf0001):
    out = tempfile.mkdtemp(prefix="epispark-out-")
    got = [(r.total_cases, r.condition_name) for r in catalog.condition_summary(spark, sf0001, out_dir=out).collect()]
    assert got == sorted(got, key=lambda t: (-t[0], t[1]))
    assert len(got) == catalog.condition_rate_ranking(spark, sf0001).select("condition_name").distinct().count()


def test_rate_and_eligibility_tables_are_stored(spark, sf0001):
    out = tempfile.mkdtemp(prefix="epispark-out-")
    total = catalog.incidence_master(spark, sf0001, out_dir=out).agg(F.sum("case_count")).first()[0]
    rates_total = catalog.county_year_rates(spark, sf0001, out_dir=out).agg(F.sum("total_cases")).first()[0]
    assert rates_total == total
    eligible = catalog.eligible_incidence(spark, sf0001, out_dir=out)
    assert eligible.count() == spark.read.parquet(f"{out}/eligible_incidence").count()
    assert {"incidence_master", "county_year_rates", "eligible_incidence"} <= set(os.listdir(out))


def test_default_folder_is_stable_per_input(spark, sf0001, sf001):
    assert publish.output_folder(spark, sf0001) == publish.output_folder(spark, sf0001)
    assert publish.output_folder(spark, sf0001) != publish.output_folder(spark, sf001)


def test_observed_ledgers_match_aggregated_ledgers_on_odd_rows(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="epispark-out-")
    catalog.clean_discharges(spark, odd_dir, out_dir=out)
    catalog.clean_registry(spark, odd_dir, out_dir=out)
    raw_d = read_table(spark, odd_dir, "discharge_raw")
    raw_r = read_table(spark, odd_dir, "registry_raw")
    assert rows(spark.read.parquet(f"{out}/discharge_dq_report")) == rows(dis.discharge_dq_report(raw_d))
    assert rows(spark.read.parquet(f"{out}/registry_dq_report")) == rows(reg.registry_dq_report(raw_r))
    assert spark.read.parquet(f"{out}/clean_registry").count() == raw_r.count()


def test_writers_on_input_folders_without_files(spark):
    data = tempfile.mkdtemp(prefix="epispark-empty-")
    for name in ("discharge_raw", "registry_raw"):
        os.makedirs(f"{data}/{name}.parquet")
    out = tempfile.mkdtemp(prefix="epispark-out-")
    assert catalog.clean_discharges(spark, data, out_dir=out).count() == 0
    assert catalog.clean_registry(spark, data, out_dir=out).count() == 0
    raw_d = read_table(spark, data, "discharge_raw")
    raw_r = read_table(spark, data, "registry_raw")
    assert rows(spark.read.parquet(f"{out}/discharge_dq_report")) == rows(dis.discharge_dq_report(raw_d))
    assert rows(spark.read.parquet(f"{out}/registry_dq_report")) == rows(reg.registry_dq_report(raw_r))


def test_years_of_strict_incidence_can_be_chosen(spark, sf0001, tmp_path):
    table = catalog.eligible_incidence(spark, sf0001, str(tmp_path), year_from=2020, year_to=2021)
    assert {r.year for r in table.select("year").distinct().collect()} == {2020, 2021}
