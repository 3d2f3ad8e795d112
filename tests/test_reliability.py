"""Loads in the middle of a day, run stamps in other time zones, empty
ledgers and denominator keys that repeat once padded."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import discharges, population, reports

from epispark.operators.joins import DuplicateDenominatorError
from epispark.plans import discharges as dis
from epispark.plans import incremental, rates
from epispark.plans import registry as reg

NOON = dt.datetime(2021, 3, 2, 12)


def test_arrivals_after_a_load_on_the_same_day_are_taken_in(spark, tmp_path):
    hours = [NOON - dt.timedelta(days=1), NOON - dt.timedelta(hours=1), NOON + dt.timedelta(hours=1)]
    raw_r = reports(spark, [{"case_id": f"CASE{i}", "received_at": t} for i, t in enumerate(hours)])
    raw_d = discharges(spark, [{"record_seq": i, "mrn": f"MRN{i}", "received_at": t} for i, t in enumerate(hours)])
    for load, raw in ((incremental.incremental_registry_load, raw_r), (incremental.incremental_discharge_load, raw_d)):
        folder = str(tmp_path / load.__name__)
        assert load(spark, raw.where(raw.received_at < NOON), folder).count() == 2
        assert load(spark, raw, folder).count() == 3
        assert load(spark, raw, folder).count() == 3


def test_run_stamp_and_zeros_of_an_empty_ledger(spark):
    raw = discharges(spark, [{}]).limit(0)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = dis.discharge_dq_report(raw, dt.datetime(2025, 1, 1)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert rows and all(r.n_affected == 0 for r in rows)
    assert {r.run_timestamp for r in rows} == {dt.datetime(2025, 1, 1)}


def test_repeated_denominator_keys_stop_every_rate(spark):
    twice = population(spark, [{"county_fips": "1001"}, {"county_fips": "01001"}])
    clean = reg.clean_registry(reports(spark, [{}]))
    for job in (rates.age_band_incidence, rates.sex_specific_incidence):
        with pytest.raises(DuplicateDenominatorError):
            job(clean, twice)
    with pytest.raises(DuplicateDenominatorError):
        rates.discharge_admission_rates(dis.standardize(dis.survivors(discharges(spark, [{}]))), twice)
