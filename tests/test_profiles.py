"""Profiles and crosswalks of the raw inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import discharges, reports
from epispark import catalog
from epispark.operators.profile import frequencies, missingness
from epispark.plans import discharges as dis
from epispark.plans import registry as reg


def test_missingness_treats_blank_text_as_missing(spark):
    df = reports(spark, [{"patient_age": " "}, {"patient_age": "NA"}, {"patient_age": None}])
    row = {r.column_name: r for r in missingness(df, "registry_raw").collect()}["patient_age"]
    assert (row.n_present, row.n_missing) == (1, 2)


def test_frequencies_null_first_with_running_totals(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("b",)], "v string")
    rows = frequencies(df, "d", ["v"]).collect()
    ordered = sorted(rows, key=lambda r: r.cum_frequency)
    assert [(r.value, r.frequency, r.cum_frequency) for r in ordered] == [(None, 1, 1), ("a", 1, 2), ("b", 2, 4)]
    assert ordered[-1].cum_percent == 100.0 and ordered[0].percent == 25.0


def test_crosswalks_cover_every_raw_value(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/registry_raw.parquet")
    cw = catalog.condition_name_crosswalk(spark, sf001)
    assert cw.agg(F.sum("n_reports")).first()[0] == raw.count()
    sx = catalog.sex_code_crosswalk(spark, sf001)
    assert sx.agg(F.sum("n_rows")).first()[0] == spark.read.parquet(f"{sf001}/discharge_raw.parquet").count()
    keys = catalog.county_key_crosswalk(spark, sf001)
    assert keys.where("table_name = 'registry_raw'").agg(F.sum("n_rows")).first()[0] == raw.count()


def test_sex_crosswalk_marks_null_as_nonstandard(spark):
    df = discharges(spark, [{"patient_sex": None}, {"patient_sex": "Male"}, {"record_seq": 2, "patient_sex": "m"}])
    got = {r.patient_sex: (r.sex_default, r.sex_folded, r.nonstandard) for r in dis.sex_code_crosswalk(df).collect()}
    assert got == {None: ("Unknown", "Unknown", 1), "Male": ("Male", "Male", 0), "m": ("Unknown", "Male", 1)}


def test_denominator_validation_checks(spark):
    from conftest import population
    from epispark.plans import rates

    pop = population(
        spark,
        [
            {"county_fips": "1003"},
            {"county_fips": "01003"},
            {"county_fips": "01A05", "population_total": 0},
            {"county_fips": "01007", "population_total": None},
        ],
    )
    got = sorted((r.county_fips, r.check) for r in rates.denominator_validation(pop).collect())
    assert got == [
        ("01003", "duplicate_key"),
        ("01007", "null_total"),
        ("01A05", "bad_fips"),
        ("01A05", "nonpositive_total"),
        ("1003", "duplicate_key"),
        ("1003", "unpadded_fips"),
    ]


def test_lab_scorecard_counts(spark):
    df = reports(
        spark,
        [
            {"source_lab": None, "county_fips": " 1003", "hospitalized": "yes"},
            {"source_lab": None, "county_fips": "", "patient_sex": "M"},
            {"source_lab": "Lab", "report_date": "1/5/2021"},
        ],
    )
    got = {r.source_lab: r for r in reg.lab_dq_scorecard(df).collect()}
    assert (got[None].reports, got[None].missing_fips, got[None].repaired_fips, got[None].invalid_sex) == (2, 1, 2, 1)
    assert got[None].unknown_outcome == 1 and got["Lab"].non_iso_date == 1
