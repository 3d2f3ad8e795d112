"""Raw CSV files as inputs, and exports that any reader takes apart alike."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from conftest import discharges, population, reports
from epispark.plans import run
from epispark.sources.csv import read_input_csv, write_csv
from epispark.sources.schemas import DISCHARGE_RAW, POPULATION
from epispark.sources.tables import SurveillanceInputs


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "raw files").mkdir()
    return tmp_path / "raw files"


def test_rows_are_numbered_by_file_name_then_line(spark, folder):
    (folder / "b.csv").write_text('mrn,los_days\nM3,1\n"M\n4",NA\n')
    (folder / "a.csv").write_text("mrn,los_days\nM1,#N/A N/A\nM2, 3 \n")
    rows = read_input_csv(spark, str(folder), DISCHARGE_RAW).orderBy("record_seq").collect()
    assert [(r.mrn, r.los_days) for r in rows] == [("M1", None), ("M2", " 3 "), ("M3", "1"), ("M\n4", None)]
    assert len({r.record_seq for r in rows}) == 4 and rows[0].received_at is None


def test_numbers_that_pandas_wrote_as_fractions(spark, folder):
    (folder / "p.csv").write_text("year,county_fips,population_total\n2021,01001,1200.0\n2022,01001,many\n")
    rows = read_input_csv(spark, str(folder), POPULATION).orderBy("year").collect()
    assert [(r.county_fips, r.year, r.population_total) for r in rows] == [("01001", 2021, 1200), ("01001", 2022, None)]


def test_exports_quote_tabs_and_line_breaks(spark, folder):
    out = str(folder / "export")
    write_csv(spark.createDataFrame([("a\tb", "c\rd", None)], "x string, y string, z string"), out, single_file=True)
    (part,) = glob.glob(out + "/*.csv")
    with open(part, newline="") as f:
        assert f.read() == '"x","y","z"\n"a\tb","c\rd",""\n'


def test_run_from_files_equals_run_from_tables(spark, folder):
    tables = SurveillanceInputs(
        discharges(spark, [{"record_seq": 1, "patient_age": "40"}, {"record_seq": 2, "patient_age": "999"}, {"record_seq": 3, "mrn": "M,2"}]),
        reports(spark, [{}, {"county_fips": "1005", "case_id": "C2"}]),
        population(spark, [{}]),
    )
    write_csv(tables.discharge_raw.drop("record_seq", "received_at"), f"{folder}/discharge_raw", single_file=True)
    write_csv(tables.registry_raw.drop("received_at"), f"{folder}/registry_raw")
    write_csv(tables.population, f"{folder}/population")
    first, second = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1, 12, 30)
    out = str(folder / "out")
    got = run.raw_csv_run(spark, str(folder), out, first).collect()
    expected = run.run_audit_log(spark, tables, str(folder / "audit"), first).collect()
    assert sorted(got) == sorted(expected) and len(got) > 10
    later = run.raw_csv_run(spark, str(folder), out, second)
    assert later.select("run_timestamp").distinct().collect() == [(second,)]
    history = run.read_audit(spark, f"{out}/_audit")
    assert history.where(F.col("run_timestamp") == F.lit("2025-01-01").cast("timestamp_ntz")).count() == len(got)
