"""Cleaning jobs on hand-built submissions and reports (all values made up
for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import discharges, reports
from epispark.plans import discharges as dis
from epispark.plans import registry as reg


def by_seq(df):
    return {r["record_seq"]: r.asDict() for r in df.collect()}


def test_keep_first_picks_smallest_sequence_per_raw_key(spark):
    raw = discharges(
        spark,
        [
            {"record_seq": 5, "patient_age": "999"},
            {"record_seq": 2, "patient_age": "40"},
            {"record_seq": 7, "admit_date": "2021-1-1"},  # same day, different text: its own key
            {"record_seq": 9, "mrn": None, "admit_date": None},
            {"record_seq": 8, "mrn": None, "admit_date": None},
            {"record_seq": 3, "mrn": "MRN0000000002"},
            {"record_seq": 3, "mrn": "MRN0000000002"},  # whole-row copy
        ],
    )
    clean = by_seq(dis.clean_discharges(raw))
    assert sorted(clean) == [2, 3, 7, 8]
    assert clean[2]["patient_age"] == 40.0
    assert clean[7]["admit_date"] == dt.date(2021, 1, 1)


def test_duplicate_flags_mark_every_row_but_one(spark):
    raw = discharges(
        spark,
        [
            {"record_seq": 5},
            {"record_seq": 2},
            {"record_seq": 2},
            {"record_seq": 9, "mrn": None, "admit_date": None},
            {"record_seq": 4, "mrn": "MRN0000000002"},
        ],
    )
    rows = sorted((r.record_seq, r.is_duplicate, r.group_size, r.first_record_seq) for r in dis.discharge_duplicate_flags(raw).collect())
    assert rows == [(2, 0, 3, 2), (2, 1, 3, 2), (4, 0, 1, 4), (5, 1, 3, 2), (9, 0, 1, 9)]
    survivors = {r.record_seq for r in dis.discharge_duplicate_flags(raw).where("is_duplicate = 0").collect()}
    assert survivors == set(by_seq(dis.clean_discharges(raw)))


def test_clean_discharge_values(spark):
    raw = discharges(
        spark,
        [
            {"record_seq": 1, "patient_age": "0", "patient_zip": "123", "los_days": "3.0"},
            {"record_seq": 2, "mrn": "B", "patient_age": "120", "patient_zip": "00000", "los_days": "NA"},
            {"record_seq": 3, "mrn": "C", "patient_age": "-1", "patient_zip": None, "discharge_date": "2020-12-30"},
            {"record_seq": 4, "mrn": "D", "patient_age": "45 yrs", "patient_sex": " F ", "primary_dx_icd10": None},
        ],
    )
    c = by_seq(dis.clean_discharges(raw))
    assert (c[1]["patient_age"], c[1]["age_valid"], c[1]["patient_zip"], c[1]["zip_valid"]) == (0.0, 1, "00123", 1)
    assert c[1]["los_days_recorded"] == 3.0 and c[1]["los_days_calculated"] == 3
    assert (c[2]["patient_age"], c[2]["zip_valid"], c[2]["los_days_recorded"]) == (120.0, 0, None)
    assert (c[3]["patient_age"], c[3]["age_valid"], c[3]["patient_zip"], c[3]["zip_valid"]) == (None, 0, None, 0)
    assert c[3]["los_days_calculated"] == -2
    assert (c[4]["patient_age"], c[4]["sex"], c[4]["icd10_chapter"]) == (None, "Female", "Unknown")


def test_discharge_ledger_counts_and_conditional_rows(spark):
    raw = discharges(
        spark,
        [
            {"record_seq": 1, "patient_age": "999", "patient_sex": "M"},
            {"record_seq": 2, "patient_age": "abc"},
            {"record_seq": 3},  # duplicate of record 1's key
            {"record_seq": 4, "mrn": "B", "los_days": "5", "patient_zip": "ABCDE", "patient_sex": None},
        ],
    )
    ledger = {r.check: r.n_affected for r in dis.discharge_dq_report(raw).collect()}
    assert ledger["Duplicate MRN + admit_date"] == 2
    assert ledger["Invalid age (< 0 or > 120; includes sentinels 999, -1)"] == 1
    assert ledger["Non-standard sex codes"] == 2
    assert ledger["Invalid ZIP codes (00000 or non-numeric)"] == 1
    assert ledger["LOS mismatch (calculated vs. recorded)"] == 1
    assert "Unparseable admit_date" not in ledger and "Unparseable discharge_date" not in ledger


def test_fault_free_discharges_give_four_zero_rows(spark):
    ledger = dis.discharge_dq_report(discharges(spark, [{"record_seq": 1, "patient_sex": "Male"}])).collect()
    assert len(ledger) == 4 and all(r.n_affected == 0 for r in ledger)


def test_quarantine_lists_sorted_failed_checks(spark):
    raw = discharges(
        spark,
        [
            {"record_seq": 1, "patient_age": "999", "patient_zip": "00000", "discharge_date": "2020-12-30", "los_days": "-2"},
            {"record_seq": 2, "mrn": "B"},
        ],
    )
    rows = dis.discharge_quarantine(raw).collect()
    assert [(r.record_seq, r.failed_checks) for r in rows] == [(1, ["invalid_age", "invalid_zip", "negative_stay"])]
    assert rows[0].patient_age == "999"


def test_registry_cleaning_keeps_repeats_and_standardises(spark):
    raw = reports(
        spark,
        [
            {"condition_name": " e. coli o157:h7\t", "patient_sex": "M", "hospitalized": "yes", "county_fips": " 1003"},
            {"condition_name": " e. coli o157:h7\t", "patient_sex": "M", "hospitalized": "yes", "county_fips": " 1003"},
            {"case_id": "C2", "report_date": "5-1-2021", "outbreak_id": "", "patient_age": None, "died": "Yes"},
            {"case_id": "C3", "report_date": "1/5/21", "outbreak_id": "OB1", "condition_name": None},
        ],
    )
    rows = reg.clean_registry(raw).collect()
    assert len(rows) == 4
    first = rows[0]
    assert (first.condition_name, first.sex, first.hospitalized_bin, first.county_fips) == ("E. Coli O157:H7", "Unknown", None, "01003")
    c2 = next(r for r in rows if r.case_id == "C2")
    assert (c2.report_date, c2.is_outbreak_case, c2.age_missing, c2.died_bin) == (dt.date(2021, 1, 5), 0, 1, 1)
    c3 = next(r for r in rows if r.case_id == "C3")
    assert (c3.report_date, c3.report_year, c3.is_outbreak_case) == (None, None, 1)


def test_registry_ledger_always_has_four_rows(spark):
    clean = reg.registry_dq_report(reports(spark, [{"patient_sex": "Male"}])).collect()
    assert [r.check for r in clean][-1] == "Sex values"
    assert clean[-1].action == "All valid — no action"
    dirty = reg.registry_dq_report(
        reports(spark, [{"report_date": "01/05/2021", "patient_sex": None}, {"report_date": "junk/", "patient_age": ""}])
    )
    got = {r.check: r.n_affected for r in dirty.collect()}
    assert got == {
        "Unparseable report_date": 1,
        "Non-ISO date formats (MM/DD/YYYY)": 2,
        "Missing patient_age": 1,
        "Invalid sex values": 1,
    }


def test_extended_registry_flags(spark):
    raw = reports(
        spark,
        [
            {"condition_name": "E. coli O157:H7", "county_fips": "01003"},
            {"condition_name": "Cryptosporidium", "county_fips": "1003", "report_date": "junk"},
            {"condition_name": "hepatitis  a", "county_fips": None},
        ],
    )
    rows = reg.clean_registry_extended(raw).collect()
    flags = [c for c in rows[0].asDict() if c.startswith("is_") and c != "is_outbreak_case"]
    assert [rows[0][f] for f in flags] == [0, 0, 1, 0, 0, 0, 0]
    assert all(rows[1][f] == 0 for f in flags) and rows[1].fips_valid == 0 and rows[1].date_parse_error == 1
    assert rows[2].is_hepatitis_a == 0 and rows[2].fips_valid == 0
    assert rows[0].report_month == 1


def test_date_quarantine_reasons(spark):
    raw = reports(spark, [{"report_date": None}, {"report_date": "  "}, {"report_date": "2021-02-30"}, {}])
    got = sorted(r.reason for r in reg.registry_date_quarantine(raw).collect())
    assert got == ["missing", "missing", "unparseable"]


def test_repeat_reports_identical_flag(spark):
    raw = reports(
        spark,
        [
            {"case_id": "A", "received_at": dt.datetime(2021, 1, 1)},
            {"case_id": "A", "received_at": dt.datetime(2021, 1, 1)},
            {"case_id": "B", "received_at": dt.datetime(2021, 1, 1)},
            {"case_id": "B", "received_at": dt.datetime(2021, 2, 1)},
            {"case_id": "C"},
        ],
    )
    got = sorted((r.case_id, r.n_copies, r.identical) for r in reg.registry_repeat_reports(raw).collect())
    assert got == [("A", 2, 1), ("B", 2, 0)]


def test_clean_registry_is_a_single_narrow_stage(spark, sf001):
    from epispark.sources.tables import read_table

    plan = reg.clean_registry(read_table(spark, sf001, "registry_raw"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_repeat_reports_compare_null_fields_as_equal(spark):
    raw = reports(
        spark,
        [
            {"case_id": "A", "outbreak_id": None, "patient_age": None, "received_at": dt.datetime(2021, 1, 1)},
            {"case_id": "A", "outbreak_id": None, "patient_age": None, "received_at": dt.datetime(2021, 1, 1)},
            {"case_id": "B", "outbreak_id": None, "received_at": dt.datetime(2021, 1, 1)},
            {"case_id": "B", "outbreak_id": "OB1", "received_at": dt.datetime(2021, 1, 1)},
        ],
    )
    got = sorted((r.case_id, r.identical) for r in reg.registry_repeat_reports(raw).collect())
    assert got == [("A", 1), ("B", 0)]
