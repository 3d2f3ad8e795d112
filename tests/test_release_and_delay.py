"""Standardised and published rates, readmissions, reporting delay and known
links on hand-built rows. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import discharges, population, reports

from epispark.plans import discharges as dis
from epispark.plans import epidemiology as epi
from epispark.plans import linkage_study, release
from epispark.plans import registry as reg


def test_age_standardized_rates(spark):
    pop = population(
        spark,
        [
            {"county_fips": "1001", "population_total": 1000, "population_under18": 500, "population_65plus": 100},
            {"county_fips": "02001", "population_total": 1000, "population_under18": 100, "population_65plus": 500},
            {"county_fips": "02003", "population_under18": 0},
        ],
    )
    rows = [{"county_fips": "01001", "patient_age": "5"}] * 5 + [{"county_fips": "02001", "patient_age": "70"}, {"county_fips": "02003"}]
    rows.append({"county_fips": "01001", "patient_age": None})
    out = {r.state_fips: r for r in release.age_standardized_rates(reg.clean_registry(reports(spark, rows)), pop).collect()}
    assert {k: (r.case_count, r.population_total) for k, r in out.items()} == {"01": (5, 1000), "02": (1, 1000)}
    # Children and the elderly are each 600 of the 2,000 standard residents.
    assert out["01"].crude_rate_100k == pytest.approx(500) and out["01"].standardized_rate_100k == pytest.approx(5 / 500 * 0.3 * 1e5)
    assert out["02"].standardized_rate_100k == pytest.approx(1 / 500 * 0.3 * 1e5)


@pytest.mark.parametrize(
    ("counts", "hidden", "total_hidden"),
    [
        ([7, 8, 9], [], False),
        ([3, 8, 9], [3, 8], False),
        ([1, 1, 9], [1, 1, 9], False),
        ([2, 2, 9], [2, 2], False),
        ([4], [4], True),
        ([1, 1, 1, 1, 1], [1, 1, 1, 1, 1], True),
    ],
)
def test_published_counts_cannot_be_worked_out(spark, counts, hidden, total_hidden):
    rows = [(f"0100{i}", 2021, "Salmonella", n, 1000, 1.5) for i, n in enumerate(counts)]
    master = spark.createDataFrame(rows, "county_fips string, year int, condition_name string, case_count long, population_total long, incidence_rate_100k double")
    out = release.public_rate_release(master).collect()
    by_county = {r.county_fips: r for r in out}
    assert sorted(counts[int(c[-1])] for c, r in by_county.items() if c and r.is_hidden) == hidden
    assert by_county[None].is_hidden == total_hidden
    assert by_county[None].case_count == (None if total_hidden else sum(counts))
    assert all((r.case_count is None) == (r.is_hidden == 1) for r in out)


def test_facility_readmissions(spark):
    stays = [
        ("A ", "2021-01-01", "2021-01-05", "FAC1"),  # followed after 5 and 30 days
        ("A", "2021-01-10", "2021-01-10", "fac2 "),  # followed after 25 days
        ("A", "2021-02-04", "2021-02-05", "FAC1"),  # a transfer on the day of discharge follows
        ("A", "2021-02-05", "2021-02-06", "FAC1"),
        ("B", "2021-01-01", "2021-01-05", "FAC1"),  # followed after 31 days
        ("B", "2021-02-05", "2021-02-01", "FAC1"),  # ends before it begins
        (" ", "2021-01-01", "2021-01-05", "FAC1"),
    ]
    raw = [{"record_seq": i, "mrn": m, "admit_date": a, "discharge_date": d, "facility_id": f} for i, (m, a, d, f) in enumerate(stays)]
    out = dis.facility_readmissions(dis.clean_discharges(discharges(spark, raw))).collect()
    assert {r.facility: tuple(r)[1:] for r in out} == {"FAC1": (2021, 4, 1, 1, 25.0), "FAC2": (2021, 1, 1, 0, 100.0)}


def test_reporting_delay_nowcast(spark):
    def case(i, reported, received):
        return {"case_id": f"C{i}", "report_date": reported, "received_at": dt.datetime.fromisoformat(received)}

    rows = [
        case(1, "2024-10-05", "2024-10-06"),
        case(2, "2024-10-05", "2024-11-06"),
        case(3, "2024-11-05", "2024-11-06"),
        case(4, "2024-11-05", "2024-12-06"),
        case(5, "2024-12-05", "2024-12-06"),
        case(5, "2024-12-05", "2024-12-06"),
        case(6, "2024-12-05", "2025-01-06"),
        case(7, "2025-01-05", "2025-01-06"),
    ]
    out = epi.reporting_delay_nowcast(reports(spark, rows)).collect()
    # Of October and November, one case more is known after a month: twice as many.
    assert {r.report_month.month: tuple(r)[2:] for r in out} == {10: (2, 1.0, 2.0, 2), 11: (2, 1.0, 2.0, 2), 12: (1, 2.0, 2.0, 2)}


def test_known_links_name_the_first_submission(spark):
    raw = discharges(
        spark,
        [
            {"record_seq": 1, "mrn": "A"},
            {"record_seq": 2, "mrn": "A"},
            {"record_seq": 2, "mrn": "A"},
            {"record_seq": 3, "mrn": None},
            {"record_seq": 4, "mrn": None},
        ],
    )
    clean = reg.clean_registry(reports(spark, [{"case_id": "C1"}, {"case_id": "C1"}, {"case_id": "C2"}]))
    entries = [
        (1, 10, "C1", None),
        (2, 10, None, 2),
        (3, 10, None, 1),
        (4, 11, "C2", 3),
        (5, 11, None, 4),  # not kept, and its record number is unknown
        (6, None, "C2", 1),
        (7, 10, "unknown", 99),
    ]
    episodes = spark.createDataFrame(entries, "entry_id long, episode_id long, case_id string, record_seq long")
    out = linkage_study.known_links(clean, raw, episodes).collect()
    assert sorted((r.case_id, r.record_seq, r.days_to_report) for r in out) == [("C1", 1, 4), ("C2", 3, 4)]
