"""Rate and profile tables of a few rows, with results worked out by hand."""

from __future__ import annotations

import pytest

from conftest import discharges, population, reports
from epispark.plans import discharges as dis
from epispark.plans import eligibility as elig
from epispark.plans import profiles, rates
from epispark.plans import registry as reg
from epispark.sources.tables import SurveillanceInputs


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def clean(spark):
    """Two counties of one state and one of another, in two years."""
    return reg.clean_registry(
        reports(
            spark,
            [
                {"patient_age": "17.5", "patient_sex": "Male", "hospitalized": "Yes"},
                {"patient_age": "18"},
                {"patient_age": "65", "county_fips": "1003"},
                {"patient_age": "999", "patient_sex": "M", "county_fips": "01005"},
                {"patient_age": None, "county_fips": "02001", "report_date": "2022-03-01", "condition_name": "VIBRIO"},
                {"report_date": "unknown"},
            ],
        )
    )


@pytest.fixture(scope="module")
def people(spark):
    return population(
        spark,
        [
            {"county_fips": "1003"},
            {"county_fips": "01007", "population_total": 300000},
            {"county_fips": "01005", "population_total": None, "population_male": 0},
            {"county_fips": "02001", "year": 2022, "population_total": 0},
        ],
    )


def test_state_rates_count_counties_without_cases(clean, people):
    assert found(rates.state_year_rates(clean, people)) == [
        ("01", 2021, "Salmonella", 4, 400000, 1.0),
        ("02", 2022, "Vibrio", 1, 0, None),
    ]


def test_age_bands_leave_out_adults_and_impossible_ages(clean, people):
    assert found(rates.age_band_incidence(clean, people)) == [
        ("01003", 2021, "Salmonella", "65plus", 1, 15000, 6.67),
        ("01003", 2021, "Salmonella", "under18", 1, 20000, 5.0),
    ]


def test_sex_rates_leave_out_unknown_sex(clean, people):
    assert found(rates.sex_specific_incidence(clean, people)) == [
        ("01003", 2021, "Salmonella", "Female", 2, 51000, 3.92),
        ("01003", 2021, "Salmonella", "Male", 1, 49000, 2.04),
        ("02001", 2022, "Vibrio", "Female", 1, 51000, 1.96),
    ]


def test_coverage_of_counties_by_denominators(clean, people):
    assert found(rates.linkage_coverage(clean, people)) == [(2021, 2, 2, 1, 1, 1), (2022, 1, 0, 0, 1, 0)]


def test_dimensions_and_highest_counties(spark, clean, people):
    master = rates.build_master(clean, people)
    assert found(rates.master_dimensions(master)) == [
        ("condition", "Salmonella", 1),
        ("condition", "Vibrio", 2),
        ("year", "2021", 1),
        ("year", "2022", 2),
    ]
    tied = reg.clean_registry(reports(spark, [{"county_fips": c} for c in ("01009", "01007", "01003", "01003")]))
    same = population(spark, [{"county_fips": c} for c in ("01003", "01007", "01009")])
    assert found(rates.top_county_rates(rates.build_master(tied, same), k=2)) == [
        (2021, "Salmonella", 1, "01003", 2.0, 2, 100000),
        (2021, "Salmonella", 2, "01007", 1.0, 1, 100000),
    ]


def test_eligible_summary_weighs_cells_alike(spark):
    rows = [{"hospitalized": "Yes"}, {"hospitalized": "No"}, {"hospitalized": "Unknown"}, {"county_fips": "01005", "hospitalized": "Yes"}]
    people = population(spark, [{}, {"county_fips": "01005", "population_total": 50000}])
    cells = elig.eligible_incidence(reg.clean_registry_extended(reports(spark, rows)), people)
    ((condition, cases, mean, low, high, hospitalised),) = found(elig.eligible_rate_summary(cells))
    assert (condition, cases, hospitalised) == ("Salmonella", 4, 0.75)
    assert (mean, low, high) == pytest.approx((2.5, 2.0, 3.0))


@pytest.fixture(scope="module")
def stays(spark):
    """Three stays of one county and year (the first sent again, its code led
    by a space, so without a chapter; the last ending before it began) and
    one without a readable admission date."""
    return discharges(
        spark,
        [
            {"record_seq": 1, "primary_dx_icd10": " a02.0"},
            {"record_seq": 2, "primary_dx_icd10": "J18.9"},
            {"record_seq": 3, "mrn": "M2", "primary_dx_icd10": "A02.0", "discharge_date": "2021-01-02", "los_days": "3"},
            {"record_seq": 4, "mrn": "M3", "primary_dx_icd10": "A02.0", "discharge_date": "2020-12-30", "los_days": "NA"},
            {"record_seq": 5, "mrn": "M4", "admit_date": "soon"},
        ],
    )


def test_stay_length(stays):
    rows = {r.icd10_chapter == "Unknown": tuple(r)[1:] for r in dis.stay_length_by_chapter(dis.clean_discharges(stays)).collect()}
    assert rows == {False: (2021, 2, 1, 1.0, 1, 1, 1, 1), True: (2021, 1, 1, 3.0, 3, 3, 0, 0)}


def test_admissions_against_residents_and_cases(spark, stays, clean, people):
    std = dis.standardize(dis.survivors(stays))
    rows = {r.icd10_chapter == "Unknown": tuple(r) for r in rates.discharge_admission_rates(std, people).collect()}
    assert rows[False][:2] + rows[False][3:] == ("01003", 2021, 2, 100000, 2.0)
    assert rows[True] == ("01003", 2021, "Unknown", 1, 100000, 1.0) and len(rows) == 2
    assert found(rates.discharge_registry_comparison(std, clean)) == [
        ("01003", 2021, "Salmonella", 3, 3, 1, 3.0),
        ("01005", 2021, "Salmonella", 0, 1, 0, None),
        ("02001", 2022, "Vibrio", 0, 1, 0, None),
    ]


def test_table_profile(spark, stays, people):
    registry = reports(spark, [{"county_fips": " 1003"}, {"county_fips": "01003"}, {"county_fips": None, "report_date": "2019-01-01"}])
    assert found(profiles.table_profile(SurveillanceInputs(stays, registry, people))) == [
        ("discharge_raw", 5, 1, 1),
        ("population", 4, 4, 2),
        ("registry_raw", 3, 1, 2),
    ]
