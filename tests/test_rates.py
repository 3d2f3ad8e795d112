"""Rate jobs: edge cases on hand-built cells and laws over the test data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import population, reports
from epispark import catalog
from epispark.operators.joins import DuplicateDenominatorError
from epispark.plans import rates
from epispark.plans import registry as reg


def test_unknown_outcomes_and_dropped_keys(spark):
    raw = reports(
        spark,
        [
            {"hospitalized": "Unknown", "died": None},
            {"hospitalized": "yes", "died": "No"},
            {"report_date": "junk"},
            {"county_fips": None},
        ],
    )
    cells = rates.case_cells(reg.clean_registry(raw)).collect()
    assert len(cells) == 1
    c = cells[0]
    assert (c.case_count, c.hospitalized_n, c.hospitalized_unk, c.died_n, c.died_unk) == (2, 0, 2, 0, 1)


def test_population_counted_once_per_county_year(spark):
    raw = reports(spark, [{"condition_name": "Salmonella"}, {"condition_name": "Vibrio"}])
    pop = population(spark, [{"population_total": 35594}])
    master = rates.build_master(reg.clean_registry(raw), pop)
    cy = rates.county_year_rates(master).collect()
    assert [(r.total_cases, r.population_total, r.all_condition_rate_100k) for r in cy] == [(2, 35594, 5.62)]


def test_condition_mean_of_rounded_rates_skips_nulls(spark):
    raw = reports(
        spark,
        [{"county_fips": "01001"}, {"county_fips": "01002"}, {"county_fips": "01002"}, {"county_fips": "01009"}],
    )
    pop = population(
        spark,
        [{"county_fips": "01001", "population_total": 100000}, {"county_fips": "1002", "population_total": 200000}],
    )
    summary = rates.condition_summary(rates.build_master(reg.clean_registry(raw), pop)).collect()
    assert (summary[0].mean_rate_100k, summary[0].n_county_years) == (1.0, 3)


def test_left_join_inner_join_and_unmatched(spark):
    from epispark.plans import eligibility as elig

    raw = reports(spark, [{"county_fips": "01001"}, {"county_fips": "01005"}, {"county_fips": "01007"}])
    pop = population(
        spark,
        [{"county_fips": "01001"}, {"county_fips": "01007", "population_total": None}],
    )
    master = rates.build_master(reg.clean_registry(raw), pop, keep_match_flag=True)
    assert master.count() == 3
    unmatched = sorted((r.county_fips, r.reason) for r in rates.unmatched_denominators(master).collect())
    assert unmatched == [("01005", "no_row"), ("01007", "null_total")]
    eligible = elig.eligible_incidence(reg.clean_registry_extended(raw), pop).collect()
    assert sorted(r.county_fips for r in eligible) == ["01001", "01007"]


def test_zero_population_gives_null_rate_and_is_not_unmatched(spark):
    raw = reports(spark, [{}])
    pop = population(spark, [{"population_total": 0}])
    master = rates.build_master(reg.clean_registry(raw), pop, keep_match_flag=True)
    assert master.first().incidence_rate_100k is None
    assert rates.unmatched_denominators(master).count() == 0


def test_repeated_padded_denominator_key_fails_clearly(spark):
    raw = reports(spark, [{}])
    pop = population(spark, [{"county_fips": "1003"}, {"county_fips": "01003"}])
    with pytest.raises(DuplicateDenominatorError, match="repeat"):
        rates.build_master(reg.clean_registry(raw), pop)


def test_year_over_year_needs_the_previous_year_cell(spark):
    raw = reports(
        spark,
        [{"report_date": "2019-03-01"}, {"report_date": "2021-03-01"}, {"report_date": "2022-03-01"}],
    )
    pop = population(spark, [{"year": y, "population_total": 100000} for y in (2019, 2020, 2021, 2022)])
    yoy = {r.year: r for r in rates.rate_year_over_year(rates.build_master(reg.clean_registry(raw), pop)).collect()}
    assert yoy[2021].prev_rate_100k is None and yoy[2022].prev_rate_100k == 1.0 and yoy[2022].change_100k == 0.0


def test_ranking_label_and_null_last(spark):
    summary = spark.createDataFrame(
        [("A", 112, 1.8, 29.5, 0.89), ("B", 10, None, 10.0, 0.0), ("C", 5, 0.5, 10.0, 1.0)],
        "condition_name string, total_cases long, mean_rate_100k double, hospitalization_rate double, case_fatality_rate double",
    )
    got = {(r.series, r.condition_name): (r.rank, r.label) for r in rates.condition_rate_ranking(summary).collect()}
    assert got[("mean_rate_100k", "A")] == (2, "1.8  (n=112)")
    assert got[("mean_rate_100k", "B")] == (3, None)
    assert got[("hospitalization_rate", "B")] == (1, None) and got[("hospitalization_rate", "C")][0] == 2


def test_totals_agree_across_rate_tables(spark, sf001):
    master = catalog.incidence_master(spark, sf001)
    total = master.agg(F.sum("case_count")).first()[0]
    assert catalog.county_year_rates(spark, sf001).agg(F.sum("total_cases")).first()[0] == total
    assert catalog.condition_summary(spark, sf001).agg(F.sum("total_cases")).first()[0] == total
    assert catalog.annual_trend(spark, sf001).agg(F.sum("case_count")).first()[0] == total
    unmatched = catalog.unmatched_denominators(spark, sf001).count()
    assert master.count() == unmatched + master.where("population_total IS NOT NULL").count()


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = sorted(map(tuple, catalog.condition_summary(spark, sf001).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, catalog.condition_summary(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_clean_plus_duplicates_equals_raw(spark, sf001):
    raw_rows = spark.read.parquet(f"{sf001}/discharge_raw.parquet").count()
    clean_rows = catalog.clean_discharges(spark, sf001).count()
    dup = catalog.discharge_dq_report(spark, sf001).where("check LIKE 'Duplicate%'").first().n_affected
    assert raw_rows == clean_rows + dup


def test_facility_scorecard_sums_to_ledger(spark, sf001):
    card = catalog.facility_dq_scorecard(spark, sf001)
    sums = card.agg(*[F.sum(c).alias(c) for c in ["duplicates", "invalid_age", "nonstandard_sex", "invalid_zip"]]).first()
    ledger = {r.check: r.n_affected for r in catalog.discharge_dq_report(spark, sf001).collect()}
    assert sums.duplicates == ledger["Duplicate MRN + admit_date"]
    assert sums.invalid_age == ledger["Invalid age (< 0 or > 120; includes sentinels 999, -1)"]
    assert sums.nonstandard_sex == ledger["Non-standard sex codes"]
    assert sums.invalid_zip == ledger["Invalid ZIP codes (00000 or non-numeric)"]


def test_quarantine_counts_match_ledger(spark, sf001):
    q = catalog.discharge_quarantine(spark, sf001).select(F.explode("failed_checks").alias("c")).groupBy("c").count()
    got = {r.c: r["count"] for r in q.collect()}
    ledger = {r.check: r.n_affected for r in catalog.discharge_dq_report(spark, sf001).collect()}
    assert got.get("invalid_zip", 0) == ledger["Invalid ZIP codes (00000 or non-numeric)"]
    assert got.get("los_mismatch", 0) == ledger.get("LOS mismatch (calculated vs. recorded)", 0)


def test_registry_quarantine_matches_ledger(spark, sf001):
    n = catalog.registry_date_quarantine(spark, sf001).count()
    ledger = {r.check: r.n_affected for r in catalog.registry_dq_report(spark, sf001).collect()}
    assert n == ledger["Unparseable report_date"]


def test_epi_curve_covers_annual_trend(spark, sf001):
    curve = catalog.monthly_epi_curve(spark, sf001).groupBy("condition_name", "year").agg(F.sum("case_count").alias("n"))
    trend = catalog.annual_trend(spark, sf001)
    short = trend.join(curve, ["condition_name", "year"], "left").where("n IS NULL OR n < case_count")
    assert short.count() == 0
