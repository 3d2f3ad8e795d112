"""Approximate jobs against exact brute force, and the linkage against an
unblocked pair search and a study with known links."""

from __future__ import annotations

import math
import re

import pandas as pd
from pyspark.sql import functions as F

from conftest import reports
from epispark import catalog
from epispark.plans import discharges as dis
from epispark.plans import linkage
from epispark.plans import registry as reg
from epispark.sources.tables import load_inputs, read_table


def _rank_ok(values, v, q):
    n = len(values)
    at_most = sum(1 for x in values if x <= v)
    at_least = sum(1 for x in values if x >= v)
    return v in values and at_most >= (q - 0.01) * n and at_least >= (1 - q - 0.01) * n


def test_approx_distinct_patients_within_five_percent(spark, sf001):
    est = {(r.facility, r.admit_year): r for r in catalog.approx_distinct_patients(spark, sf001).collect()}
    exact = {(r.facility, r.admit_year): r for r in catalog.facility_patient_counts(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    for k, e in exact.items():
        assert est[k].admissions == e.admissions
        assert abs(est[k].est_patients - e.patients) <= 0.05 * e.patients


def test_approx_column_cardinality_within_five_percent(spark, odd_dir):
    est = catalog.approx_column_cardinality(spark, odd_dir).collect()
    inputs = load_inputs(spark, odd_dir)
    tables = {"discharge_raw": inputs.discharge_raw, "registry_raw": inputs.registry_raw, "population": inputs.population}
    exact = {}
    for name, df in tables.items():
        row = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_distinct(c).alias(c) for c in df.columns]).first()
        for c in df.columns:
            exact[(name, c)] = (row["_n"], row[c])
    assert len(est) == len(exact)
    for r in est:
        n_rows, distinct = exact[(r.table_name, r.column_name)]
        assert r.n_rows == n_rows
        assert abs(r.est_distinct - distinct) <= 0.05 * distinct, (r, distinct)


def test_approx_quantiles_satisfy_rank_bounds(spark, sf001):
    clean = catalog.clean_registry(spark, sf001).where("condition_name IS NOT NULL AND patient_age IS NOT NULL")
    ages = clean.groupBy("condition_name").agg(F.collect_list("patient_age").alias("v")).collect()
    by_cond = {r.condition_name: r.v for r in ages}
    for r in catalog.approx_registry_age_quantiles(spark, sf001).collect():
        values = by_cond[r.condition_name]
        assert r.n == len(values)
        for q, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)]:
            assert _rank_ok(values, v, q)
    stays = catalog.clean_discharges(spark, sf001).where("los_days_calculated >= 0")
    lists = {r.icd10_chapter: r.v for r in stays.groupBy("icd10_chapter").agg(F.collect_list(F.col("los_days_calculated").cast("double")).alias("v")).collect()}
    for r in catalog.approx_stay_quantiles(spark, sf001).collect():
        assert _rank_ok(lists[r.icd10_chapter], r.p50, 0.5) and _rank_ok(lists[r.icd10_chapter], r.p90, 0.9)


def test_lag_quantiles_and_summary_agree_on_counts(spark, sf001):
    q = {r.condition_name: r.n for r in catalog.approx_report_lag_quantiles(spark, sf001).collect()}
    s = catalog.reporting_lag_summary(spark, sf001).groupBy("condition_name").agg(F.sum("n_reports").alias("n"))
    assert q == {r.condition_name: r.n for r in s.collect()}


def _category(code):
    if code is None:
        return None
    cleaned = re.sub(r"[.\s]", "", code.strip().upper())
    return cleaned[:3] if len(cleaned) >= 3 else None


def test_linkage_finds_the_lone_agreeing_pairs(spark, sf01):
    """Against a search of every study case over every stay, in pandas."""
    clean = reg.clean_registry(read_table(spark, sf01, "study_registry"))
    std = dis.standardize(dis.survivors(read_table(spark, sf01, "study_discharge")))
    out = linkage.case_discharge_linkage(clean, std).toPandas()

    cases = clean.toPandas().drop_duplicates("case_id")
    cases["category"] = cases["icd10_code"].map(_category)
    cases = cases[cases["sex"].isin(["Male", "Female"])]
    cases = cases[["case_id", "county_fips", "category", "patient_age", "sex", "report_date"]].dropna()
    rows = []
    for r in std.where("admit_date IS NOT NULL AND raw_county_fips IS NOT NULL").toPandas().itertuples():
        codes = [r.primary_dx_icd10, *(r.secondary_dx_icd10 or "").split(";")]
        county = r.raw_county_fips.strip().zfill(5)
        rows += [(r.record_seq, county, c, r.patient_age, r.sex, r.admit_date) for c in {_category(x) for x in codes} if c]
    stays = pd.DataFrame(rows, columns=["record_seq", "county_fips", "category", "patient_age", "sex", "admit_date"]).dropna()
    pairs = cases.merge(stays, on=["county_fips", "category", "patient_age", "sex"])
    days = (pd.to_datetime(pairs["admit_date"]) - pd.to_datetime(pairs["report_date"])).dt.days
    pairs = pairs[days.between(-linkage.DAYS_BEFORE, linkage.DAYS_AFTER)]
    assert sorted(out["case_id"]) == sorted(pairs["case_id"].unique())

    lone = pairs[~pairs.duplicated("case_id", keep=False) & ~pairs.duplicated("record_seq", keep=False)]
    links = out[out["is_link"] == 1]
    assert set(zip(lone["case_id"], lone["record_seq"])) <= set(zip(links["case_id"], links["record_seq"]))
    assert links["record_seq"].is_unique and links["case_id"].is_unique


def test_linkage_accuracy_on_the_study(spark, sf01):
    rows = catalog.linkage_accuracy(spark, sf01).collect()
    (total,) = [r for r in rows if r.scope == "all"]
    assert total.true_links >= 500 and total.precision >= 0.7 and total.recall >= 0.5
    for count in ("true_links", "declared_links", "correct_links"):
        assert total[count] == sum(r[count] for r in rows if r.scope == "condition")


def test_linkage_leaves_out_chance_matches(spark, sf01):
    """The two large tables hold no stays of reported cases."""
    out = catalog.case_discharge_linkage(spark, sf01)
    assert out.count() > 50 and out.where("is_link = 1").count() <= 5


def test_case_linkage_rates_recount_links_per_cell(spark, sf01):
    clean = reg.clean_registry(read_table(spark, sf01, "study_registry"))
    std = dis.standardize(dis.survivors(read_table(spark, sf01, "study_discharge")))
    links = linkage.case_discharge_linkage(clean, std)
    got = linkage.case_linkage_rates(clean, links).toPandas()

    linked_ids = set(links.where("is_link = 1").toPandas()["case_id"])
    cases = clean.select("case_id", "county_fips", "report_year", "condition_name", "hospitalized_bin").toPandas()
    cases = cases.drop_duplicates("case_id").dropna(subset=["county_fips", "report_year", "condition_name"])
    cases["linked"] = cases["case_id"].isin(linked_ids)
    cases["hosp"] = cases["hospitalized_bin"] == 1
    expected = {}
    for key, g in cases.groupby(["county_fips", "report_year", "condition_name"]):
        expected[(key[0], int(key[1]), key[2])] = (
            len(g),
            int(g["linked"].sum()),
            int(g["hosp"].sum()),
            int((g["hosp"] & g["linked"]).sum()),
            int((~g["hosp"] & g["linked"]).sum()),
        )
    actual = {
        (r.county_fips, int(r.year), r.condition_name): (
            r.n_cases, r.linked_cases, r.hospitalized_cases, r.linked_hospitalized, r.linked_not_hospitalized
        )
        for r in got.itertuples()
    }
    assert actual == expected
    assert sum(v[1] for v in actual.values()) > 0
    for r in got.itertuples():
        if r.hospitalized_cases:
            assert math.isclose(r.linked_hospitalized_pct, round(100 * r.linked_hospitalized / r.hospitalized_cases, 1))
        else:
            assert pd.isna(r.linked_hospitalized_pct)


def test_case_linkage_rates_on_hand_built_cases(spark):
    from conftest import discharges

    # Made-up cases: C1 hospitalised and admitted, C2 hospitalised with no
    # admission, C3 reported as not hospitalised but admitted, C1 reported twice.
    base = {"report_date": "2021-03-10", "patient_age": "34", "patient_sex": "Male", "icd10_code": "A02.0"}
    case_rows = [
        {**base, "case_id": "C1", "hospitalized": "Yes"},
        {**base, "case_id": "C1", "hospitalized": "Yes"},
        {**base, "case_id": "C2", "hospitalized": "Yes", "icd10_code": "A05.0"},
        {**base, "case_id": "C3", "hospitalized": "No", "icd10_code": "A04.0", "patient_age": "70"},
    ]
    adm = discharges(
        spark,
        [
            {"record_seq": 1, "admit_date": "2021-03-09", "patient_age": "34", "patient_sex": "M", "primary_dx_icd10": "A02.0"},
            {"record_seq": 2, "mrn": "Z", "admit_date": "2021-03-11", "patient_age": "70", "patient_sex": "M", "primary_dx_icd10": "A04.0"},
        ],
    )
    clean = reg.clean_registry(reports(spark, case_rows))
    links = linkage.case_discharge_linkage(clean, dis.standardize(dis.survivors(adm)))
    (row,) = linkage.case_linkage_rates(clean, links).collect()
    assert (row.n_cases, row.linked_cases, row.hospitalized_cases, row.linked_hospitalized, row.linked_not_hospitalized) == (
        3, 2, 2, 1, 1
    )
    assert row.linked_hospitalized_pct == 50.0


def test_linkage_sends_only_its_patterns_to_every_executor(spark, sf001):
    """Cases and stays grow with the input, so no join may broadcast them."""
    for job in (catalog.case_discharge_linkage, catalog.case_linkage_rates):
        links = job(spark, sf001)
        links.collect()
        plan = links._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        keys = re.findall(r"BroadcastHashJoin \[(.*?)\]", plan)
        assert {re.sub(r"#\d+L?", "", k) for k in keys} == {"dx_position, close"}
