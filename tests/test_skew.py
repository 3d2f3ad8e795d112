"""A key holding a third of all rows: results stay exact, and each plan
reduces the hot key on the map side before its shuffle."""

from __future__ import annotations

import contextlib
import io
import random

import pandas as pd
import pytest

from conftest import discharges, reports
from epispark.plans import discharges as dis
from epispark.plans import linkage
from epispark.plans import registry as reg

N_ROWS = 3000
HOT = N_ROWS // 3


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _before_exchange(plan: str, marker: str) -> bool:
    """True when ``marker`` appears in an operator below the first exchange
    of the physical plan, that is, on the map side."""
    physical = plan.split("== Physical Plan ==")[-1]
    lines = physical.splitlines()
    first_exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    return any(marker in line for line in lines[first_exchange + 1 :])


@pytest.fixture(scope="module")
def hot_discharges(spark):
    # Made-up submissions: one facility sends a third of all rows, all of
    # them copies of one record number and admission date, in shuffled order.
    rng = random.Random(7)
    seqs = list(range(1, N_ROWS + 1))
    rng.shuffle(seqs)
    rows = []
    for i, seq in enumerate(seqs):
        if i < HOT:
            rows.append({"record_seq": seq, "facility_id": "FAC_HOT", "mrn": "HOT", "admit_date": "2021-03-01"})
        else:
            rows.append(
                {
                    "record_seq": seq,
                    "facility_id": f"FAC{i % 17:02d}",
                    "mrn": f"M{i % 900:04d}",
                    "admit_date": f"2021-03-{1 + i % 28:02d}",
                    "primary_dx_icd10": "A02.0",
                }
            )
    return discharges(spark, rows).repartition(8), pd.DataFrame(
        [{"record_seq": r["record_seq"], "facility_id": r["facility_id"], "mrn": r["mrn"], "admit_date": r["admit_date"]} for r in rows]
    )


def test_keep_first_under_a_hot_key_is_exact_and_limited_map_side(hot_discharges):
    raw, frame = hot_discharges
    clean = dis.clean_discharges(raw)
    first = frame.sort_values("record_seq").drop_duplicates(["mrn", "admit_date"])
    got = {(r.mrn, r.record_seq) for r in clean.select("mrn", "record_seq").collect()}
    assert got == set(zip(first["mrn"], first["record_seq"]))
    hot_seq = frame.loc[frame["mrn"] == "HOT", "record_seq"].min()
    assert ("HOT", hot_seq) in got
    plan = _plan(clean)
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert _before_exchange(plan, "WindowGroupLimit")


def test_keep_first_deals_rows_out_before_it_sorts_them(hot_discharges, tmp_path):
    """No sort takes in whole file splits, whose size depends on the input."""
    raw, _ = hot_discharges
    raw.coalesce(1).write.parquet(str(tmp_path / "submissions"))
    stored = raw.sparkSession.read.schema(raw.schema).parquet(str(tmp_path / "submissions"))
    lines = _plan(dis.survivors(stored)).splitlines()
    sorts = [i for i, line in enumerate(lines) if "- Sort [" in line]
    spread = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(record_seq" in line]
    assert len(sorts) == 2 and spread and spread[0] > max(sorts)


def test_facility_scorecard_under_a_hot_facility(hot_discharges):
    raw, frame = hot_discharges
    card = {r.facility: r for r in dis.facility_dq_scorecard(raw).collect()}
    first = frame.sort_values("record_seq").drop_duplicates(["mrn", "admit_date"])
    raw_rows = frame.groupby("facility_id").size().to_dict()
    survivors = first.groupby("facility_id").size().to_dict()
    assert {f: r.raw_rows for f, r in card.items()} == raw_rows
    assert {f: r.survivors for f, r in card.items() if r.survivors} == survivors
    assert card["FAC_HOT"].raw_rows == HOT and card["FAC_HOT"].survivors == 1
    assert card["FAC_HOT"].duplicates == HOT - 1
    assert _before_exchange(_plan(dis.facility_dq_scorecard(raw)), "partial_count")


def test_repeat_reports_under_a_hot_case_id(spark):
    # Made-up reports: a third of all rows are copies of one case.
    rows = [{"case_id": "HOT"} for _ in range(HOT)] + [{"case_id": f"C{i % 700:04d}"} for i in range(N_ROWS - HOT)]
    raw = reports(spark, rows).repartition(8)
    out = {r.case_id: r for r in reg.registry_repeat_reports(raw).collect()}
    assert out["HOT"].n_copies == HOT
    assert out["HOT"].identical == 0  # received_at differs between copies
    expected = pd.Series([r["case_id"] for r in rows]).value_counts()
    assert {k: v.n_copies for k, v in out.items()} == {k: int(v) for k, v in expected.items() if v >= 2}
    assert _before_exchange(_plan(reg.registry_repeat_reports(raw)), "partial_count")


def test_linkage_leaves_like_cases_and_stays_unlinked(spark):
    # Made-up data: a third of all discharges are alike admissions in one
    # county, and 50 cases fit all of them equally well. One more case has a
    # stay of its own.
    adm = [
        {"record_seq": i + 1, "mrn": f"H{i}", "admit_date": "2021-03-09", "patient_age": "34", "patient_sex": "M", "primary_dx_icd10": "A02.0"}
        for i in range(HOT)
    ]
    adm += [
        {"record_seq": HOT + i + 1, "mrn": f"O{i}", "county_fips": "02020", "admit_date": "2021-03-09", "primary_dx_icd10": "A02.0"}
        for i in range(N_ROWS - HOT)
    ]
    cases = [
        {"case_id": f"K{i}", "report_date": "2021-03-10", "patient_age": "34", "patient_sex": "Male", "icd10_code": "A02.0"}
        for i in range(50)
    ]
    cases.append({"case_id": "OWN", "report_date": "2021-06-10", "patient_age": "8", "patient_sex": "Female", "icd10_code": "A02.0"})
    adm.append({"record_seq": N_ROWS + 1, "mrn": "OWN", "admit_date": "2021-06-08", "patient_age": "8", "patient_sex": "F", "primary_dx_icd10": "A02.0"})
    clean = reg.clean_registry(reports(spark, cases))
    std = dis.standardize(dis.survivors(discharges(spark, adm).repartition(8)))
    out = linkage.case_discharge_linkage(clean, std).collect()
    assert len(out) == 51
    assert {r.case_id: r.record_seq for r in out if r.is_link} == {"OWN": N_ROWS + 1}
    assert all(r.n_candidates == HOT and r.n_rival_cases == 50 for r in out if r.case_id != "OWN")
