"""Quality shifts, resolved condition names and smoothed rates against plain
computations."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from conftest import reports
from epispark import catalog
from epispark.plans import conditions, county_panels
from epispark.plans import discharges as dis
from epispark.sources.tables import read_table


@pytest.mark.parametrize("alert_score", [4.5, 0.4])
def test_quality_shifts_follow_the_running_score(spark, sf0001, alert_score):
    raw = read_table(spark, sf0001, "discharge_raw")
    failed = {r.record_seq: r.failed_checks for r in dis.discharge_quarantine(raw).select("record_seq", "failed_checks").collect()}
    weeks = defaultdict(lambda: defaultdict(list))
    for r in dis.survivors(raw).select("record_seq", "facility_id", "received_at").collect():
        monday = r.received_at.date().toordinal() - r.received_at.weekday()
        weeks[r.facility_id.strip().upper()][monday].append(failed.get(r.record_seq, []))
    expected = {}
    for facility, by_week in weeks.items():
        rows = [checks for week in by_week.values() for checks in week]
        for check in {c for checks in rows for c in checks}:
            share, score = sum(check in c for c in rows) / len(rows), 0.0
            for monday, week in sorted(by_week.items()):
                bad = sum(check in c for c in week)
                score = max(0.0, (0.0 if score > alert_score else score) + bad * math.log(2) - len(week) * math.log(1 + share))
                expected[facility, check, monday] = (len(week), bad, score, int(score > alert_score))
    found = {(r.facility, r.check, r.week_start.toordinal()): (r.n_rows, r.n_failed, r.score, r.is_alert) for r in catalog.facility_quality_shifts(spark, sf0001, alert_score).collect()}
    assert found.keys() == expected.keys() and len(found) > 100
    for key, row in found.items():
        assert row == pytest.approx(expected[key], abs=1e-9)
    assert any(r[3] for r in found.values()) or alert_score > 1


def test_condition_names_resolve_by_name_spelling_or_code(spark):
    known = [
        ("  SALMONELLA ", "A02.0", "Salmonella", "name", 0),
        ("hepatitis \t  a ", None, "Hepatitis A", "name", 0),
        ("Salmonela", "A045", "Salmonella", "spelling", 1),
        ("Vibro", "zz", "Vibrio", "spelling", 0),
        ("Listerosis", " a32.9 ", "Listeria", "code", 0),
        (None, "A07.2", "Cryptosporidium", "code", 0),
        ("", None, None, "none", 0),
        ("food poisoning", "K52", None, "none", 0),
    ]
    rows = reports(spark, [{"condition_name": n, "icd10_code": c} for n, c, *_ in known] * 2)
    found = {(r.condition_name, r.icd10_code): tuple(r)[2:] for r in conditions.condition_resolution(rows).collect()}
    assert found == {(n, c): (2, *rest) for n, c, *rest in known}
    strict = conditions.condition_resolution(rows, max_edits=0).where("condition_name = 'Salmonela'").first()
    assert (strict.resolved_condition, strict.basis) == ("Campylobacter", "code")


def plain_likelihood(cases, people, mean, shape):
    return sum(
        math.lgamma(y + shape) - math.lgamma(shape) + shape * math.log(shape / (shape + p * mean)) + y * math.log(p * mean / (shape + p * mean)) for y, p in zip(cases, people)
    )


def test_fitted_rates_are_the_likeliest():
    random = np.random.default_rng(5)
    people = random.integers(2000, 400000, 120).astype(float)
    cases = random.poisson(people * random.gamma(2.0, 3e-5 / 2.0, 120)).astype(float)
    mean, shape = county_panels.fit_rates(cases, people)
    best = plain_likelihood(cases, people, mean, shape)
    for m in (0.98, 0.999, 1.001, 1.02):
        for s in (0.9, 0.99, 1.01, 1.1):
            assert plain_likelihood(cases, people, mean * m, shape * s) < best
    assert 0.8 < shape < 5
    even = np.array([10.0, 10.0, 20.0])
    assert county_panels.fit_rates(even, even * 1000) == (pytest.approx(0.001), math.inf)


def test_smoothed_rates_lie_between_crude_and_mean(spark, sf001):
    rows = catalog.smoothed_county_rates(spark, sf001).toPandas()
    assert not rows.duplicated(["county_fips", "year", "condition_name"]).any()
    for _, group in rows.groupby(["year", "condition_name"]):
        assert group.case_count.sum() > 0
        crude, smooth = group.crude_rate_100k, group.smoothed_rate_100k
        mean, shape = county_panels.fit_rates(group.case_count.to_numpy(float), group.population_total.to_numpy(float))
        low, high = np.minimum(crude, mean * 1e5), np.maximum(crude, mean * 1e5)
        assert ((smooth >= low - 1e-9) & (smooth <= high + 1e-9)).all() or math.isinf(shape)
    assert (rows.case_count == 0).any()
