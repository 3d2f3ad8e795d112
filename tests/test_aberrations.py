"""Weekly aberration scores against a dense week-by-week recount."""

from __future__ import annotations

import datetime as dt
import math
import statistics

from conftest import reports
from epispark.plans import epidemiology as epi
from epispark.plans import registry as reg
from epispark.sources.tables import load_inputs


def _dense_scores(weekly_rows, start_week):
    """Score every week with a case from a dense series where absent weeks
    are zero."""
    counts = {(r.county_fips, r.condition_name, r.week_no): r.case_count for r in weekly_rows}
    far, near = epi.GUARD_WEEKS + epi.BASELINE_WEEKS, epi.GUARD_WEEKS + 1
    out = {}
    for (county, condition, week), x in counts.items():
        if week - far < start_week:
            out[(county, condition, week)] = (x, None, 0)
            continue
        base = [counts.get((county, condition, week - k), 0) for k in range(near, far + 1)]
        mean, sd = statistics.mean(base), statistics.stdev(base)
        stat = (x - mean) / max(sd, epi.SD_FLOOR)
        out[(county, condition, week)] = (x, stat, int(stat > epi.ABERRATION_THRESHOLD))
    return out


def test_aberrations_match_dense_recount(spark, sf001):
    clean = reg.clean_registry(load_inputs(spark, sf001).registry_raw)
    weekly = epi.weekly_case_counts(clean)
    rows = weekly.collect()
    start = min(r.week_no for r in rows)
    expected = _dense_scores(rows, start)
    got = epi.weekly_aberrations(weekly, start).collect()
    week_no = {(r.county_fips, r.condition_name, r.week_start): r.week_no for r in rows}
    assert len(got) == len(expected)
    for r in got:
        x, stat, flag = expected[(r.county_fips, r.condition_name, week_no[(r.county_fips, r.condition_name, r.week_start)])]
        assert r.case_count == x
        assert (r.c2_statistic is None) == (stat is None)
        if stat is not None:
            assert math.isclose(r.c2_statistic, stat, rel_tol=1e-9, abs_tol=1e-9)
        assert r.is_aberration == flag
    assert sum(r.case_count for r in got) == clean.where("report_date IS NOT NULL AND county_fips IS NOT NULL AND condition_name IS NOT NULL").dropDuplicates(["case_id"]).count()


def test_outbreak_week_is_flagged_and_guard_weeks_skip_its_start(spark):
    # Made-up series: one case a week for ten weeks, then six cases in week
    # eleven, five in week twelve; one case is reported twice.
    monday = dt.date(2021, 1, 4)
    rows = []
    for week in range(10):
        rows.append({"case_id": f"B{week}", "report_date": (monday + dt.timedelta(weeks=week)).isoformat()})
    rows.append(dict(rows[0]))
    for i in range(6):
        rows.append({"case_id": f"O{i}", "report_date": (monday + dt.timedelta(weeks=10, days=i % 5)).isoformat()})
    for i in range(5):
        rows.append({"case_id": f"P{i}", "report_date": (monday + dt.timedelta(weeks=11)).isoformat()})
    clean = reg.clean_registry(reports(spark, rows))
    out = {r.week_start: r for r in epi.weekly_case_aberrations(clean).collect()}
    first = out[monday]
    assert first.case_count == 1 and first.c2_statistic is None and first.is_aberration == 0
    week11, week12 = out[monday + dt.timedelta(weeks=10)], out[monday + dt.timedelta(weeks=11)]
    assert week11.case_count == 6 and week11.baseline_mean == 1.0 and week11.baseline_sd == 0.0
    assert week11.c2_statistic == 5.0 and week11.is_aberration == 1
    # Week eleven lies inside week twelve's guard gap, so it is not in the baseline.
    assert week12.baseline_mean == 1.0 and week12.c2_statistic == 4.0 and week12.is_aberration == 1
