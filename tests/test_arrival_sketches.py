"""Overlaps from stored sketches against exact sets, loaded in two parts."""

from __future__ import annotations

import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from epispark.functions.text import pad_key, strip_ws
from epispark.plans import arrival_sketches as sketches
from epispark.sources.tables import read_table

VALUES = {"discharges": ["patient", "county"], "reports": ["county"]}


def test_estimates_follow_exact_sets(spark, sf001):
    folder = f"{tempfile.mkdtemp(prefix='epispark-sketches-')}/days"
    tables = {"discharges": read_table(spark, sf001, "discharge_raw"), "reports": read_table(spark, sf001, "registry_raw")}
    read = {"patient": strip_ws("mrn"), "county": pad_key("county_fips")}
    assert sketches.arrival_overlaps(sketches.stored_sketches(spark, folder)).count() == 0
    # A first load stops within a day; the second starts on that day again.
    for part in ("received_at < '2022-03-05 12:00:00'", "true"):
        for name, raw in tables.items():
            sketches.take_in_arrivals(raw.where(part), name, {v: read[v] for v in VALUES[name]}, folder)

    exact = defaultdict(set)
    for name, raw in tables.items():
        for value in VALUES[name]:
            for r in raw.select(F.year("received_at") * 12 + F.month("received_at"), read[value]).distinct().collect():
                if r[1] is not None:
                    exact[name, value, r[0]].add(r[1])
    found = sketches.arrival_overlaps(sketches.stored_sketches(spark, folder)).collect()
    assert len(found) == len(exact)
    for r in found:
        number = r.month.year * 12 + r.month.month
        own, before = exact[r.dataset, r.value, number], exact.get((r.dataset, r.value, number - 1))
        other = exact.get(("reports" if r.dataset == "discharges" else "discharges", r.value, number))
        assert r.est_distinct == pytest.approx(len(own), rel=0.05)
        for estimate, rest in ((r.est_in_month_before, before), (r.est_in_other_dataset, other)):
            assert (estimate is None) == (rest is None)
            assert rest is None or estimate == pytest.approx(len(own & rest), abs=0.03 * len(own | rest) + 1)
