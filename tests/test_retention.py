"""Keyed tables of streams and the retention of stored folders."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import types as T

from conftest import discharges, population, reports
from epispark import session
from epispark.plans import incremental, retention, run
from epispark.sources.tables import SurveillanceInputs
from epispark.streaming import keyed_table
from epispark.streaming.keyed_table import KeyedTable

SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("seq", T.LongType()), T.StructField("value", T.StringType())])
NOW = dt.timedelta(0)


def fresh(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"epispark-{name}-")


def test_keyed_table_keeps_the_first_row_over_many_batches(spark, monkeypatch):
    monkeypatch.setattr(keyed_table, "LISTS", 4)
    table = KeyedTable(spark, fresh("keyed"), SCHEMA, ["key"], "seq")
    assert table.read().count() == 0
    random.seed(7)
    seqs = random.sample(range(1000), 240)
    rows = [(random.choice([None, *"abcdefghijklmnopqrstuvwxyz"]), s, f"v{s}") for s in seqs]
    batches = [rows[:180], *(rows[k : k + 10] for k in range(180, 240, 10))]
    longest = 0
    for number, batch in enumerate(batches):
        table.merge(spark.createDataFrame(batch, SCHEMA), number)
        if number == 3:  # a batch that is replayed after a stop
            table.merge(spark.createDataFrame(batch, SCHEMA), number)
        longest = max(longest, len(table.segments()))
    first = {}
    for row in sorted(rows, key=lambda r: r[1]):
        first.setdefault(row[0], row)
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted(first.values(), key=str)
    assert longest <= 3 and table.segments()[0].batch_id == len(batches) - 1
    assert len(os.listdir(f"{table.folder}/lists")) == 4


def test_small_batches_leave_large_segments_alone(spark):
    table = KeyedTable(spark, fresh("keyed"), SCHEMA, ["key"], "seq")
    table.merge(spark.range(1000).selectExpr("cast(id as string) AS key", "id AS seq", "'old' AS value"), 0)
    large = table.segments()[0].segment
    table.merge(spark.createDataFrame([("5", 1, "earlier"), ("6", 9999, "later")], SCHEMA), 1)
    assert [s.segment for s in table.segments()][0] == large and len(table.segments()) == 2
    found = {r.key: r.value for r in table.read().where("key IN ('5', '6')").collect()}
    assert found == {"5": "earlier", "6": "old"} and table.read().count() == 1000


def test_segments_are_dealt_out_before_they_are_sorted(spark, capsys):
    """However large the stored segments are, no task sorts a whole split."""
    table = KeyedTable(spark, fresh("keyed"), SCHEMA, ["key"], "seq")
    table.merge(spark.range(100).selectExpr("cast(id as string) AS key", "id AS seq", "'old' AS value"), 0)
    table.merge(spark.createDataFrame([("5", 1, "earlier")], SCHEMA), 1)
    table.read().explain()
    steps = [line.split("- ")[-1].split()[0] for line in capsys.readouterr().out.splitlines() if "- " in line]
    first_sort = max(i for i, step in enumerate(steps) if step == "Sort")
    assert steps[first_sort + 1 : first_sort + 3] == ["Exchange", "Union"]


def small_inputs(spark) -> SurveillanceInputs:
    return SurveillanceInputs(discharges(spark, [{}]), reports(spark, [{}]), population(spark, [{}]))


def statuses(df) -> list[str]:
    return sorted(r.status for r in df.collect())


def test_runs_keep_what_is_published(spark):
    out = fresh("runs")
    assert retention.sweep_runs(spark, out).count() == 0
    for _ in range(3):
        run.surveillance_run(spark, small_inputs(spark), out)
    current = run.published_location(spark, out)
    assert statuses(retention.sweep_runs(spark, out, keep_runs=1)) == ["needed", "recent", "recent"]
    assert statuses(retention.sweep_runs(spark, out, keep_runs=2, grace=NOW)) == ["needed", "needed", "removed"]
    assert statuses(retention.sweep_runs(spark, out, keep_runs=0, grace=NOW)) == ["needed", "removed"]
    assert os.listdir(f"{out}/_attempts") == [os.path.basename(current)]
    assert run.read_output(spark, out, "clean_discharges").count() == 1
    assert run.read_audit(spark, f"{out}/_audit", run.DEFAULT_RUN_TS).count() > 0


def test_folders_of_others_are_only_reported(spark):
    root = fresh("others")
    spark.range(3).write.parquet(f"{root}/segments/old")
    assert statuses(retention.sweep(spark, f"{root}/segments", [], NOW)) == ["unneeded"]
    assert spark.read.parquet(f"{root}/segments/old").count() == 3
    with pytest.raises(PermissionError):
        session.remove_made(spark, f"{root}/segments/old")


def test_loads_and_streams_read_the_same_after_a_sweep(spark):
    # Two arrival years that fill the same admission month, then a stream table.
    arrived = [dt.datetime(2021, 2, 1), dt.datetime(2022, 2, 1)]
    raw = discharges(spark, [{"record_seq": k, "mrn": f"MRN{k}", "received_at": t} for k, t in enumerate(arrived)])
    table = fresh("load")
    incremental.incremental_discharge_load(spark, raw, table)
    assert statuses(retention.sweep_discharge_load(spark, table, NOW)) == ["needed", "removed"]
    assert incremental.read_discharge_table(spark, table).count() == 2
    state = fresh("stream")
    stored = KeyedTable(spark, f"{state}/table", SCHEMA, ["key"], "seq")
    for number in range(2):
        stored.merge(spark.createDataFrame([(str(number), 1, "x")], SCHEMA), number)
    assert statuses(retention.sweep_stream_table(spark, state, NOW)) == ["needed", "removed", "removed"]
    assert stored.read().count() == 2
