"""Data-quality ledgers: one row per check with the rows it affects."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    """A named quality check.

    ``count`` is an aggregate Column (usually ``count_if``) over the checked
    table, or, with ``derived=True``, an expression over named totals (see
    ``dq_ledger``). ``only_if_found`` drops the row when nothing failed.
    When ``clean_check``/``clean_action`` are given, they replace the labels
    of a check that found nothing.
    """

    check: str
    action: str
    count: Column
    only_if_found: bool = False
    clean_check: str | None = None
    clean_action: str | None = None
    derived: bool = False


def ledger_aggregates(checks: Sequence[Check], totals: Mapping[str, Column] | None = None) -> list[Column]:
    """The named aggregates a ledger needs from its checked table: the
    ``totals`` and the count of every direct check."""
    named = [agg.alias(name) for name, agg in (totals or {}).items()]
    return [*named, *[c.count.cast("long").alias(f"_c{i}") for i, c in enumerate(checks) if not c.derived]]


def observed_counts(spark: SparkSession, observation: Observation) -> DataFrame:
    """The one-row frame of counts gathered by ``observation`` during an
    action over a frame observed with ``ledger_aggregates``; pass it to
    ``dq_ledger`` as ``counts`` to build the ledger without another scan."""
    values = observation.get
    return spark.createDataFrame([tuple(values.values())], ", ".join(f"`{k}` bigint" for k in values))


def dq_ledger(
    df: DataFrame | None,
    checks: Sequence[Check],
    dataset: str,
    run_ts: dt.datetime,
    totals: Mapping[str, Column] | None = None,
    base_counts: DataFrame | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Evaluate every check in a single aggregate over ``df`` (one scan) and
    unpivot the counts into rows: dataset, check, n_affected, action,
    run_timestamp, plus ``position`` giving the emission order.

    ``totals`` are extra named aggregates over ``df``; ``base_counts`` is a
    one-row frame of counts taken from another table (such as the raw row
    count before deduplication). Derived checks are expressions over both.
    ``counts`` replaces the aggregate over ``df`` with counts already taken
    (see ``observed_counts``).
    """
    if counts is None:
        counts = df.agg(*ledger_aggregates(checks, totals))
    counts = counts.withColumn("_one", F.lit(1))
    if base_counts is not None:
        counts = counts.join(base_counts.withColumn("_one", F.lit(1)), "_one")
    counts = counts.select("*", *[c.count.cast("long").alias(f"_c{i}") for i, c in enumerate(checks) if c.derived])
    rows = []
    for i, c in enumerate(checks):
        n = F.coalesce(F.col(f"_c{i}"), F.lit(0))
        check = F.lit(c.check)
        action = F.lit(c.action)
        if c.clean_check is not None:
            check = F.when(n > 0, check).otherwise(F.lit(c.clean_check))
            action = F.when(n > 0, action).otherwise(F.lit(c.clean_action))
        keep = (n > 0) if c.only_if_found else F.lit(True)
        rows.append(
            F.struct(
                check.alias("check"),
                n.alias("n_affected"),
                action.alias("action"),
                keep.alias("_keep"),
                F.lit(i).alias("position"),
            )
        )
    ts = F.lit(run_ts.isoformat(sep=" ")).cast("timestamp_ntz")  # text, so no time zone applies
    return (
        counts.select(F.inline(F.array(*rows)))
        .where("_keep")
        .select(
            F.lit(dataset).alias("dataset"),
            "check",
            "n_affected",
            "action",
            ts.alias("run_timestamp"),
            "position",
        )
    )
