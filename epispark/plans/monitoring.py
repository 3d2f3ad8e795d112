"""Watching the quality of what hospitals submit."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epispark.plans import discharges as dis

ALERT_SCORE = 4.5


def facility_quality_shifts(raw: DataFrame, alert_score: float = ALERT_SCORE) -> DataFrame:
    """Weeks in which a facility's submissions failed a check more often than
    is usual for it.

    Per facility and check a score runs over the weeks of arrival: the log of
    how much likelier the week's failures are if their odds have doubled than
    at the facility's overall share, added up and never below 0. Above
    ``alert_score`` the week is an alert and the score starts again.

    Rows are counted per facility and week first. What is then put in order is
    one entry per week, so a large facility is no larger than a small one.
    """
    rows = dis.standardize(dis.survivors(raw)).select(
        dis.facility_key(F.col("raw_facility_id")).alias("facility"), F.to_date(F.date_trunc("week", "raw_received_at")).alias("week_start"), *[f"chk_{c}" for c in dis.ROW_CHECKS]
    )
    weeks = rows.groupBy("facility", "week_start").agg(F.count("*").alias("n_rows"), *[F.sum(f"chk_{c}").alias(c) for c in dis.ROW_CHECKS])
    per_check = weeks.unpivot(["facility", "week_start", "n_rows"], dis.ROW_CHECKS, "check", "n_failed")
    series = (
        per_check.groupBy("facility", "check")
        .agg(F.sort_array(F.collect_list(F.struct("week_start", "n_rows", "n_failed"))).alias("weeks"), (F.sum("n_failed") / F.sum("n_rows")).alias("share"))
        .where("share > 0")
    )
    usual = F.log1p("share")

    def add(state, week):
        before = F.when(state["score"] > alert_score, 0.0).otherwise(state["score"])
        score = F.greatest(F.lit(0.0), before + week["n_failed"] * F.lit(math.log(2)) - week["n_rows"] * usual)
        return F.struct(score.alias("score"), F.concat(state["scores"], F.array(score)).alias("scores"))

    start = F.struct(F.lit(0.0).alias("score"), F.array().cast("array<double>").alias("scores"))
    scored = series.withColumn("scores", F.aggregate("weeks", start, add, lambda state: state["scores"]))
    one = scored.select("facility", "check", F.explode(F.arrays_zip("weeks", "scores")).alias("w"))
    score = F.col("w.scores")
    return one.select("facility", "check", "w.weeks.*", score.alias("score"), (score > alert_score).cast("int").alias("is_alert"))
