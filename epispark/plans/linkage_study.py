"""How well the linkage finds links that a study has established.

The study's interviewers assigned case reports and hospital records to
episodes, one illness of one person each. Their entries only judge the
linkage; it never reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epispark.operators.dedup import null_safe_join
from epispark.plans import discharges as dis


def known_links(clean_registry: DataFrame, discharge_raw: DataFrame, episodes: DataFrame) -> DataFrame:
    """Distinct (case_id, record_seq) named under one episode, with dates.

    A resubmission stands for the first submission of its stay. Where the
    record number or admission date is missing, only the kept record counts,
    since the others need not be the same stay.
    """
    kept = dis.clean_discharges(discharge_raw).select("record_seq", F.col("admit_date").alias("admitted"))
    keys = list(dis.DEDUP_KEYS)
    first = discharge_raw.groupBy(*keys).agg(F.min("record_seq").alias("kept_seq"))
    settled = episodes.where("episode_id IS NOT NULL")
    named = settled.where("record_seq IS NOT NULL").select("episode_id", "record_seq").distinct()
    submitted = named.join(discharge_raw.select("record_seq", *keys), "record_seq").distinct()
    stays = null_safe_join(submitted, first, keys).where(
        "(mrn IS NOT NULL AND admit_date IS NOT NULL) OR record_seq = kept_seq"
    )
    stays = stays.select("episode_id", F.col("kept_seq").alias("record_seq"))
    cases = settled.where("case_id IS NOT NULL").select("episode_id", "case_id")
    reported = clean_registry.select("case_id", "condition_name", "report_date").dropDuplicates(["case_id"])
    links = cases.join(stays, "episode_id").select("case_id", "record_seq").distinct()
    return links.join(reported, "case_id").join(kept, "record_seq").select(
        "case_id",
        "record_seq",
        "condition_name",
        "report_date",
        F.col("admitted").alias("admit_date"),
        F.datediff("report_date", "admitted").alias("days_to_report"),
    )


def linkage_accuracy(clean_registry: DataFrame, links: DataFrame, truth: DataFrame) -> DataFrame:
    """Precision and recall of the links, overall and per condition."""
    declared = links.where("is_link = 1").select("case_id", "record_seq", F.lit(1).alias("declared"))
    known = truth.select("case_id", "record_seq", F.lit(1).alias("known"))
    judged = known.join(declared, ["case_id", "record_seq"], "full")
    conditions = clean_registry.select("case_id", "condition_name").dropDuplicates(["case_id"])
    counts = {
        "true_links": F.count("known"),
        "declared_links": F.count("declared"),
        "correct_links": F.count_if(F.col("known").isNotNull() & F.col("declared").isNotNull()),
    }
    per_condition = (
        conditions.join(judged, "case_id", "left")
        .groupBy("condition_name")
        .agg(*[c.alias(name) for name, c in counts.items()])
    )
    total = per_condition.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts])
    rows = total.select(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("condition_name"), *counts).union(
        per_condition.select(F.lit("condition"), "condition_name", *counts)
    )
    return rows.select(
        "*",
        F.try_divide("correct_links", "declared_links").alias("precision"),
        F.try_divide("correct_links", "true_links").alias("recall"),
    )
