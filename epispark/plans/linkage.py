"""Probabilistic linkage of registry cases to hospital discharges.

Case reports carry no record number, so a case is linked to a stay that
agrees on county, ICD-10 category, age and sex and begins around the report.
Such agreement also arises by chance, more often the more stays there are.
Two rules keep chance out:

* only a pair without competition can be a link: the case has one agreeing
  stay, and the stay one agreeing case;
* the same search is repeated with the report dates moved by 52 weeks either
  way, where every match is chance. Per pattern of agreement, the share of
  matches beyond that number is the confidence of a link.

Cases and stays are counted per day and agreeing fields before they meet, so
a day's thousand like admissions are one row, and a row meets at most the days
of its window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epispark.functions import pad_key, per, strip_ws
from epispark.operators.grouping import group_present_keys

DAYS_BEFORE = 10
DAYS_AFTER = 1
CLOSE_DAYS = 3
BUCKET_DAYS = 14
CHANCE_SHIFTS = (-364, 364)
MIN_CONFIDENCE = 0.5

AGREE = ["county_fips", "category", "age", "sex"]


def icd10_category(code: Column) -> Column:
    """First three characters of a code, upper-cased, dot and blanks removed."""
    cleaned = F.regexp_replace(F.upper(strip_ws(code)), r"[.\s]", "")
    return F.when(F.length(cleaned) >= 3, F.substring(cleaned, 1, 3))


def linkable_reports(clean_registry: DataFrame) -> DataFrame:
    """One row per case id (repeated reports are copies) that has all fields
    the comparison needs."""
    cases = clean_registry.select(
        "case_id",
        "county_fips",
        icd10_category(F.col("icd10_code")).alias("category"),
        F.col("patient_age").alias("age"),
        "sex",
        "condition_name",
        "report_date",
    )
    return cases.where(F.col("sex").isin("Male", "Female")).dropna(subset=[*AGREE, "report_date"]).dropDuplicates(["case_id"])


def discharge_diagnoses(std_discharges: DataFrame) -> DataFrame:
    """One row per surviving discharge and diagnosis category it carries,
    with its position: 1 when it is the primary category, else 2.

    Categories are deduplicated within the row with array functions, so no
    shuffle is needed here."""
    primary = icd10_category(F.col("primary_dx_icd10"))
    secondary = F.transform(
        F.coalesce(F.split("secondary_dx_icd10", ";"), F.array().cast("array<string>")), icd10_category
    )
    categories = F.array_compact(F.array_distinct(F.concat(F.array(primary), secondary)))
    base = std_discharges.where(
        F.col("admit_date").isNotNull() & F.col("raw_county_fips").isNotNull()
    ).select(
        "record_seq",
        pad_key("raw_county_fips").alias("county_fips"),
        "admit_date",
        F.col("patient_age").alias("discharge_age"),
        F.col("sex").alias("discharge_sex"),
        primary.alias("primary_category"),
        categories.alias("categories"),
    )
    return base.select(
        "record_seq",
        "county_fips",
        "admit_date",
        "discharge_age",
        "discharge_sex",
        F.explode("categories").alias("category"),
        "primary_category",
    ).select(
        "record_seq",
        "county_fips",
        "admit_date",
        "discharge_age",
        "discharge_sex",
        "category",
        F.when(F.col("category") == F.col("primary_category"), 1).otherwise(2).alias("dx_position"),
    )


def _stay_days(std_discharges: DataFrame) -> DataFrame:
    """Stays counted per agreeing fields and admission day."""
    return (
        discharge_diagnoses(std_discharges)
        .withColumnsRenamed({"discharge_age": "age", "discharge_sex": "sex"})
        .where(F.col("sex").isin("Male", "Female"))
        .groupBy(*AGREE, "admit_date")
        .agg(F.count("*").alias("n_stays"), F.min("record_seq").alias("record_seq"), F.min("dx_position").alias("dx_position"))
    )


def _best_stays(cases: DataFrame, std_discharges: DataFrame, before: int, after: int) -> DataFrame:
    """Per agreeing fields, report date and shift: the nearest stay, how many
    stays and cases compete, and whether the pair stands alone."""
    bucket = lambda day: F.floor(day / BUCKET_DAYS)
    day = F.unix_date("report_date") + F.col("shift")
    case_days = (
        cases.groupBy(*AGREE, "report_date")
        .agg(F.count("*").alias("n_cases"))
        .select("*", F.explode(F.array(*[F.lit(s) for s in (0, *CHANCE_SHIFTS)])).alias("shift"))
        .select("*", F.explode(F.sequence(bucket(day - before), bucket(day + after))).alias("bucket"))
    )
    stays = _stay_days(std_discharges).withColumn("bucket", bucket(F.unix_date("admit_date")))
    # Both sides grow with the input. The days of a case are listed after its last
    # shuffle, which hides their number from the choice of a join.
    pairs = case_days.join(stays.hint("merge"), [*AGREE, "bucket"]).withColumn("days_apart", F.unix_date("admit_date") - day)
    pairs = pairs.where(F.col("days_apart").between(-before, after)).withColumn(
        "n_rivals", F.sum("n_cases").over(Window.partitionBy(*AGREE, "admit_date", "shift"))
    )
    nearest = F.struct(F.abs("days_apart").alias("gap"), "record_seq", "admit_date", "days_apart", "dx_position", "n_rivals")
    best = pairs.groupBy(*AGREE, "report_date", "shift").agg(F.sum("n_stays").alias("n_candidates"), F.min(nearest).alias("best"))
    # A stay with several diagnoses can stand alone under each of them; it
    # goes to the case that fits best.
    alone = (F.col("n_candidates") == 1) & (F.col("n_rivals") == 1)
    first = Window.partitionBy("record_seq", "shift").orderBy(F.desc("alone"), "dx_position", "gap", "category", "report_date")
    return (
        best.select(*AGREE, "report_date", "shift", "n_candidates", "best.*")
        .withColumn("alone", alone)
        .withColumn("alone", F.col("alone") & (F.row_number().over(first) == 1))
        .withColumn("close", F.col("gap") <= CLOSE_DAYS)
    )


def case_discharge_linkage(
    clean_registry: DataFrame, std_discharges: DataFrame, before: int = DAYS_BEFORE, after: int = DAYS_AFTER
) -> DataFrame:
    """One row per case with an agreeing stay admitted from ``before`` days
    before to ``after`` days after its report: the nearest stay, the number
    of stays and cases that compete for the pair, and the confidence that a
    pair without competition is no chance match. ``is_link`` marks the links;
    no stay is linked to two cases."""
    cases = linkable_reports(clean_registry)
    best = _best_stays(cases, std_discharges, before, after)
    real = F.col("shift") == 0
    patterns = (
        best.where("alone")
        .groupBy("dx_position", "close")
        .agg(F.count_if(real).alias("found"), (F.count_if(~real) / len(CHANCE_SHIFTS)).alias("chance"))
        .select("dx_position", "close", F.greatest(F.lit(0.0), 1 - F.try_divide("chance", "found")).alias("confidence"))
    )
    scored = best.where(real).join(F.broadcast(patterns), ["dx_position", "close"], "left")
    confidence = F.when(F.col("alone"), F.col("confidence")).otherwise(0.0)
    return cases.join(scored.hint("merge"), [*AGREE, "report_date"]).select(
        "case_id",
        "record_seq",
        "county_fips",
        "condition_name",
        "report_date",
        "admit_date",
        "days_apart",
        F.when(F.col("dx_position") == 1, "primary").otherwise("secondary").alias("dx_position"),
        "n_candidates",
        F.col("n_rivals").alias("n_rival_cases"),
        confidence.alias("confidence"),
        (confidence >= MIN_CONFIDENCE).cast("int").alias("is_link"),
    )


def case_linkage_rates(clean_registry: DataFrame, links: DataFrame) -> DataFrame:
    """Per county x report year x condition: distinct cases, hospitalised
    cases, how many of each have a linked admission, and the share of
    hospitalised cases that were found in the discharge data.

    ``links`` is the output of :func:`case_discharge_linkage`. Repeated
    reports are copies, so each case id counts once. Cases that cannot be
    linked at all (no county, date or diagnosis) stay in the counts: the
    share measures how much of the registry the discharge data confirms.
    A linked case that the registry does not mark as hospitalised is an
    outcome the report may have missed.
    """
    cases = clean_registry.select(
        "case_id", "county_fips", F.col("report_year").alias("year"), "condition_name", "hospitalized_bin"
    ).dropDuplicates(["case_id"])
    linked = links.where(F.col("is_link") == 1).select("case_id", F.lit(True).alias("_linked"))
    joined = cases.join(linked.hint("merge"), "case_id", "left")
    is_linked = F.coalesce(F.col("_linked"), F.lit(False))
    hospitalized = F.coalesce(F.col("hospitalized_bin") == 1, F.lit(False))
    counts = group_present_keys(
        joined,
        ["county_fips", "year", "condition_name"],
        F.count(F.lit(1)).alias("n_cases"),
        F.count_if(is_linked).alias("linked_cases"),
        F.count_if(hospitalized).alias("hospitalized_cases"),
        F.count_if(hospitalized & is_linked).alias("linked_hospitalized"),
        F.count_if(~hospitalized & is_linked).alias("linked_not_hospitalized"),
    )
    return counts.withColumn(
        "linked_hospitalized_pct", per(F.col("linked_hospitalized"), F.col("hospitalized_cases"), 100, 1)
    )
