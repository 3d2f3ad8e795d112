"""Cleaning of reportable-disease case reports.

Case reports are typed and standardised row by row; repeated reports are
kept (the registry is never deduplicated). Cleaning is a single narrow
projection: no shuffle and no Python worker.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epispark.functions import (
    REPORT_DATE_FORMATS,
    date9,
    iso_text,
    numeric_text,
    pad_key,
    parse_date,
    strip_ws,
    title_case,
)
from epispark.functions.codes import (
    CONDITION_KEYWORDS,
    REGISTRY_SEX_DOMAIN,
    keyword_flag,
    registry_sex,
    yes_no,
)
from epispark.functions.text import is_blank
from epispark.operators.quality import Check, dq_ledger
from epispark.plans import DEFAULT_RUN_TS

DATASET = "reportable_disease_registry"

CLEAN_COLUMNS = [
    "case_id",
    "report_date",
    "report_year",
    "condition_name",
    "icd10_code",
    "patient_age",
    "sex",
    "county_fips",
    "outbreak_id",
    "is_outbreak_case",
    "hospitalized",
    "hospitalized_bin",
    "died",
    "died_bin",
    "source_lab",
    "age_missing",
]

EXTENDED_COLUMNS = (
    CLEAN_COLUMNS[:3]
    + ["report_month"]
    + CLEAN_COLUMNS[3:]
    + ["date_parse_error", "fips_valid"]
    + list(CONDITION_KEYWORDS)
)


def report_date(raw: Column | None = None) -> Column:
    """Report date: stripped text, first of ISO, month/day/year, day-month-year."""
    raw = F.col("report_date") if raw is None else raw
    return parse_date(strip_ws(raw), REPORT_DATE_FORMATS)


def blank_free_five_digits(raw: Column) -> Column:
    """1 when the raw code, with spaces and tabs removed, is five ASCII digits.

    The code is judged as received, before any padding, so a four-digit key
    fails while '00000' passes; NULL gives 0.
    """
    return F.coalesce(F.regexp_replace(raw, r"[ \t]", "").rlike(r"^[0-9]{5}\z").cast("int"), F.lit(0))


def five_digits_as_sent(raw: Column) -> Column:
    """1 when the raw code is five ASCII digits, with nothing but spaces
    before or after them; NULL gives 0. Judged before any padding."""
    return F.coalesce(raw.rlike(r"^ *[0-9]{5} *\z").cast("int"), F.lit(0))


def is_outbreak_case(outbreak_id: Column) -> Column:
    """1 when an outbreak id is present (neither NULL nor empty; not trimmed)."""
    return (outbreak_id.isNotNull() & (outbreak_id != "")).cast("int")


def _parsed(raw: DataFrame) -> DataFrame:
    """Raw report columns plus the parsed date and age, computed once."""
    return raw.select("*", report_date().alias("_date"), numeric_text("patient_age").alias("_age"))


def _clean_exprs(extended: bool) -> dict[str, Column]:
    date = F.col("_date")
    age = F.col("_age")
    exprs = {
        "case_id": F.col("case_id"),
        "report_date": date,
        "report_year": F.year(date),
        "condition_name": title_case("condition_name"),
        "icd10_code": F.col("icd10_code"),
        "patient_age": age,
        "sex": registry_sex(F.col("patient_sex")),
        "county_fips": pad_key("county_fips"),
        "outbreak_id": F.col("outbreak_id"),
        "is_outbreak_case": is_outbreak_case(F.col("outbreak_id")),
        "hospitalized": F.col("hospitalized"),
        "hospitalized_bin": yes_no(F.col("hospitalized")),
        "died": F.col("died"),
        "died_bin": yes_no(F.col("died")),
        "source_lab": F.col("source_lab"),
        "age_missing": age.isNull().cast("int"),
    }
    if extended:
        exprs["report_month"] = F.month(date)
        exprs["date_parse_error"] = date.isNull().cast("int")
        exprs["fips_valid"] = five_digits_as_sent(F.col("county_fips"))
        for flag, needle in CONDITION_KEYWORDS.items():
            exprs[flag] = keyword_flag(F.col("condition_name"), needle)
    return exprs


def clean_registry(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed, standardised row per case report, repeats kept.

    ``keep`` names raw columns to carry along (prefixed ``raw_``), for jobs
    that need both the clean and the received value. The report date and age
    are parsed in a first projection and reused by the columns derived from
    them.
    """
    exprs = _clean_exprs(extended=False)
    extra = [F.col(c).alias(f"raw_{c}") for c in keep]
    return _parsed(raw).select(*[exprs[c].alias(c) for c in CLEAN_COLUMNS], *extra)


def clean_registry_extended(raw: DataFrame) -> DataFrame:
    """Clean case reports plus report month, date-error flag, raw FIPS
    validity and the seven condition keyword flags used by the strict
    eligibility rules."""
    exprs = _clean_exprs(extended=True)
    return _parsed(raw).select(*[exprs[c].alias(c) for c in EXTENDED_COLUMNS])


def registry_checks() -> list[Check]:
    """The registry's quality checks, evaluated over raw rows (repeats count)."""
    date = report_date()
    return [
        Check("Unparseable report_date", "Set to NULL", F.count_if(date.isNull())),
        Check(
            "Non-ISO date formats (MM/DD/YYYY)",
            "Parsed and converted to ISO 8601",
            F.count_if(F.coalesce(F.col("report_date").contains("/"), F.lit(False))),
        ),
        Check("Missing patient_age", "Retained as NULL; flagged", F.count_if(numeric_text("patient_age").isNull())),
        Check(
            "Invalid sex values",
            "Set to Unknown",
            F.count_if(~F.coalesce(F.col("patient_sex").isin(*REGISTRY_SEX_DOMAIN), F.lit(False))),
            clean_check="Sex values",
            clean_action="All valid — no action",
        ),
    ]


def registry_dq_report(raw: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Quality ledger of the registry cleaning: always four rows, one scan."""
    return dq_ledger(raw, registry_checks(), DATASET, run_ts).drop("position")


def registry_date_quarantine(raw: DataFrame) -> DataFrame:
    """Reports whose report date cannot be read, with the reason.

    They drop out of every rate, so they are set aside for follow-up:
    'missing' when the raw text is NULL or blank, else 'unparseable'.
    """
    return raw.where(report_date().isNull()).select(
        "case_id",
        "received_at",
        "report_date",
        "condition_name",
        "county_fips",
        "source_lab",
        F.when(is_blank("report_date"), F.lit("missing")).otherwise(F.lit("unparseable")).alias("reason"),
    )


def registry_date_renderings(raw: DataFrame) -> DataFrame:
    """Parsed report dates as ISO text and as the DDMONYYYY export form."""
    date = report_date()
    return raw.select(
        "case_id",
        F.col("report_date").alias("report_date_raw"),
        iso_text(date).alias("report_date_iso"),
        date9(date).alias("report_date_date9"),
    )


def condition_name_crosswalk(raw: DataFrame) -> DataFrame:
    """Each raw condition spelling, its report count and the clean name it
    groups under."""
    return (
        raw.groupBy("condition_name")
        .agg(F.count(F.lit(1)).alias("n_reports"))
        .select("condition_name", "n_reports", title_case("condition_name").alias("condition_clean"))
    )


def registry_repeat_reports(raw: DataFrame) -> DataFrame:
    """Case ids received more than once, with copy count, whether all copies
    agree in every column, and the first and last arrival.

    The copies of a case agree exactly when the smallest and the largest of
    their whole rows (compared as structs, NULL equal to NULL) are the same,
    so one partially aggregated pass per case id answers it.
    """
    row = F.struct(*[F.col(c) for c in raw.columns if c != "case_id"])
    per_case = raw.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.min(row).alias("_lo"),
        F.max(row).alias("_hi"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return per_case.where(F.col("n_copies") >= 2).select(
        "case_id",
        "n_copies",
        F.col("_lo").eqNullSafe(F.col("_hi")).cast("int").alias("identical"),
        "first_received_at",
        "last_received_at",
    )


def lab_dq_scorecard(raw: DataFrame) -> DataFrame:
    """Per reporting laboratory (raw text, NULL its own group): reports and
    each registry quality problem, all rows counted."""
    padded = pad_key("county_fips")
    return raw.groupBy("source_lab").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(report_date().isNull()).alias("unparseable_date"),
        F.count_if(F.coalesce(F.col("report_date").contains("/"), F.lit(False))).alias("non_iso_date"),
        F.count_if(numeric_text("patient_age").isNull()).alias("missing_age"),
        F.count_if(~F.coalesce(F.col("patient_sex").isin(*REGISTRY_SEX_DOMAIN), F.lit(False))).alias("invalid_sex"),
        F.count_if(is_blank("county_fips")).alias("missing_fips"),
        F.count_if(F.col("county_fips").isNotNull() & (F.col("county_fips") != padded)).alias("repaired_fips"),
        F.count_if(yes_no(F.col("hospitalized")).isNull()).alias("unknown_outcome"),
    )
