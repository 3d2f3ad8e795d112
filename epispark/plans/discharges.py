"""Cleaning of hospital discharge submissions.

A facility may resubmit a record: the first submission of each
(mrn, admit_date) pair, compared as raw text with NULL equal to NULL and
ordered by load sequence, is the one kept. Deduplication is the only shuffle
of the cleaning job; everything after it is one projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epispark.functions import (
    DISCHARGE_DATE_FORMATS,
    numeric_text,
    pad_key,
    parse_date,
    per,
    strip_ws,
)
from epispark.functions.codes import icd10_chapter, standard_sex
from epispark.operators.dedup import duplicate_flags, first_per_key
from epispark.operators.quality import Check, dq_ledger
from epispark.plans import DEFAULT_RUN_TS

DATASET = "hospital_discharge"
DEDUP_KEYS = ("mrn", "admit_date")
ORDER_COL = "record_seq"

CLEAN_COLUMNS = [
    "record_seq",
    "mrn",
    "admit_date",
    "discharge_date",
    "los_days_recorded",
    "los_days_calculated",
    "primary_dx_icd10",
    "secondary_dx_icd10",
    "patient_age",
    "sex",
    "patient_zip",
    "facility_id",
    "admit_year",
    "age_valid",
    "zip_valid",
    "icd10_chapter",
]

RAW_FACTS = [
    "received_at",
    "mrn",
    "admit_date",
    "discharge_date",
    "los_days",
    "primary_dx_icd10",
    "secondary_dx_icd10",
    "patient_age",
    "patient_sex",
    "patient_zip",
    "facility_id",
    "county_fips",
]

# Per-row check names, in the order the quality ledger reports them.
ROW_CHECKS = [
    "bad_admit_date",
    "bad_discharge_date",
    "los_mismatch",
    "invalid_age",
    "nonstandard_sex",
    "invalid_zip",
    "negative_stay",
]

AGE_MIN, AGE_MAX = 0, 120


def valid_zip(padded: Column) -> Column:
    """1 when a (padded) ZIP code is five digits and not 00000, else 0."""
    return F.coalesce((padded.rlike(r"^[0-9]{5}$") & (padded != "00000")).cast("int"), F.lit(0))


def survivors(raw: DataFrame) -> DataFrame:
    """The first submission of every (mrn, admit_date), raw columns only."""
    return first_per_key(raw, DEDUP_KEYS, ORDER_COL)


def standardize(rows: DataFrame) -> DataFrame:
    """Clean columns next to the raw ones (``raw_<name>``), plus the number
    behind the age (before its range check) and one 0/1 column per check
    (``chk_<name>``).

    Parsing happens in a first projection and everything derived from the
    parsed values in a second one. Catalyst keeps the two apart because the
    parsed values are used several times, so each date, number and code is
    parsed once per row and the generated code stays small.
    """
    extra = [c for c in rows.columns if c not in RAW_FACTS and c != ORDER_COL]
    parsed = rows.select(
        F.col(ORDER_COL),
        parse_date(F.col("admit_date"), DISCHARGE_DATE_FORMATS).alias("_admit"),
        parse_date(F.col("discharge_date"), DISCHARGE_DATE_FORMATS).alias("_discharge"),
        numeric_text("los_days").alias("_los"),
        numeric_text("patient_age").alias("age_number"),
        pad_key("patient_zip").alias("_zip"),
        strip_ws("patient_sex").alias("_sex_code"),
        *[F.col(c).alias(f"raw_{c}") for c in RAW_FACTS],
        *[F.col(c) for c in extra],
    )
    age_number = F.col("age_number")
    age = F.when(age_number.between(AGE_MIN, AGE_MAX), age_number)
    typed = parsed.select(
        F.col(ORDER_COL),
        F.col("raw_mrn").alias("mrn"),
        F.col("_admit").alias("admit_date"),
        F.col("_discharge").alias("discharge_date"),
        F.col("_los").alias("los_days_recorded"),
        F.datediff("_discharge", "_admit").alias("los_days_calculated"),
        F.col("raw_primary_dx_icd10").alias("primary_dx_icd10"),
        F.col("raw_secondary_dx_icd10").alias("secondary_dx_icd10"),
        age.alias("patient_age"),
        standard_sex(F.col("_sex_code"), stripped=True).alias("sex"),
        F.col("_zip").alias("patient_zip"),
        F.col("raw_facility_id").alias("facility_id"),
        F.year("_admit").alias("admit_year"),
        age.isNotNull().cast("int").alias("age_valid"),
        valid_zip(F.col("_zip")).alias("zip_valid"),
        icd10_chapter(F.col("raw_primary_dx_icd10")).alias("icd10_chapter"),
        age_number,
        F.col("_sex_code"),
        *[F.col(f"raw_{c}") for c in RAW_FACTS],
        *[F.col(c) for c in extra],
    )
    calc, recorded = F.col("los_days_calculated"), F.col("los_days_recorded")
    checks: dict[str, Column] = {
        "bad_admit_date": F.col("admit_date").isNull(),
        "bad_discharge_date": F.col("discharge_date").isNull(),
        "los_mismatch": F.coalesce(calc.cast("double") != recorded, F.lit(False)),
        "invalid_age": F.coalesce((age_number < AGE_MIN) | (age_number > AGE_MAX), F.lit(False)),
        "nonstandard_sex": ~F.col("sex").eqNullSafe(F.col("_sex_code")),
        "invalid_zip": F.col("zip_valid") == 0,
        "negative_stay": F.coalesce(calc < 0, F.lit(False)),
    }
    return typed.select(
        "*", *[cond.cast("int").alias(f"chk_{name}") for name, cond in checks.items()]
    ).drop("_sex_code")


def clean_discharges(raw: DataFrame) -> DataFrame:
    """One typed, standardised row per first submission of each record
    number and admission date."""
    return standardize(survivors(raw)).select(*CLEAN_COLUMNS)


def discharge_checks() -> list[Check]:
    """Checks over standardised survivors; the duplicate count is raw rows
    (taken separately) minus survivors."""

    def failed(name: str) -> Column:
        return F.sum(f"chk_{name}")

    return [
        Check(
            "Duplicate MRN + admit_date",
            "Removed; keep first occurrence",
            F.col("raw_rows") - F.col("survivor_rows"),
            derived=True,
        ),
        Check("Unparseable admit_date", "Set to NULL", failed("bad_admit_date"), only_if_found=True),
        Check("Unparseable discharge_date", "Set to NULL", failed("bad_discharge_date"), only_if_found=True),
        Check(
            "LOS mismatch (calculated vs. recorded)",
            "Use calculated LOS; flag for review",
            failed("los_mismatch"),
            only_if_found=True,
        ),
        Check("Invalid age (< 0 or > 120; includes sentinels 999, -1)", "Set to NULL", failed("invalid_age")),
        Check("Non-standard sex codes", "Standardized to Male/Female/Unknown via mapping", failed("nonstandard_sex")),
        Check("Invalid ZIP codes (00000 or non-numeric)", "Flag zip_valid=0; retain original value", failed("invalid_zip")),
    ]


def discharge_dq_report(
    raw: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS, std: DataFrame | None = None
) -> DataFrame:
    """Quality ledger of the discharge cleaning.

    Checks after the first count surviving rows only; all of them are one
    aggregate over the survivors, and the duplicate count subtracts the
    survivors from a plain row count of the raw table. ``std`` passes
    standardised survivors already computed (or stored) from ``raw``.
    """
    std = standardize(survivors(raw)) if std is None else std
    return dq_ledger(std, discharge_checks(), DATASET, run_ts, totals=dq_totals(), base_counts=raw_rows(raw)).drop(
        "position"
    )


def dq_totals() -> dict[str, Column]:
    """Aggregates over the survivors that the derived checks use."""
    return {"survivor_rows": F.count(F.lit(1))}


def raw_rows(raw: DataFrame) -> DataFrame:
    """One-row frame with the raw submission count."""
    return raw.agg(F.count(F.lit(1)).alias("raw_rows"))


def discharge_duplicate_flags(raw: DataFrame) -> DataFrame:
    """Every raw submission with its duplicate flag, group size and the
    first load sequence of its (mrn, admit_date) group."""
    flags = duplicate_flags(raw.select(ORDER_COL, *DEDUP_KEYS), DEDUP_KEYS, ORDER_COL)
    return flags.select(
        ORDER_COL, *DEDUP_KEYS, "is_duplicate", "group_size", F.col(f"first_{ORDER_COL}").alias("first_record_seq")
    )


def discharge_quarantine(raw: DataFrame) -> DataFrame:
    """Surviving submissions that fail at least one check, with the sorted
    names of the checks they fail and their raw values, for review."""
    std = standardize(survivors(raw))
    names = F.array_sort(
        F.array_compact(F.array(*[F.when(F.col(f"chk_{n}") == 1, F.lit(n)) for n in ROW_CHECKS]))
    )
    raw_cols = [
        "discharge_date",
        "los_days",
        "patient_age",
        "patient_sex",
        "patient_zip",
        "facility_id",
    ]
    return (
        std.select(
            ORDER_COL,
            F.col("raw_mrn").alias("mrn"),
            F.col("raw_admit_date").alias("admit_date"),
            *[F.col(f"raw_{c}").alias(c) for c in raw_cols],
            names.alias("failed_checks"),
        )
        .where(F.size("failed_checks") > 0)
    )


def discharge_chapter_map(raw: DataFrame) -> DataFrame:
    """Every distinct raw primary diagnosis (NULL included) with its chapter
    label and row count."""
    return (
        raw.groupBy("primary_dx_icd10")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("primary_dx_icd10", icd10_chapter(F.col("primary_dx_icd10")).alias("icd10_chapter"), "n_rows")
    )


def sex_code_crosswalk(raw: DataFrame) -> DataFrame:
    """Each raw sex code with its standard value under the case-sensitive
    rules and under the case-folding variant."""
    code = F.col("patient_sex")
    default = standard_sex(code)
    return (
        raw.groupBy("patient_sex")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            "patient_sex",
            "n_rows",
            default.alias("sex_default"),
            standard_sex(code, fold_case=True).alias("sex_folded"),
            (~default.eqNullSafe(strip_ws(code))).cast("int").alias("nonstandard"),
        )
    )


def facility_key(c: Column) -> Column:
    """Facility id stripped and upper-cased."""
    return F.upper(strip_ws(c))


def stay_length_by_chapter(clean: DataFrame) -> DataFrame:
    """Length-of-stay statistics and recorded-versus-calculated
    disagreements per chapter and admission year."""
    calc = F.col("los_days_calculated")
    stay = F.when(calc >= 0, calc)
    return (
        clean.where(F.col("admit_year").isNotNull())
        .groupBy("icd10_chapter", "admit_year")
        .agg(
            F.count(F.lit(1)).alias("n_admissions"),
            F.count(stay).alias("n_stays"),
            F.avg(stay).alias("mean_los"),
            F.min(stay).alias("min_los"),
            F.max(stay).alias("max_los"),
            F.count_if(calc < 0).alias("n_negative"),
            F.count_if(F.coalesce(calc.cast("double") != F.col("los_days_recorded"), F.lit(False))).alias("n_mismatch"),
        )
    )


def _admissions_by_facility(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("admit_year").isNotNull()).select(
        facility_key(F.col("facility_id")).alias("facility"),
        "admit_year",
        strip_ws("mrn").alias("patient"),
    )


def facility_patient_counts(clean: DataFrame) -> DataFrame:
    """Exact distinct patients and admissions per facility and admission
    year. Distinct counting is planned as a two-level aggregate on
    (facility, year, patient), so a large facility is spread over many
    tasks."""
    return (
        _admissions_by_facility(clean)
        .groupBy("facility", "admit_year")
        .agg(F.count(F.lit(1)).alias("admissions"), F.count_distinct("patient").alias("patients"))
    )


def approx_distinct_patients(clean: DataFrame, log_registers: int = 14) -> DataFrame:
    """Estimated distinct patients per facility and admission year.

    One HyperLogLog sketch per group, merged across partitions, so no patient
    ids are shuffled. With 2^14 registers the error stays below 5% for small
    and large groups alike."""
    patients = F.hll_sketch_estimate(F.hll_sketch_agg("patient", F.lit(log_registers)))
    return (
        _admissions_by_facility(clean)
        .groupBy("facility", "admit_year")
        .agg(F.count(F.lit(1)).alias("admissions"), F.coalesce(patients, F.lit(0)).cast("double").alias("est_patients"))
    )


def approx_stay_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile length of stay per chapter
    (Greenwald-Khanna summaries merged across partitions)."""
    calc = F.col("los_days_calculated")
    q = F.percentile_approx(calc.cast("double"), [0.5, 0.9], accuracy)
    return (
        clean.where(calc >= 0)
        .groupBy("icd10_chapter")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("icd10_chapter", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def facility_dq_scorecard(raw: DataFrame) -> DataFrame:
    """Per facility: submissions, duplicates and each quality failure of its
    surviving rows. Raw counts and survivor counts are two aggregates joined
    on the facility (both small: one row per facility)."""
    received = raw.groupBy(facility_key(F.col("facility_id")).alias("facility")).agg(
        F.count(F.lit(1)).alias("raw_rows")
    )
    std = standardize(survivors(raw))
    checks = ROW_CHECKS[:-1]
    kept = std.groupBy(facility_key(F.col("raw_facility_id")).alias("facility")).agg(
        F.count(F.lit(1)).alias("survivors"),
        *[F.sum(f"chk_{n}").cast("long").alias(n) for n in checks],
    )
    joined = received.join(kept, "facility", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "facility",
        "raw_rows",
        (F.col("raw_rows") - F.coalesce("survivors", zero)).alias("duplicates"),
        F.coalesce("survivors", zero).alias("survivors"),
        *[F.coalesce(n, zero).alias(n) for n in checks],
    )


def facility_readmissions(clean: DataFrame, readmit_days: int = 30) -> DataFrame:
    """Per facility and year of discharge, the share of stays whose patient is
    admitted anywhere within ``readmit_days`` days, the day of discharge
    (a transfer) excluded.

    Admissions and discharges are counted per patient, facility and day first;
    range windows over those days then see whether an admission follows, so
    stays are never paired.
    """
    stays = clean.select(
        strip_ws("mrn").alias("patient"),
        F.upper(strip_ws("facility_id")).alias("facility"),
        F.unix_date("admit_date").alias("admitted"),
        F.unix_date("discharge_date").alias("left"),
    ).where("patient != '' AND left >= admitted")
    admissions = stays.select("patient", "facility", F.col("admitted").alias("day"), F.lit(0).alias("stay"), F.lit(1).alias("admission"))
    ends = stays.select("patient", "facility", F.col("left").alias("day"), F.lit(1).alias("stay"), F.lit(0).alias("admission"))
    days = admissions.union(ends).groupBy("patient", "facility", "day").agg(F.sum("stay").alias("stays"), F.max("admission").alias("admission"))

    def followed(*keys: str) -> Column:
        after = Window.partitionBy(*keys).orderBy("day").rangeBetween(1, readmit_days)
        return F.coalesce(F.max("admission").over(after), F.lit(0))

    judged = days.select("*", followed("patient").alias("anywhere"), followed("patient", "facility").alias("same")).where("stays > 0")
    counts = judged.groupBy("facility", F.year(F.date_from_unix_date("day")).alias("year")).agg(
        F.sum("stays").alias("stays"),
        F.sum(F.col("stays") * F.col("anywhere")).alias("readmitted_stays"),
        F.sum(F.col("stays") * F.col("same")).alias("readmitted_same_facility"),
    )
    return counts.withColumn("readmission_pct", per(F.col("readmitted_stays"), F.col("stays"), 100, 1))
