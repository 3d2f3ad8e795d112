"""Epidemiological summaries of the clean registry: outbreaks, epidemic
curves, weekly aberrations, reporting timeliness and case demographics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epispark.operators.grouping import group_present_keys
from epispark.plans import registry as reg

LATE_DAYS = 30

# Months after which a month's reports count as complete.
MAX_DELAY = 24

# Weekly aberration test: the count of a week is compared with the weeks
# GUARD_WEEKS + 1 to GUARD_WEEKS + BASELINE_WEEKS before it; the guard gap
# keeps the start of an outbreak out of its own baseline.
BASELINE_WEEKS = 7
GUARD_WEEKS = 2
ABERRATION_THRESHOLD = 3.0
SD_FLOOR = 1.0
MONDAY_EPOCH = "1970-01-05"


def outbreak_summary(clean_registry: DataFrame) -> DataFrame:
    """Per outbreak id (raw text): reports, distinct cases, counties and
    conditions, report date span and distinct hospitalised and fatal cases.

    The distinct counts are planned by Catalyst as an expand + two-level
    aggregate, so no outbreak's case list is gathered in one place.
    """
    case = F.col("case_id")
    return (
        clean_registry.where(F.col("is_outbreak_case") == 1)
        .groupBy("outbreak_id")
        .agg(
            F.count(F.lit(1)).alias("n_reports"),
            F.count_distinct(case).alias("n_cases"),
            F.count_distinct("county_fips").alias("n_counties"),
            F.count_distinct("condition_name").alias("n_conditions"),
            F.min("report_date").alias("first_report_date"),
            F.max("report_date").alias("last_report_date"),
            F.count_distinct(F.when(F.col("hospitalized_bin") == 1, case)).alias("hospitalized_n"),
            F.count_distinct(F.when(F.col("died_bin") == 1, case)).alias("died_n"),
        )
    )


def monthly_epi_curve(extended: DataFrame) -> DataFrame:
    """Cases and outbreak-associated cases per condition and calendar month
    of report; months without a case are absent."""
    return group_present_keys(
        extended,
        ["condition_name", F.col("report_year").alias("year"), F.col("report_month").alias("month")],
        F.count(F.lit(1)).alias("case_count"),
        F.sum("is_outbreak_case").cast("long").alias("outbreak_cases"),
    )


def weekly_case_counts(clean_registry: DataFrame) -> DataFrame:
    """Distinct cases per county, condition and report week (weeks start on
    Monday; ``week_no`` counts weeks from 1970-01-05). Repeated reports are
    copies, so each case id counts once; weeks without a case are absent."""
    week_start = F.to_date(F.date_trunc("week", F.col("report_date")))
    cases = clean_registry.where(F.col("report_date").isNotNull()).select(
        "case_id", "county_fips", "condition_name", "report_date"
    ).dropDuplicates(["case_id"])
    return group_present_keys(
        cases.select(
            "county_fips",
            "condition_name",
            week_start.alias("week_start"),
            (F.datediff(week_start, F.lit(MONDAY_EPOCH).cast("date")) / 7).cast("long").alias("week_no"),
        ),
        ["county_fips", "condition_name", "week_start", "week_no"],
        F.count(F.lit(1)).alias("case_count"),
    )


def weekly_aberrations(
    weekly: DataFrame,
    series_start_week: int,
    baseline_weeks: int = BASELINE_WEEKS,
    guard_weeks: int = GUARD_WEEKS,
    threshold: float = ABERRATION_THRESHOLD,
    sd_floor: float = SD_FLOOR,
) -> DataFrame:
    """Each county-condition week with a case, against its baseline.

    The baseline is the ``baseline_weeks`` weeks ending ``guard_weeks + 1``
    weeks before, weeks without a case counting as zero: a range window over
    the week number sums counts and squared counts, and absent weeks add
    nothing, so no dense week grid is built. The statistic is
    ``(count - mean) / max(sd, sd_floor)`` with the sample standard
    deviation; a week is an aberration when it exceeds ``threshold``. Weeks
    whose baseline reaches before ``series_start_week`` (the first week the
    registry covers) get no statistic. One window partition holds the weeks
    of one county and condition, a calendar-bounded series.
    """
    far, near = guard_weeks + baseline_weeks, guard_weeks + 1
    w = Window.partitionBy("county_fips", "condition_name").orderBy("week_no").rangeBetween(-far, -near)
    n = float(baseline_weeks)
    s1 = F.coalesce(F.sum("case_count").over(w), F.lit(0)).cast("double")
    s2 = F.coalesce(F.sum(F.col("case_count") * F.col("case_count")).over(w), F.lit(0)).cast("double")
    complete = F.col("week_no") - far >= F.lit(series_start_week)
    with_sums = weekly.select("*", s1.alias("_s1"), s2.alias("_s2"), complete.alias("_complete"))
    mean = F.col("_s1") / n
    sd = F.sqrt(F.greatest((F.col("_s2") - F.col("_s1") * F.col("_s1") / n) / (n - 1), F.lit(0.0)))
    stat = (F.col("case_count") - mean) / F.greatest(sd, F.lit(float(sd_floor)))
    scored = with_sums.select(
        "county_fips",
        "condition_name",
        "week_start",
        "case_count",
        F.when(F.col("_complete"), mean).alias("baseline_mean"),
        F.when(F.col("_complete"), sd).alias("baseline_sd"),
        F.when(F.col("_complete"), stat).alias("c2_statistic"),
    )
    return scored.withColumn("is_aberration", F.coalesce(F.col("c2_statistic") > threshold, F.lit(False)).cast("int"))


def weekly_case_aberrations(clean_registry: DataFrame, **params) -> DataFrame:
    """Weekly counts, checkpointed to the shared checkpoint folder so that
    the registry is read once for both the first covered week and the
    baseline windows, then scored by :func:`weekly_aberrations`."""
    from epispark.session import checkpoint_root

    checkpoint_root(clean_registry.sparkSession)
    weekly = weekly_case_counts(clean_registry).checkpoint()
    start = weekly.agg(F.min("week_no")).first()[0]
    return weekly_aberrations(weekly, int(start) if start is not None else 0, **params)


def lag_days(received_at: Column, report_date: Column) -> Column:
    """Whole days from the report date to the calendar day of arrival."""
    return F.datediff(F.to_date(received_at), report_date)


def timed_reports(clean_with_arrival: DataFrame) -> DataFrame:
    """Reports with their lag (NULL without a readable report date)."""
    return clean_with_arrival.withColumn("lag_days", lag_days(F.col("raw_received_at"), F.col("report_date")))


def reporting_lag_summary(clean_with_arrival: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Lag from report date to arrival by condition and report year, with
    the number of late (> late_days) and negative lags."""
    lag = F.col("lag_days")
    return group_present_keys(
        timed_reports(clean_with_arrival),
        ["condition_name", F.col("report_year").alias("year")],
        F.count(F.lit(1)).alias("n_reports"),
        F.avg(lag).alias("mean_lag_days"),
        F.max(lag).alias("max_lag_days"),
        F.count_if(lag > late_days).alias("n_late"),
        F.count_if(lag < 0).alias("n_negative"),
    )


def approx_report_lag_quantiles(clean_with_arrival: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile reporting lag per condition."""
    lag = F.col("lag_days").cast("double")
    q = F.percentile_approx(lag, [0.5, 0.9], accuracy)
    return (
        group_present_keys(timed_reports(clean_with_arrival), ["condition_name"], F.count(lag).alias("n"), q.alias("q"))
        .where(F.col("n") > 0)
        .select("condition_name", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def approx_registry_age_quantiles(clean_registry: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of case age per condition
    (ages are not range-checked in the registry)."""
    q = F.percentile_approx("patient_age", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (
        group_present_keys(clean_registry, ["condition_name"], F.count("patient_age").alias("n"), q.alias("q"))
        .where(F.col("n") > 0)
        .select(
            "condition_name",
            "n",
            F.col("q")[0].alias("p25"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p75"),
            F.col("q")[3].alias("p90"),
        )
    )


def reporting_delay_nowcast(registry_raw: DataFrame, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Expected final case counts of the months before ``as_of``, the first
    day of a month, from the reports received by then.

    Delays are calendar months from report to receipt, 0 to 24. Per condition,
    development factor d is the growth of all months old enough to show it
    when reports of delay d are added; a month is scaled by the factors it has
    yet to live through. Cases are counted to month and delay first, so all
    further steps work on a bounded number of rows per condition.
    """
    month_number = lambda c: F.year(c) * 12 + F.month(c)
    last = as_of.year * 12 + as_of.month - 1
    cases = (
        reg.clean_registry(registry_raw, keep=("received_at",))
        .groupBy("case_id")
        .agg(F.min(F.struct("raw_received_at", "condition_name", "report_date")).alias("first"))
        .select("first.*")
        .where("condition_name IS NOT NULL AND report_date IS NOT NULL")
    )
    delay = month_number(F.col("raw_received_at")) - month_number(F.col("report_date"))
    counts = (
        cases.groupBy(
            "condition_name",
            F.trunc("report_date", "month").alias("report_month"),
            F.greatest(F.lit(0), F.least(F.lit(MAX_DELAY), delay)).alias("delay"),
            (F.col("raw_received_at") < F.lit(as_of).cast("timestamp_ntz")).alias("known"),
        )
        .agg(F.count("*").alias("n"))
        .withColumn("age", F.lit(last) - month_number(F.col("report_month")))
        .where("age >= 0")
    )
    d = F.col("d")
    factors = (
        counts.where("known")
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(MAX_DELAY))).alias("d"))
        .where("d >= delay AND d <= age")
        .groupBy("condition_name", "d")
        .agg(F.sum("n").alias("with"), F.sum(F.when(F.col("delay") < d, F.col("n")).otherwise(0)).alias("without"))
        .groupBy("condition_name")
        .agg(F.sort_array(F.collect_list(F.struct("d", F.coalesce(F.try_divide("with", "without"), F.lit(1.0)).alias("f")))).alias("factors"))
    )
    months = (
        counts.groupBy("condition_name", "report_month", "age")
        .agg(F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).alias("cases_as_of"), F.sum("n").alias("cases_to_date"))
        .where("cases_as_of > 0")
    )
    to_come = F.filter("factors", lambda x: x["d"] > F.col("age"))
    factor = F.coalesce(F.aggregate(to_come, F.lit(1.0), lambda product, x: product * x["f"]), F.lit(1.0))
    return months.join(factors, "condition_name", "left").select(
        "condition_name",
        "report_month",
        "cases_as_of",
        factor.alias("completion_factor"),
        (F.col("cases_as_of") * factor).alias("expected_cases"),
        "cases_to_date",
    )
