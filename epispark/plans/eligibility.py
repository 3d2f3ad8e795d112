"""Strict incidence variant: eligible cases, matched cells only, unrounded
rates and the share of known outcomes that were hospitalised."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epispark.functions import per
from epispark.operators.joins import attach_denominator, padded_denominators
from epispark.operators.profile import describe_by

YEAR_FROM, YEAR_TO = 2020, 2023


def eligible_cases(extended: DataFrame, year_from: int = YEAR_FROM, year_to: int = YEAR_TO) -> DataFrame:
    """Extended clean reports with a valid raw FIPS code, a readable report
    date and a report year in the closed range."""
    return extended.where(
        (F.col("fips_valid") == 1)
        & (F.col("date_parse_error") == 0)
        & F.col("report_year").between(year_from, year_to)
    )


def eligible_incidence(
    extended: DataFrame,
    population: DataFrame,
    year_from: int = YEAR_FROM,
    year_to: int = YEAR_TO,
    n_denominator_rows: int | None = None,
) -> DataFrame:
    """Cells of eligible cases that have a denominator row (inner join);
    a NULL condition forms its own cell."""
    cells = (
        eligible_cases(extended, year_from, year_to)
        .groupBy("county_fips", F.col("report_year").alias("year"), F.col("condition_name").alias("condition"))
        .agg(
            F.count(F.lit(1)).alias("case_count"),
            F.avg("hospitalized_bin").alias("pct_hospitalized"),
        )
    )
    joined = attach_denominator(
        cells, padded_denominators(population), how="inner", n_denominator_rows=n_denominator_rows
    )
    return joined.select(
        "county_fips",
        "year",
        "condition",
        "case_count",
        F.col("population_total").alias("population"),
        per(F.col("case_count"), F.col("population_total"), 100_000).alias("incidence_rate_per_100k"),
        "pct_hospitalized",
    )


def eligible_rate_summary(eligible: DataFrame) -> DataFrame:
    """Per condition: total cases and mean, minimum and maximum of the
    unrounded rates and mean hospitalised share, largest first."""
    return (
        eligible.groupBy("condition")
        .agg(
            F.sum("case_count").alias("total_cases"),
            F.avg("incidence_rate_per_100k").alias("mean_rate"),
            F.min("incidence_rate_per_100k").alias("min_rate"),
            F.max("incidence_rate_per_100k").alias("max_rate"),
            F.avg("pct_hospitalized").alias("mean_pct_hospitalized"),
        )
        .orderBy(F.desc("total_cases"), F.asc("condition"))
    )


def eligible_rate_describe(eligible: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of the
    eligible rates and case counts per condition."""
    return describe_by(eligible, ["condition"], ["incidence_rate_per_100k", "case_count"])
