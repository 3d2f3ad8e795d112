"""Rates for comparison and publication: age-standardised incidence, and a
county table whose small counts are hidden."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epispark.operators.joins import padded_denominators, sized_for_broadcast, validate_denominator_keys
from epispark.plans.rates import PER_100K

MIN_CASES = 5
BANDS = ["under18", "middle", "65plus"]


def age_standardized_rates(clean_registry: DataFrame, population: DataFrame) -> DataFrame:
    """Incidence per state, year and condition, crude and weighted to the age
    structure of all usable denominators together.

    A denominator is usable if it leaves residents in each of the bands under
    18, 18 to 64 and 65 or older. Cases count where age, condition and a usable
    denominator are known.
    """
    n_rows = validate_denominator_keys(population)
    middle = F.col("population_total") - F.col("population_under18") - F.col("population_65plus")
    usable = (
        padded_denominators(population)
        .where((F.col("population_total") > 0) & (F.col("population_under18") > 0) & (F.col("population_65plus") > 0) & (middle > 0))
        .select("county_fips", "year", F.substring("county_fips", 1, 2).alias("state_fips"),
                F.col("population_under18").alias("pop_under18"), middle.alias("pop_middle"), F.col("population_65plus").alias("pop_65plus"))
    )
    sums = [F.sum(f"pop_{b}").alias(f"pop_{b}") for b in BANDS]
    states = usable.groupBy("state_fips", "year").agg(*sums)
    standard = usable.agg(*[F.sum(f"pop_{b}").alias(f"std_{b}") for b in BANDS])
    age = F.col("patient_age")
    band = F.when((age >= 0) & (age < 18), BANDS[0]).when((age >= 18) & (age < 65), BANDS[1]).when((age >= 65) & (age <= 120), BANDS[2])
    cells = (
        clean_registry.select("county_fips", F.col("report_year").alias("year"), "condition_name", band.alias("band"))
        .groupBy("county_fips", "year", "condition_name", "band")
        .agg(F.count("*").alias("n"))
        .where("condition_name IS NOT NULL AND band IS NOT NULL")
    )
    counties = sized_for_broadcast(usable.select("county_fips", "year", "state_fips"), n_rows)
    cases = (
        cells.join(counties, ["county_fips", "year"])
        .groupBy("state_fips", "year", "condition_name")
        .agg(F.sum("n").alias("case_count"), *[F.sum(F.when(F.col("band") == b, F.col("n")).otherwise(0)).alias(f"n_{b}") for b in BANDS])
    )
    total = sum((F.col(f"pop_{b}") for b in BANDS), F.lit(0))
    everyone = sum((F.col(f"std_{b}") for b in BANDS), F.lit(0))
    weighted = sum((F.col(f"n_{b}") / F.col(f"pop_{b}") * (F.col(f"std_{b}") / everyone) for b in BANDS), F.lit(0.0))
    return (
        cases.join(sized_for_broadcast(states, n_rows), ["state_fips", "year"])
        .crossJoin(F.broadcast(standard))
        .select(
            "state_fips",
            "year",
            "condition_name",
            "case_count",
            total.alias("population_total"),
            (F.col("case_count") / total * PER_100K).alias("crude_rate_100k"),
            (weighted * PER_100K).alias("standardized_rate_100k"),
        )
    )


def public_rate_release(master: DataFrame, min_cases: int = MIN_CASES) -> DataFrame:
    """County cells and a total per year and condition (NULL county), with
    counts below ``min_cases`` hidden.

    A single hidden cell could be worked out from the total. So the next
    smallest cells are hidden too, until at least two are hidden and hold more
    cases than cells; where hiding all of them does not suffice, the total is
    hidden as well. Hidden cells are always the smallest of their group, which
    holds one row per county.
    """
    group = ["year", "condition_name"]
    small = F.col("case_count") < min_cases
    ascending = Window.partitionBy(*group).orderBy("case_count", "county_fips")
    before = ascending.rowsBetween(Window.unboundedPreceding, -1)
    safe = lambda n, cases: (n >= 2) & (cases > n)
    cells = master.select(
        "county_fips", *group, "case_count", "population_total", "incidence_rate_100k",
        F.max(small).over(Window.partitionBy(*group)).alias("any_small"),
        safe(F.count("*").over(before), F.coalesce(F.sum("case_count").over(before), F.lit(0))).alias("enough"),
    )
    cells = cells.withColumn("hidden", small | (F.col("any_small") & ~F.col("enough")))
    totals = master.groupBy(*group).agg(F.sum("case_count").alias("case_count"), F.count("*").alias("n"), F.max(small).alias("any_small"))
    totals = totals.withColumn("hidden", small | (F.col("any_small") & ~safe(F.col("n"), F.col("case_count"))))
    rows = cells.select("county_fips", *group, "case_count", "population_total", "incidence_rate_100k", "hidden").unionByName(
        totals.select(*group, "case_count", "hidden"), allowMissingColumns=True
    )
    shown = lambda name: F.when(~F.col("hidden"), F.col(name)).alias(name)
    return rows.select(
        "county_fips", *group, shown("case_count"), "population_total", shown("incidence_rate_100k"),
        F.col("hidden").cast("int").alias("is_hidden"),
    )
