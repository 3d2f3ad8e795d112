"""Case cells, denominators and rates.

Cases are aggregated to county x year x condition cells before any join
(Catalyst will not push an aggregate below a join for us), so the join only
ever sees one row per cell. Denominators are a bounded dimension (counties x
years): their row count is measured when keys are validated and the join is
broadcast only within that proven bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epispark.functions import five_digit_code, pad_key, per, round_half_even
from epispark.functions.codes import enteric_condition
from epispark.operators.dedup import null_safe_join
from epispark.operators.grouping import group_present_keys
from epispark.operators.joins import (
    attach_denominator,
    padded_denominators,
    sized_for_broadcast,
    validate_denominator_keys,
)

CELL_KEYS = ["county_fips", "year", "condition_name"]

MASTER_COLUMNS = [
    "county_fips",
    "year",
    "condition_name",
    "case_count",
    "hospitalized_n",
    "hospitalized_unk",
    "died_n",
    "died_unk",
    "outbreak_cases",
    "population_total",
    "incidence_rate_100k",
    "hospitalized_pct",
    "case_fatality_pct",
]

PER_100K = 100_000


def _reports(clean_registry: DataFrame) -> DataFrame:
    """Clean reports with ``year`` named for grouping; cells with a NULL key
    are removed by ``group_present_keys`` after aggregation."""
    return clean_registry.withColumnRenamed("report_year", "year")


def case_cells(clean_registry: DataFrame) -> DataFrame:
    """Case and outcome counts per county x year x condition with a case."""
    zero = F.lit(0).cast("long")
    return group_present_keys(
        _reports(clean_registry),
        CELL_KEYS,
        F.count(F.lit(1)).alias("case_count"),
        F.coalesce(F.sum("hospitalized_bin").cast("long"), zero).alias("hospitalized_n"),
        F.count_if(F.col("hospitalized_bin").isNull()).alias("hospitalized_unk"),
        F.coalesce(F.sum("died_bin").cast("long"), zero).alias("died_n"),
        F.count_if(F.col("died_bin").isNull()).alias("died_unk"),
        F.coalesce(F.sum("is_outbreak_case").cast("long"), zero).alias("outbreak_cases"),
    )


def incidence_master(
    cells: DataFrame, population: DataFrame, n_denominator_rows: int | None = None, keep_match_flag: bool = False
) -> DataFrame:
    """Cells with their population and incidence, hospitalisation and
    fatality rates; cells without a denominator keep a NULL rate."""
    joined = attach_denominator(
        cells,
        padded_denominators(population),
        matched_col="_has_denominator_row",
        n_denominator_rows=n_denominator_rows,
    )
    rates = joined.select(
        *CELL_KEYS,
        "case_count",
        "hospitalized_n",
        "hospitalized_unk",
        "died_n",
        "died_unk",
        "outbreak_cases",
        "population_total",
        per(F.col("case_count"), F.col("population_total"), PER_100K, 2).alias("incidence_rate_100k"),
        per(F.col("hospitalized_n"), F.col("case_count"), 100, 1).alias("hospitalized_pct"),
        per(F.col("died_n"), F.col("case_count"), 100, 2).alias("case_fatality_pct"),
        "_has_denominator_row",
    )
    return rates if keep_match_flag else rates.drop("_has_denominator_row")


def build_master(clean_registry: DataFrame, population: DataFrame, keep_match_flag: bool = False) -> DataFrame:
    """Validate denominator keys (fails clearly on a repeated padded key),
    then build the incidence master with a size-checked broadcast join."""
    n_rows = validate_denominator_keys(population)
    return incidence_master(case_cells(clean_registry), population, n_rows, keep_match_flag)


def county_year_rates(master: DataFrame) -> DataFrame:
    """All-condition totals and incidence per county and year. The
    county-year population is shared by all its cells and counted once."""
    totals = master.groupBy("county_fips", "year").agg(
        F.sum("case_count").alias("total_cases"),
        F.max("population_total").alias("population_total"),
        F.sum("hospitalized_n").alias("total_hospitalized"),
        F.sum("died_n").alias("total_deaths"),
    )
    return totals.select(
        "county_fips",
        "year",
        "total_cases",
        "population_total",
        "total_hospitalized",
        "total_deaths",
        per(F.col("total_cases"), F.col("population_total"), PER_100K, 2).alias("all_condition_rate_100k"),
    )


def condition_summary(master: DataFrame) -> DataFrame:
    """Per condition: totals, cells with cases, mean of the rounded cell
    rates and pooled hospitalisation and fatality percentages, largest
    first.

    The mean is taken over integer hundredths, so it does not depend on how
    the cells are partitioned.
    """
    hundredths = F.rint(F.col("incidence_rate_100k") * 100).cast("long")
    summary = master.groupBy("condition_name").agg(
        F.sum("case_count").alias("total_cases"),
        F.sum("hospitalized_n").alias("total_hospitalized"),
        F.sum("died_n").alias("total_deaths"),
        F.count(F.lit(1)).alias("n_county_years"),
        F.sum(hundredths).alias("_rate_h"),
        F.count(hundredths).alias("_rated"),
    )
    return summary.select(
        "condition_name",
        "total_cases",
        "total_hospitalized",
        "total_deaths",
        "n_county_years",
        F.when(F.col("_rated") > 0, F.rint(F.col("_rate_h") / F.col("_rated")) / 100).alias("mean_rate_100k"),
        per(F.col("total_hospitalized"), F.col("total_cases"), 100, 1).alias("hospitalization_rate"),
        per(F.col("total_deaths"), F.col("total_cases"), 100, 2).alias("case_fatality_rate"),
    ).orderBy(F.desc("total_cases"), F.asc("condition_name"))


def annual_trend(cells: DataFrame) -> DataFrame:
    """Cases per year and condition over all counties."""
    return cells.groupBy("year", "condition_name").agg(F.sum("case_count").alias("case_count"))


def unmatched_denominators(master_with_flag: DataFrame) -> DataFrame:
    """Cells with cases but a NULL population: no matching row, or a
    matching row whose total is NULL. A zero population is not included."""
    return master_with_flag.where(F.col("population_total").isNull()).select(
        *CELL_KEYS,
        "case_count",
        F.when(F.col("_has_denominator_row") == 1, F.lit("null_total")).otherwise(F.lit("no_row")).alias("reason"),
    )


def condition_rate_ranking(summary: DataFrame) -> DataFrame:
    """Conditions ranked ascending by mean incidence, hospitalisation rate
    and case-fatality rate (NULLs last, ties by name), with the display
    label of the incidence series: '1.8  (n=112)'."""
    series = ["mean_rate_100k", "hospitalization_rate", "case_fatality_rate"]
    long = summary.select(
        "condition_name",
        "total_cases",
        F.inline(F.array(*[F.struct(F.lit(s).alias("series"), F.col(s).alias("value")) for s in series])),
    )
    order = Window.partitionBy("series").orderBy(F.asc_nulls_last("value"), F.asc("condition_name"))
    label = F.when(
        (F.col("series") == "mean_rate_100k") & F.col("value").isNotNull(),
        F.format_string("%.1f  (n=%d)", F.col("value"), F.col("total_cases")),
    )
    return long.select(
        "series",
        "condition_name",
        "value",
        F.row_number().over(order).alias("rank"),
        label.alias("label"),
    )


def master_dimensions(master: DataFrame) -> DataFrame:
    """Sorted distinct conditions and years of the master, with positions:
    the axes of the trend and ranking outputs."""
    conditions = master.select(
        F.lit("condition").alias("dimension"),
        F.col("condition_name").alias("value"),
        F.lit(None).cast("int").alias("_num"),
    ).distinct()
    years = master.select(
        F.lit("year").alias("dimension"),
        F.col("year").cast("string").alias("value"),
        F.col("year").alias("_num"),
    ).distinct()
    both = conditions.unionByName(years)
    order = Window.partitionBy("dimension").orderBy("_num", "value")
    return both.select("dimension", "value", F.row_number().over(order).alias("position"))


def rate_year_over_year(master: DataFrame) -> DataFrame:
    """Each cell's rate next to the same county and condition a year
    earlier; a missing earlier cell is not a zero rate."""
    w = Window.partitionBy("county_fips", "condition_name").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_rate = F.lag("incidence_rate_100k").over(w)
    with_prev = master.select(
        "county_fips",
        "condition_name",
        "year",
        "incidence_rate_100k",
        F.when(prev_year == F.col("year") - 1, prev_rate).alias("prev_rate_100k"),
    )
    return with_prev.withColumn(
        "change_100k", round_half_even(F.col("incidence_rate_100k") - F.col("prev_rate_100k"), 2)
    )


def top_county_rates(master: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-rate counties of every year and condition (ties by
    county code). The rank filter lets Spark keep only the top k per group
    on the map side before shuffling."""
    w = Window.partitionBy("year", "condition_name").orderBy(F.desc("incidence_rate_100k"), F.asc("county_fips"))
    ranked = master.where(F.col("incidence_rate_100k").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "year", "condition_name", "rank", "county_fips", "incidence_rate_100k", "case_count", "population_total"
    )


def state_year_rates(clean_registry: DataFrame, population: DataFrame) -> DataFrame:
    """Incidence by state (first two FIPS digits), year and condition, with
    every county of the state in the denominator, cases or not."""
    state = F.substring("county_fips", 1, 2)
    cases = group_present_keys(
        _reports(clean_registry), [state.alias("state_fips"), "year", "condition_name"], F.count(F.lit(1)).alias("case_count")
    )
    states = (
        padded_denominators(population)
        .groupBy(state.alias("state_fips"), "year")
        .agg(F.sum("population_total").alias("population_total"))
    )
    joined = cases.join(sized_for_broadcast(states, None), ["state_fips", "year"], "left")
    return joined.select(
        "state_fips",
        "year",
        "condition_name",
        "case_count",
        "population_total",
        per(F.col("case_count"), F.col("population_total"), PER_100K, 2).alias("incidence_rate_100k"),
    )


def age_band_incidence(clean_registry: DataFrame, population: DataFrame) -> DataFrame:
    """Incidence among children under 18 and adults 65 and older."""
    age = F.col("patient_age")
    band = F.when((age >= 0) & (age < 18), F.lit("under18")).when((age >= 65) & (age <= 120), F.lit("65plus"))
    cells = group_present_keys(
        _reports(clean_registry).select(*CELL_KEYS, band.alias("age_band")),
        [*CELL_KEYS, "age_band"],
        F.count(F.lit(1)).alias("case_count"),
    )
    joined = attach_denominator(
        cells,
        padded_denominators(population),
        columns=("population_under18", "population_65plus"),
        n_denominator_rows=validate_denominator_keys(population),
    )
    population_col = F.when(F.col("age_band") == "under18", F.col("population_under18")).otherwise(
        F.col("population_65plus")
    )
    return joined.select(
        *CELL_KEYS,
        "age_band",
        "case_count",
        population_col.alias("population"),
        per(F.col("case_count"), population_col, PER_100K, 2).alias("incidence_rate_100k"),
    )


def sex_specific_incidence(clean_registry: DataFrame, population: DataFrame) -> DataFrame:
    """Incidence among male and female residents (Unknown sex excluded)."""
    cells = group_present_keys(
        _reports(clean_registry).where(F.col("sex").isin("Male", "Female")),
        [*CELL_KEYS, "sex"],
        F.count(F.lit(1)).alias("case_count"),
    )
    joined = attach_denominator(
        cells,
        padded_denominators(population),
        columns=("population_male", "population_female"),
        n_denominator_rows=validate_denominator_keys(population),
    )
    population_col = F.when(F.col("sex") == "Male", F.col("population_male")).otherwise(F.col("population_female"))
    return joined.select(
        *CELL_KEYS,
        "sex",
        "case_count",
        population_col.alias("population"),
        per(F.col("case_count"), population_col, PER_100K, 2).alias("incidence_rate_100k"),
    )


def denominator_validation(population: DataFrame) -> DataFrame:
    """One row per denominator row and failed check: duplicate_key,
    bad_fips, null_total, nonpositive_total, unpadded_fips."""
    padded = pad_key("county_fips")
    rows = population.select(
        "county_fips", padded.alias("county_fips_padded"), "year", "population_total"
    )
    key_counts = rows.groupBy("county_fips_padded", "year").agg(F.count(F.lit(1)).alias("_key_rows"))
    with_counts = null_safe_join(rows, key_counts, ["county_fips_padded", "year"])
    checks = {
        "duplicate_key": F.col("_key_rows") > 1,
        "bad_fips": five_digit_code(F.col("county_fips_padded")) == 0,
        "null_total": F.col("population_total").isNull(),
        "nonpositive_total": F.coalesce(F.col("population_total") <= 0, F.lit(False)),
        "unpadded_fips": F.coalesce(F.col("county_fips") != F.col("county_fips_padded"), F.lit(False)),
    }
    failed = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]))
    return with_counts.select(
        "county_fips", "county_fips_padded", "year", F.explode(failed).alias("check"), "population_total"
    )


def linkage_coverage(clean_registry: DataFrame, population: DataFrame) -> DataFrame:
    """Per year: counties with cases, with a usable denominator, with both,
    cases lacking a denominator and denominators lacking cases."""
    cases = group_present_keys(
        _reports(clean_registry),
        ["county_fips", "year"],
        F.count(F.col("condition_name")).alias("n_cases"),
    ).where(F.col("n_cases") > 0)
    dens = (
        padded_denominators(population)
        .where(F.col("population_total") > 0)
        .select("county_fips", "year")
        .distinct()
        .withColumn("has_den", F.lit(True))
    )
    both = cases.join(dens, ["county_fips", "year"], "full")
    has_case = F.col("n_cases").isNotNull()
    has_den = F.col("has_den").isNotNull()
    return both.groupBy("year").agg(
        F.count_if(has_case).alias("counties_with_cases"),
        F.count_if(has_den).alias("counties_with_denominator"),
        F.count_if(has_case & has_den).alias("counties_with_both"),
        F.coalesce(F.sum(F.when(~has_den, F.col("n_cases"))), F.lit(0)).cast("long").alias("cases_without_denominator"),
        F.count_if(has_den & ~has_case).alias("denominators_without_cases"),
    )


def admitted_with_county(std_discharges: DataFrame) -> DataFrame:
    """Surviving discharges with an admission year and a patient county,
    the county padded like the denominators."""
    return std_discharges.where(
        F.col("admit_year").isNotNull() & F.col("raw_county_fips").isNotNull()
    ).withColumn("county_fips", pad_key("raw_county_fips"))


def discharge_admission_rates(std_discharges: DataFrame, population: DataFrame) -> DataFrame:
    """Admissions per 100,000 residents by county, admission year and
    ICD-10 chapter; resubmissions never count twice."""
    cells = (
        admitted_with_county(std_discharges)
        .groupBy("county_fips", F.col("admit_year").alias("year"), "icd10_chapter")
        .agg(F.count(F.lit(1)).alias("admissions"))
    )
    joined = attach_denominator(
        cells, padded_denominators(population), n_denominator_rows=validate_denominator_keys(population)
    )
    return joined.select(
        "county_fips",
        "year",
        "icd10_chapter",
        "admissions",
        "population_total",
        per(F.col("admissions"), F.col("population_total"), PER_100K, 2).alias("admission_rate_100k"),
    )


def discharge_registry_comparison(std_discharges: DataFrame, clean_registry: DataFrame) -> DataFrame:
    """Admissions coded with a reportable enteric diagnosis next to registry
    cases and hospitalised cases of the same county, year and condition."""
    admissions = (
        admitted_with_county(std_discharges)
        .select("county_fips", F.col("admit_year").alias("year"), enteric_condition(F.col("primary_dx_icd10")).alias("condition_name"))
        .where(F.col("condition_name").isNotNull())
        .groupBy(*CELL_KEYS)
        .agg(F.count(F.lit(1)).alias("discharge_admissions"))
    )
    registry = group_present_keys(
        _reports(clean_registry),
        CELL_KEYS,
        F.count(F.lit(1)).alias("registry_cases"),
        F.sum("hospitalized_bin").cast("long").alias("registry_hospitalized"),
    )
    both = admissions.join(registry, CELL_KEYS, "full")
    zero = F.lit(0).cast("long")
    adm = F.coalesce("discharge_admissions", zero)
    hosp = F.coalesce("registry_hospitalized", zero)
    return both.select(
        *CELL_KEYS,
        adm.alias("discharge_admissions"),
        F.coalesce("registry_cases", zero).alias("registry_cases"),
        hosp.alias("registry_hospitalized"),
        F.when(hosp != 0, round_half_even(adm / hosp, 2)).alias("admissions_per_hospitalized_case"),
    )
