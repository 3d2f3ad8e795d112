"""Profiles of the raw inputs: the checks a data team runs before rates are
computed (row counts, linkage universe, missingness, cardinality, key
repairs and category frequencies)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epispark.functions import DISCHARGE_DATE_FORMATS, pad_key, parse_date
from epispark.operators.profile import approx_cardinality, frequencies, missingness
from epispark.plans import discharges as dis
from epispark.plans import registry as reg
from epispark.sources.tables import SurveillanceInputs


def _named_inputs(inputs: SurveillanceInputs) -> list[tuple[str, DataFrame]]:
    return [
        ("discharge_raw", inputs.discharge_raw),
        ("registry_raw", inputs.registry_raw),
        ("population", inputs.population),
    ]


def missingness_profile(inputs: SurveillanceInputs) -> DataFrame:
    """Present and missing values per column of the three raw inputs."""
    parts = [missingness(df, name) for name, df in _named_inputs(inputs)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def approx_column_cardinality(inputs: SurveillanceInputs) -> DataFrame:
    """Estimated distinct values per column of the three raw inputs."""
    parts = [approx_cardinality(df, name) for name, df in _named_inputs(inputs)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def table_profile(inputs: SurveillanceInputs) -> DataFrame:
    """Rows, distinct padded counties and distinct years of each input."""
    years = {
        "discharge_raw": F.year(parse_date(F.col("admit_date"), DISCHARGE_DATE_FORMATS)),
        "registry_raw": F.year(reg.report_date()),
        "population": F.col("year"),
    }
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(pad_key("county_fips")).alias("n_counties"),
            F.count_distinct(years[name]).alias("n_years"),
        ).select(F.lit(name).alias("table_name"), "n_rows", "n_counties", "n_years")
        for name, df in _named_inputs(inputs)
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def county_key_crosswalk(inputs: SurveillanceInputs) -> DataFrame:
    """Every raw county code of the three inputs with its repaired key, raw
    validity and whether any denominator year exists for it."""
    seen = None
    for name, df in _named_inputs(inputs):
        part = df.groupBy("county_fips").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("table_name", F.lit(name))
        seen = part if seen is None else seen.unionByName(part)
    keys = inputs.population.select(pad_key("county_fips").alias("county_fips_padded")).distinct()
    keys = keys.withColumn("has_denominator", F.lit(1))
    coded = seen.select(
        "table_name",
        "county_fips",
        "n_rows",
        pad_key("county_fips").alias("county_fips_padded"),
        reg.blank_free_five_digits(F.col("county_fips")).alias("raw_valid"),
    )
    joined = coded.join(keys, "county_fips_padded", "left")
    return joined.select(
        "table_name",
        "county_fips",
        "n_rows",
        "county_fips_padded",
        "raw_valid",
        F.coalesce("has_denominator", F.lit(0)).alias("has_denominator"),
    )


def value_frequencies(discharge_raw: DataFrame, registry_raw: DataFrame) -> DataFrame:
    """Frequency tables of the standardised categorical columns of both
    clean tables."""
    clean = dis.clean_discharges(discharge_raw)
    extended = reg.clean_registry_extended(registry_raw)
    return frequencies(clean, dis.DATASET, ["sex", "zip_valid", "icd10_chapter"]).unionByName(
        frequencies(extended, reg.DATASET, ["date_parse_error", "fips_valid", "condition_name"])
    )
