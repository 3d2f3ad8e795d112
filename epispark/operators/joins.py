"""Linking case cells to population denominators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epispark.functions import pad_key

# A denominator table is one row per county and year, a few thousand rows
# for a whole country. Beyond this many rows it is no longer shipped to
# every executor and the planner falls back to a shuffled join.
BROADCAST_ROW_LIMIT = 2_000_000

DENOMINATOR_KEYS = ("county_fips", "year")


class DuplicateDenominatorError(ValueError):
    """A padded (county_fips, year) occurs more than once in the
    denominators; linking would multiply case cells."""


def padded_denominators(population: DataFrame) -> DataFrame:
    """Population rows with county_fips stripped and zero-padded to five
    characters, the form case cells use."""
    return population.withColumn("county_fips", pad_key("county_fips"))


def validate_denominator_keys(population: DataFrame) -> int:
    """Fail clearly when a padded (county_fips, year) repeats; return the
    number of denominator rows.

    One small aggregate over the denominator table (a bounded dimension),
    whose row count also proves the table small enough to broadcast.
    """
    per_key = padded_denominators(population).groupBy(*DENOMINATOR_KEYS).agg(F.count(F.lit(1)).alias("n"))
    stats = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.count_if(F.col("n") > 1).alias("repeated"),
        F.first(F.when(F.col("n") > 1, F.concat_ws("/", "county_fips", F.col("year").cast("string"))), True).alias(
            "example"
        ),
    ).collect()[0]
    if stats["repeated"]:
        raise DuplicateDenominatorError(
            f"{stats['repeated']} padded (county_fips, year) keys repeat in the population table, "
            f"e.g. {stats['example']}; fix the denominators before linking"
        )
    return int(stats["rows"])


def sized_for_broadcast(df: DataFrame, n_rows: int | None, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when its measured row count is within
    ``limit``; otherwise leave the join strategy to the planner."""
    if n_rows is not None and n_rows <= limit:
        return F.broadcast(df)
    return df


def attach_denominator(
    cells: DataFrame,
    denominators: DataFrame,
    columns: Sequence[str] = ("population_total",),
    on: Sequence[str] = DENOMINATOR_KEYS,
    how: str = "left",
    matched_col: str | None = None,
    n_denominator_rows: int | None = None,
) -> DataFrame:
    """Equi-join case cells to (already padded) denominators.

    ``how='left'`` keeps cells without a denominator (their rate is NULL);
    ``how='inner'`` drops them. ``matched_col`` adds a 0/1 column telling
    whether a denominator row matched at all.
    """
    right = denominators.select(*on, *columns, *([F.lit(1).alias(matched_col)] if matched_col else []))
    joined = cells.join(sized_for_broadcast(right, n_denominator_rows), list(on), how)
    if matched_col:
        joined = joined.withColumn(matched_col, F.coalesce(F.col(matched_col), F.lit(0)))
    return joined
