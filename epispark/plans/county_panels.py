"""County rates without gaps and without chance: the complete panel of
counties, years and conditions, and rates steadied across counties.

The denominators are a few thousand rows for a whole country, so a year and
condition's counties fit one task; the reports are counted before they meet
them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epispark.operators.joins import padded_denominators, sized_for_broadcast, validate_denominator_keys
from epispark.plans import rates
from epispark.plans.rates import CELL_KEYS, PER_100K


def county_rate_panel(clean_registry: DataFrame, population: DataFrame) -> DataFrame:
    """One row per county, year and condition, with or without cases. A
    missing or empty population total lies on the line between the nearest
    years that have one, or is that of the nearest year at the table's ends;
    ``population_basis`` says which."""
    n_rows = validate_denominator_keys(population)
    cells = rates.case_cells(clean_registry).select(*CELL_KEYS, "case_count")
    totals = padded_denominators(population).select("county_fips", "year", F.when(F.col("population_total") > 0, F.col("population_total")).alias("given"))
    span = totals.agg(F.min("year").alias("first"), F.max("year").alias("last"))
    # The product of both short lists is the panel that was asked for.
    grid = totals.where("given IS NOT NULL").select("county_fips").distinct().crossJoin(F.broadcast(span))
    grid = grid.select("county_fips", F.explode(F.sequence("first", "last")).alias("year"))

    known = F.when(F.col("given").isNotNull(), F.struct("year", "given"))
    years = Window.partitionBy("county_fips").orderBy("year")
    near = grid.join(totals, ["county_fips", "year"], "left").select(
        "county_fips",
        "year",
        "given",
        F.last(known, True).over(years.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.first(known, True).over(years.rowsBetween(1, Window.unboundedFollowing)).alias("after"),
    )
    before, after = F.col("before"), F.col("after")
    between = before["given"] + (after["given"] - before["given"]) * (F.col("year") - before["year"]) / (after["year"] - before["year"])
    filled = near.select(
        "county_fips",
        "year",
        F.coalesce(F.col("given").cast("double"), between, before["given"].cast("double"), after["given"].cast("double")).alias("population"),
        F.when(F.col("given").isNotNull(), "given").when(before.isNotNull() & after.isNotNull(), "interpolated").otherwise("nearest").alias("population_basis"),
    )
    panel = sized_for_broadcast(filled, n_rows).crossJoin(cells.select("condition_name").distinct())
    count = F.coalesce("case_count", F.lit(0)).alias("case_count")
    joined = panel.join(cells, CELL_KEYS, "left").select(*CELL_KEYS, count, "population", "population_basis")
    return joined.withColumn("incidence_rate_100k", F.col("case_count") / F.col("population") * PER_100K)


def _pooled_mean(cases: np.ndarray, people: np.ndarray, shape: float) -> float:
    """The mean rate of greatest likelihood for a given shape, by bisection:
    the excess of cases over what is expected falls as the mean rises."""
    held = people[cases > 0]
    low, high = cases.sum() / people.sum() / 1e6, (cases[cases > 0] / held).max() * 2
    for _ in range(200):
        middle = np.sqrt(low * high)
        excess = ((cases - people * middle) / (shape + people * middle)).sum()
        low, high = (middle, high) if excess > 0 else (low, middle)
        if high / low < 1 + 1e-15:
            break
    return float(np.sqrt(low * high))


def fit_rates(cases: np.ndarray, people: np.ndarray) -> tuple[float, float]:
    """(mean, shape) of the gamma distribution of rates that makes the counts
    likeliest when each is Poisson with its county's rate. The shape is
    infinite if the counts vary no more than chance alone makes them."""
    above = np.array([(cases > j).sum() for j in range(int(cases.max()))])  # counties with more than j cases
    steps = np.arange(len(above))

    def likelihood(log_shape: float) -> float:
        shape = np.exp(log_shape)
        expected = people * _pooled_mean(cases, people, shape)
        return float((above * np.log1p(steps / shape)).sum() + (cases * np.log(expected) - (cases + shape) * np.log1p(expected / shape)).sum())

    def slope(log_shape: float) -> float:
        shape = np.exp(log_shape)
        expected = people * _pooled_mean(cases, people, shape)
        by_county = (cases + shape) * expected / (shape + expected) - shape * np.log1p(expected / shape)
        return float(by_county.sum() - (above * steps / (shape + steps)).sum())

    grid = np.linspace(np.log(1e-4), np.log(1e7), 80)
    best = int(np.argmax([likelihood(x) for x in grid]))
    pooled = cases.sum() / people.sum()
    chance_only = float((cases * np.log(people * pooled) - people * pooled).sum())
    if best == len(grid) - 1 or likelihood(grid[best]) <= chance_only:
        return float(pooled), np.inf
    low, high = grid[max(0, best - 1)], grid[best + 1]
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if slope(middle) > 0 else (low, middle)
    shape = float(np.exp((low + high) / 2))
    return _pooled_mean(cases, people, shape), shape


def smoothed_county_rates(clean_registry: DataFrame, population: DataFrame) -> DataFrame:
    """Incidence per county, year and condition, drawn towards the mean of all
    counties the more, the fewer people a county has.

    Counties without a case count as zero. Mean and spread of the rates are
    estimated from all counties of a year together (see ``fit_rates``), and a
    smoothed rate is what is expected of a county given its own count.
    """
    validate_denominator_keys(population)
    cells = rates.case_cells(clean_registry).select(*CELL_KEYS, "case_count")
    counties = padded_denominators(population).where("population_total > 0").select("county_fips", "year", "population_total")
    reported = cells.join(counties, ["county_fips", "year"], "left_semi").select("year", "condition_name").distinct()
    full = counties.join(reported, "year").join(cells, CELL_KEYS, "left").withColumn("case_count", F.coalesce("case_count", F.lit(0)))

    def smooth(group: pd.DataFrame) -> pd.DataFrame:
        cases, people = group.case_count.to_numpy(float), group.population_total.to_numpy(float)
        mean, shape = fit_rates(cases, people)
        steadied = np.full(len(group), mean) if np.isinf(shape) else (cases + shape) / (people + shape / mean)
        return group.assign(crude_rate_100k=PER_100K * cases / people, smoothed_rate_100k=PER_100K * steadied)

    columns = "county_fips string, year int, condition_name string, case_count long, population_total long"
    wide = full.select("county_fips", "year", "condition_name", F.col("case_count").cast("long").alias("case_count"), "population_total")
    return wide.groupBy("year", "condition_name").applyInPandas(smooth, f"{columns}, crude_rate_100k double, smoothed_rate_100k double")
