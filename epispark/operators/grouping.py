"""Grouping on cleaned keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_present_keys(df: DataFrame, keys: Sequence[str | Column], *aggs: Column) -> DataFrame:
    """``groupBy(keys).agg(aggs)`` without the groups that have a NULL key.

    The NULL-key groups are removed after the aggregate, through a flag
    aggregated with each group. A filter on cleaned key columns written
    before the aggregate would be pushed below the cleaning projection, so
    every row would evaluate the cleaning expressions (title casing, date
    parsing) twice. Map-side combining folds the NULL-key rows into a few
    groups, so carrying them through the shuffle costs little.
    """
    names = []
    for k in keys:
        if isinstance(k, str):
            names.append(k)
        else:
            df = df.select("*", k)
            names.append(df.columns[-1])
    flags = [F.col(n).isNull().cast("int") for n in names]
    null_key = F.max(flags[0] if len(flags) == 1 else F.greatest(*flags))
    grouped = df.groupBy(*names).agg(*aggs, null_key.alias("_null_key"))
    return grouped.where(F.col("_null_key") == 0).drop("_null_key")
