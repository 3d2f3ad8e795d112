"""Column profiles: missingness, cardinality and one-way frequencies.

Each profile evaluates all its columns in one aggregate (one scan of the
table) and unpivots the single result row; frequency tables aggregate
partially before any window, so windows only ever see the few levels of a
variable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epispark.functions.text import is_blank


def _unpivot_row(agg_row: DataFrame, columns: Sequence[str], fields: Sequence[str]) -> DataFrame:
    rows = [
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{f}__{i}").alias(f) for f in fields])
        for i, c in enumerate(columns)
    ]
    return agg_row.select(F.inline(F.array(*rows)))


def missingness(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: values present and missing. NULL is missing, and so is
    text that is empty or white space only."""
    aggs = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(field.name)
        missing = is_blank(c) if isinstance(field.dataType, T.StringType) else c.isNull()
        aggs += [F.count_if(~missing).alias(f"n_present__{i}"), F.count_if(missing).alias(f"n_missing__{i}")]
    return _unpivot_row(df.agg(*aggs), df.columns, ["n_present", "n_missing"]).select(
        F.lit(table_name).alias("table_name"), "column_name", "n_present", "n_missing"
    )


def approx_cardinality(df: DataFrame, table_name: str, log_registers: int = 14) -> DataFrame:
    """Per column: the table's exact row count and an estimate of its
    distinct non-NULL values (exact values, no folding).

    One pass keeps one HyperLogLog sketch per column; its size does not grow
    with the data.
    """
    aggs = []
    for i, name in enumerate(df.columns):
        hashed = F.when(F.col(name).isNotNull(), F.xxhash64(F.col(name)))
        estimate = F.hll_sketch_estimate(F.hll_sketch_agg(hashed, F.lit(log_registers)))
        aggs += [F.count(F.lit(1)).alias(f"n_rows__{i}"), F.coalesce(estimate, F.lit(0)).cast("double").alias(f"est_distinct__{i}")]
    return _unpivot_row(df.agg(*aggs), df.columns, ["n_rows", "est_distinct"]).select(
        F.lit(table_name).alias("table_name"), "column_name", "n_rows", "est_distinct"
    )


def frequencies(df: DataFrame, dataset: str, variables: Sequence[str]) -> DataFrame:
    """One-way frequency tables with NULL as a level: frequency, percent of
    the dataset's rows and running totals, levels ordered NULL first, then by
    value text in binary order.

    Rows are counted by a partial aggregate; the running totals are windows
    over the level counts of each variable, so what one task sorts is the
    levels of a categorical column, never its rows."""
    long = df.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(v).alias("variable"), F.col(v).cast("string").alias("value")) for v in variables]
            )
        )
    )
    counts = long.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("frequency"))
    per_var = Window.partitionBy("variable")
    running = per_var.orderBy(F.asc_nulls_first("value")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("frequency").over(per_var)
    cum = F.sum("frequency").over(running)
    return counts.select(
        F.lit(dataset).alias("dataset"),
        "variable",
        "value",
        "frequency",
        (F.lit(100.0) * F.col("frequency") / total).alias("percent"),
        cum.alias("cum_frequency"),
        (F.lit(100.0) * cum / total).alias("cum_percent"),
    )


def describe_by(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per class and variable: n, mean, sample standard deviation (NULL
    below two values), minimum and maximum over non-NULL values. Rows with a
    NULL class are excluded."""
    present = df.dropna(subset=list(by))
    long = present.select(
        *by,
        F.inline(F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).cast("double").alias("x")) for c in cols])),
    )
    return long.groupBy(*by, "variable").agg(
        F.count("x").alias("n"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
    )
