"""Keep-first deduplication and duplicate flags.

"First" is defined by an explicit order column (a load sequence), never by
file position. Key columns are compared as they are, with NULL equal to
NULL, as in SQL grouping.

Both operators reduce rows before the shuffle by key (a partial group limit,
or partial aggregation), so a key that holds a large share of all rows does
not pile up in a single reduce task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the smallest ``order_col``.

    Rows repeated whole (same order value) collapse into one. The
    ``row_number() = 1`` filter is planned with a partial group limit before
    the shuffle by key: each task keeps only its first row per key, so a key
    holding a large share of the rows never reaches one task whole.

    That limit sorts all rows of its task. They are dealt out evenly before,
    so that a task's memory depends neither on the size of the input files
    nor on how many of them are read together.
    """
    even = df.hint("rebalance", *[F.col(c) for c in (order_col, *keys)])
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).asc())
    return even.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` with NULL matching NULL; keeps one copy of the keys."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_r_{k}" for k in keys])


def duplicate_flags(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Every input row with ``is_duplicate``, ``group_size`` and ``first_<order_col>``.

    Exactly one row of each key group, holding the smallest order value, gets
    ``is_duplicate = 0``; every other row gets 1, including whole-row copies
    of that first row. Rows sharing an order value are copies of each other.

    Copies are counted first (grouped by order value and key), key statistics
    are aggregated from those counts, and the counts are joined back and
    expanded to one output row per input row; every step aggregates
    partially before it shuffles.
    """
    first_col = f"first_{order_col}"
    copies = df.groupBy(order_col, *keys).agg(F.count(F.lit(1)).alias("_copies"))
    stats = copies.groupBy(*keys).agg(
        F.sum("_copies").alias("group_size"),
        F.min(order_col).alias(first_col),
    )
    joined = null_safe_join(copies, stats, keys)
    expanded = joined.select(
        "*", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy")
    )
    is_first = (F.col(order_col) == F.col(first_col)) & (F.col("_copy") == 1)
    return expanded.select(
        F.col(order_col),
        *[F.col(k) for k in keys],
        F.when(is_first, F.lit(0)).otherwise(F.lit(1)).alias("is_duplicate"),
        F.col("group_size").cast("long").alias("group_size"),
        F.col(first_col),
    )
