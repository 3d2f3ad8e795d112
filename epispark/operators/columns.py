"""Column-level DataFrame steps that chain with ``df.transform``.

Each wraps one of the column expressions in ``epispark.functions`` so that
a data team can assemble its own cleaning job from named steps.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epispark.functions import parse_date
from epispark.functions.codes import lookup
from epispark.functions.text import strip_ws


def conform(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Keep, order and rename columns: ``{output name: input name}``."""
    return df.select(*[F.col(src).alias(out) for out, src in columns.items()])


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose grouping keys are all present."""
    return df.dropna(subset=list(keys))


def null_out_of_range(df: DataFrame, col: str, lo: float, hi: float, valid_col: str | None = None) -> DataFrame:
    """Values outside the closed range [lo, hi] become NULL; ``valid_col``
    adds a 0/1 flag telling whether a value was kept."""
    kept = F.when(F.col(col).between(lo, hi), F.col(col))
    out = df.withColumn(col, kept)
    return out.withColumn(valid_col, F.col(col).isNotNull().cast("int")) if valid_col else out


def flag_missing(df: DataFrame, col: str, out: str) -> DataFrame:
    """``out`` = 1 when ``col`` is NULL, else 0."""
    return df.withColumn(out, F.col(col).isNull().cast("int"))


def flag_present(df: DataFrame, col: str, out: str) -> DataFrame:
    """``out`` = 1 when ``col`` is neither NULL nor empty (not stripped)."""
    c = F.col(col)
    return df.withColumn(out, (c.isNotNull() & (c != "")).cast("int"))


def enforce_domain(df: DataFrame, col: str, allowed: Iterable[str], default: str) -> DataFrame:
    """Values outside ``allowed`` (NULL included) become ``default``; exact
    match, no stripping."""
    c = F.col(col)
    return df.withColumn(col, F.when(c.isin(*list(allowed)), c).otherwise(F.lit(default)))


def recode(df: DataFrame, col: str, mapping: Mapping[str, str], default: str, fold_case: bool = False, out: str | None = None) -> DataFrame:
    """Strip, optionally upper-case, look up in ``mapping``; anything else
    gets ``default``."""
    t = strip_ws(col)
    return df.withColumn(out or col, lookup(F.upper(t) if fold_case else t, mapping, default))


def parse_dates(df: DataFrame, cols: Sequence[str], formats) -> DataFrame:
    """Parse text columns to dates with the first matching format."""
    return df.withColumns({c: parse_date(F.col(c), formats) for c in cols})


def date_parts(df: DataFrame, col: str, parts: Mapping[str, str]) -> DataFrame:
    """Add date parts: ``{output column: 'year' | 'month' | 'day'}``."""
    fns = {"year": F.year, "month": F.month, "day": F.dayofmonth}
    return df.withColumns({out: fns[part](F.col(col)) for out, part in parts.items()})


def reconcile_duration(df: DataFrame, start: str, end: str, recorded: str, out: str, mismatch: str) -> DataFrame:
    """Days from ``start`` to ``end`` (no +1, may be negative) and a 0/1
    flag set when both it and ``recorded`` are present and differ."""
    calc = F.datediff(F.col(end), F.col(start))
    return df.withColumn(out, calc).withColumn(
        mismatch, F.coalesce((F.col(out).cast("double") != F.col(recorded)).cast("int"), F.lit(0))
    )
