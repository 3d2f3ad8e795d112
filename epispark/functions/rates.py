"""Rate arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, digits: int) -> Column:
    """Scale by 10^digits, round half to even to an integer, scale back.

    The rate tables are rounded this way; ``F.round`` rounds half
    up and ``F.bround`` rounds the decimal expansion, and both disagree with
    it on values such as 1 of 16 at one decimal (6.25 -> 6.2).
    """
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def per(numerator: Column, denominator: Column, multiplier: float, digits: int | None = None) -> Column:
    """numerator / denominator * multiplier, NULL when the denominator is NULL
    or zero, optionally rounded half to even."""
    value = F.try_divide(numerator.cast("double"), denominator.cast("double")) * F.lit(float(multiplier))
    return value if digits is None else round_half_even(value, digits)
