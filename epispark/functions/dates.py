"""Date parsing and rendering.

A date parses only when the whole text has the expected shape and names a
real calendar day; anything else becomes NULL. The shape guard keeps a
two-digit year or a three-digit month from slipping through a lenient
pattern, and ``try_to_date`` turns impossible days (2021-02-30) into NULL
instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (Spark datetime pattern, whole-text shape) pairs.
ISO = ("yyyy-M-d", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z")
MONTH_FIRST = ("M/d/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")
DAY_FIRST = ("d-M-yyyy", r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$")

# Discharge feeds use ISO dates only.
DISCHARGE_DATE_FORMATS = (ISO,)
# Case reports arrive as ISO, then US month/day/year, then day-month-year;
# the first format that matches wins.
REPORT_DATE_FORMATS = (ISO, MONTH_FIRST, DAY_FIRST)


def parse_date(c: Column, formats=DISCHARGE_DATE_FORMATS) -> Column:
    """Parse text with the first matching format; NULL when none matches."""
    # A cast reads the same ISO dates several times faster than a pattern.
    read = lambda pattern: c.try_cast("date") if pattern == ISO[0] else F.try_to_date(c, pattern)
    attempts = [F.when(c.rlike(shape), read(pattern)) for pattern, shape in formats]
    return attempts[0] if len(attempts) == 1 else F.coalesce(*attempts)


def iso_text(d: Column) -> Column:
    """yyyy-MM-dd text of a date."""
    return F.date_format(d, "yyyy-MM-dd")


def date9(d: Column) -> Column:
    """Day, upper-case English month abbreviation and year: 05JAN2021."""
    return F.upper(F.date_format(d, "ddMMMyyyy"))
