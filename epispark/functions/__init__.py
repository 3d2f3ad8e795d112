"""Column expressions shared by every job."""

from epispark.functions.text import (
    WHITESPACE,
    five_digit_code,
    is_blank,
    numeric_text,
    pad_key,
    strip_ws,
    title_case,
)
from epispark.functions.dates import (
    DISCHARGE_DATE_FORMATS,
    REPORT_DATE_FORMATS,
    date9,
    iso_text,
    parse_date,
)
from epispark.functions.rates import per, round_half_even

__all__ = [
    "WHITESPACE",
    "five_digit_code",
    "is_blank",
    "numeric_text",
    "pad_key",
    "strip_ws",
    "title_case",
    "DISCHARGE_DATE_FORMATS",
    "REPORT_DATE_FORMATS",
    "date9",
    "iso_text",
    "parse_date",
    "per",
    "round_half_even",
]
