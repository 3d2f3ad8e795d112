"""Text standardisation expressions.

All of these are native Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: ASCII white space, the
# information separators, NEL, no-break space and the Unicode space
# separators. Raw feeds carry tabs and no-break spaces around codes and names.
WHITESPACE = (
    " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Optional sign, digits, optional fraction; nothing else is a number
# ('NaN', '1d', '45 yrs' and '' are not).
NUMERIC_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Exactly five ASCII digits.
FIVE_DIGITS = r"^[0-9]{5}$"

# Letter runs and non-letter runs, used for title casing.
_WORD_RUNS = r"(\p{L}+|\P{L}+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (NULL stays NULL).

    Searching both ends for that many characters is slow, so texts that begin
    and end with a visible ASCII character are taken as they are.
    """
    text = _col(c)
    visible = lambda t: (t >= "!") & (t < "\x7f")
    return F.when(visible(text) & visible(F.substring(text, -1, 1)), text).otherwise(F.trim(text, F.lit(WHITESPACE)))


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL or empty after stripping white space."""
    t = strip_ws(c)
    return t.isNull() | (t == "")


def pad_key(c: Column | str, width: int = 5) -> Column:
    """Strip, then left-pad with zeros to ``width`` when shorter.

    Longer values are never truncated (Spark's ``lpad`` alone would cut
    them), and NULL stays NULL.
    """
    t = strip_ws(c)
    return F.when(F.length(t) < width, F.lpad(t, width, "0")).otherwise(t)


def five_digit_code(c: Column | str) -> Column:
    """1 when the value is exactly five ASCII digits, else 0 (NULL gives 0)."""
    return F.coalesce(_col(c).rlike(FIVE_DIGITS).cast("int"), F.lit(0))


def numeric_text(c: Column | str) -> Column:
    """Stripped text parsed as a double when it is a plain decimal number."""
    t = strip_ws(c)
    return F.when(t.rlike(NUMERIC_PATTERN), t.try_cast("double"))


def title_case(c: Column | str) -> Column:
    """Strip, then upper-case each letter that starts a run of letters and
    lower-case the rest: 'e. coli o157:h7' -> 'E. Coli O157:H7'.

    Spark's ``initcap`` only capitalises after white space, which would give
    'O157:h7'; splitting into letter and non-letter runs matches the rule that
    any non-letter starts a new word. Inner white space is kept as is.
    """
    t = strip_ws(c)
    runs = F.regexp_extract_all(t, F.lit(_WORD_RUNS), 1)
    cased = F.transform(
        runs,
        lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
    )
    return F.when(t.isNotNull(), F.array_join(cased, ""))
