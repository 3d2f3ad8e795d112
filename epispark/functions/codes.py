"""Code lists and lookups, stated once and turned into native expressions.

Each lookup compiles to a CASE WHEN over ``isin`` sets, which Spark evaluates
inside generated code without building a map per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from epispark.functions.text import strip_ws

# Discharge sex codes, compared case-sensitively after stripping white space.
SEX_CODES: Mapping[str, str] = {
    "M": "Male",
    "MALE": "Male",
    "Male": "Male",
    "1": "Male",
    "F": "Female",
    "FEMALE": "Female",
    "Female": "Female",
    "2": "Female",
}

# Case-folding variant: codes are upper-cased first, and 0 means Female.
SEX_CODES_FOLDED: Mapping[str, str] = {
    "M": "Male",
    "MALE": "Male",
    "1": "Male",
    "F": "Female",
    "FEMALE": "Female",
    "0": "Female",
    "2": "Female",
}

# The only sex values a case report may carry as is.
REGISTRY_SEX_DOMAIN: Sequence[str] = ("Male", "Female", "Unknown")

UNKNOWN = "Unknown"

# ICD-10 chapter label by the first character of the diagnosis code.
ICD10_CHAPTERS: Mapping[str, str] = {
    "A": "Infectious / Parasitic",
    "B": "Infectious / Parasitic",
    "C": "Neoplasms",
    "D": "Blood / Immune",
    "E": "Endocrine / Metabolic",
    "F": "Mental / Behavioral",
    "G": "Nervous System",
    "H": "Eye / Ear",
    "I": "Circulatory",
    "J": "Respiratory",
    "K": "Digestive",
    "L": "Skin",
    "M": "Musculoskeletal",
    "N": "Genitourinary",
    "O": "Pregnancy",
    "P": "Perinatal",
    "Q": "Congenital",
    "R": "Symptoms / Signs",
    "S": "Injury / Poisoning",
    "T": "Injury / Poisoning",
    "Z": "Factors / Health Status",
}

# Condition keyword flags: flag column -> upper-case needle searched in the
# raw condition name. Cryptosporidium has no flag.
CONDITION_KEYWORDS: Mapping[str, str] = {
    "is_salmonella": "SALMONELLA",
    "is_campylobacter": "CAMPYLOBACTER",
    "is_ecoli": "COLI",
    "is_listeria": "LISTERIA",
    "is_hepatitis_a": "HEPATITIS A",
    "is_shigella": "SHIGELLA",
    "is_vibrio": "VIBRIO",
}

# Reportable enteric conditions by their ICD-10 code, with the condition
# name as the clean registry spells it.
ENTERIC_ICD10: Mapping[str, str] = {
    "A02.0": "Salmonella",
    "A04.5": "Campylobacter",
    "A03.9": "Shigella",
    "B15.9": "Hepatitis A",
    "A32.9": "Listeria",
    "A04.3": "E. Coli O157:H7",
    "A07.2": "Cryptosporidium",
    "A05.4": "Vibrio",
}


def lookup(c: Column, mapping: Mapping[str, str], default: str | None) -> Column:
    """Map values through ``mapping``; anything else, NULL included, gets
    ``default``."""
    by_target: dict[str, list[str]] = {}
    for source, target in mapping.items():
        by_target.setdefault(target, []).append(source)
    expr = None
    for target, sources in by_target.items():
        cond = c.isin(*sources)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def standard_sex(raw: Column, fold_case: bool = False, stripped: bool = False) -> Column:
    """Discharge sex code to Male / Female / Unknown (``stripped`` when the
    code has already had its white space removed)."""
    t = raw if stripped else strip_ws(raw)
    if fold_case:
        return lookup(F.upper(t), SEX_CODES_FOLDED, UNKNOWN)
    return lookup(t, SEX_CODES, UNKNOWN)


def registry_sex(raw: Column) -> Column:
    """Case-report sex kept when exactly in the domain, else Unknown."""
    return F.when(raw.isin(*REGISTRY_SEX_DOMAIN), raw).otherwise(F.lit(UNKNOWN))


def icd10_chapter(code: Column) -> Column:
    """Chapter of the upper-cased first character of the untrimmed code."""
    return lookup(F.upper(F.substring(code, 1, 1)), ICD10_CHAPTERS, UNKNOWN)


def yes_no(c: Column) -> Column:
    """Exactly 'Yes' -> 1, exactly 'No' -> 0, anything else NULL."""
    return F.when(c == "Yes", F.lit(1)).when(c == "No", F.lit(0))


def keyword_flag(raw_name: Column, needle: str) -> Column:
    """1 when the upper-cased raw text contains ``needle``, else 0."""
    return F.coalesce(F.upper(raw_name).contains(needle).cast("int"), F.lit(0))


def enteric_condition(code: Column) -> Column:
    """Condition name for a listed enteric ICD-10 code (stripped and
    upper-cased first), else NULL."""
    return lookup(F.upper(strip_ws(code)), ENTERIC_ICD10, None)
