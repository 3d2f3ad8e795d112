"""Column expressions on hand-built edge values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from epispark.functions import (
    REPORT_DATE_FORMATS,
    date9,
    numeric_text,
    pad_key,
    parse_date,
    per,
    round_half_even,
    strip_ws,
    title_case,
)
from epispark.functions.codes import icd10_chapter, registry_sex, standard_sex, yes_no
from epispark.functions.text import WHITESPACE
from epispark.plans.discharges import valid_zip
from epispark.plans.registry import blank_free_five_digits, five_digits_as_sent


def values(spark, expr_fn, inputs, type_="string"):
    df = spark.createDataFrame([(v,) for v in inputs], f"v {type_}")
    return [r[0] for r in df.select(expr_fn(F.col("v"))).collect()]


def test_strip_removes_tabs_and_no_break_spaces(spark):
    assert values(spark, strip_ws, [" a\t", "b\xa0", "　c ", None, ""]) == ["a", "b", "c", None, ""]


def test_pad_key_pads_but_never_truncates(spark):
    got = values(spark, pad_key, ["1001", " 1001 ", "1234567", "01001", None, "123"])
    assert got == ["01001", "01001", "1234567", "01001", None, "00123"]


def test_title_case_capitalises_after_any_non_letter(spark):
    got = values(spark, title_case, ["E. coli O157:H7", " HEPATITIS a ", "e. coli o157:h7", "Hepatitis  A", None, ""])
    assert got == ["E. Coli O157:H7", "Hepatitis A", "E. Coli O157:H7", "Hepatitis  A", None, ""]


def test_report_dates_take_the_first_matching_format(spark):
    got = values(
        spark,
        lambda c: parse_date(strip_ws(c), REPORT_DATE_FORMATS),
        ["2021-01-05", "01/05/2021", "1/5/2021", "05-01-2021", "2021-02-30", "13/01/2021", "1/5/21", " 2021-1-5 ", "TBD", None],
    )
    d = dt.date(2021, 1, 5)
    assert got == [d, d, d, d, None, None, None, d, None, None]


def test_numeric_text_accepts_plain_decimals_only(spark):
    got = values(spark, numeric_text, ["45", " 45.5 ", "-1", "+3", "NaN", "45 yrs", "1d", "", None, "unknown"])
    assert got == [45.0, 45.5, -1.0, 3.0, None, None, None, None, None, None]


def test_discharge_sex_is_case_sensitive(spark):
    got = values(spark, standard_sex, ["M", "1", "MALE", " F ", "m", "0", None, "Female", "UNK"])
    assert got == ["Male", "Male", "Male", "Female", "Unknown", "Unknown", "Unknown", "Female", "Unknown"]


def test_folded_sex_upper_cases_and_maps_zero_to_female(spark):
    got = values(spark, lambda c: standard_sex(c, fold_case=True), ["m", "0", "female", "x"])
    assert got == ["Male", "Female", "Female", "Unknown"]


def test_registry_sex_keeps_only_the_domain(spark):
    assert values(spark, registry_sex, ["Male", "M", None, "Unknown"]) == ["Male", "Unknown", "Unknown", "Unknown"]


def test_yes_no_is_exact(spark):
    assert values(spark, yes_no, ["Yes", "No", "yes", "Unknown", None]) == [1, 0, None, None, None]


def test_icd10_chapter_uses_untrimmed_first_character(spark):
    got = values(spark, icd10_chapter, ["J18.9", "j18.9", "U07.1", " J18", None, "Z00"])
    assert got == ["Respiratory", "Respiratory", "Unknown", "Unknown", "Unknown", "Factors / Health Status"]


def test_zip_validity_after_padding(spark):
    got = values(spark, lambda c: valid_zip(pad_key(c)), ["123", "0", "ABCDE", "123456", "12345-6789", None, "02680"])
    assert got == [1, 0, 0, 0, 0, 0, 1]


def test_raw_fips_validity_is_judged_before_padding(spark):
    got = values(spark, blank_free_five_digits, ["01001", "00000", "1001", "0100A", None, " 01001 "])
    assert got == [1, 1, 0, 0, 0, 1]


def test_half_even_rounding_of_percentages(spark):
    df = spark.createDataFrame([(1, 16), (33, 112), (1, 112), (34, 94), (5, 94)], "n long, d long")
    one = [r[0] for r in df.select(per(F.col("n"), F.col("d"), 100, 1)).collect()]
    two = [r[0] for r in df.select(per(F.col("n"), F.col("d"), 100, 2)).collect()]
    assert one[0] == 6.2 and one[1] == 29.5 and one[3] == 36.2
    assert two[2] == 0.89 and two[4] == 5.32


@pytest.mark.parametrize("cases,pop,rate", [(4, 35594, 11.24), (7, 16701, 41.91), (2, 199874, 1.0)])
def test_incidence_rates_match_published_figures(spark, cases, pop, rate):
    df = spark.createDataFrame([(cases, pop)], "n long, d long")
    assert df.select(per(F.col("n"), F.col("d"), 100000, 2)).first()[0] == rate


def test_rate_is_null_without_a_usable_denominator(spark):
    df = spark.createDataFrame([(3, None), (3, 0)], "n long, d long")
    assert [r[0] for r in df.select(per(F.col("n"), F.col("d"), 100000, 2)).collect()] == [None, None]


def test_round_half_even_on_exact_halves(spark):
    df = spark.createDataFrame([(0.125,), (0.375,), (2.5,)], "x double")
    assert [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()] == [0.12, 0.38, 2.5]


def test_date9_rendering(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 5),), (None,)], "d date")
    assert [r[0] for r in df.select(date9(F.col("d"))).collect()] == ["05JAN2021", None]


def test_county_codes_as_sent_allow_only_outer_spaces(spark):
    codes = ["01003", " 01003 ", "00000", "01 003", "01003\t", "\t01003", "01003\n", "1003", "010030", "", None]
    assert values(spark, five_digits_as_sent, codes) == [1, 1, 1, 0, 0, 0, 0, 0, 0, 0, 0]


def test_iso_dates_are_cast_and_still_strict(spark):
    texts = ["2021-2-3", "2021-02-30", "2021-13-01", "2021-02-03\n", " 2021-02-03", "0000-01-01x", "2021-02-03T00", "21-02-03", "", None]
    parsed = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_date(F.col("t")).alias("d"))
    assert {r.t for r in parsed.where("d IS NOT NULL").collect()} == {"2021-2-3"}
    # Reading by a pattern takes several times as long.
    assert "gettimestamp" not in parsed._jdf.queryExecution().toString().lower()


def test_stripping_equals_python_at_both_ends(spark):
    edges = ["", *WHITESPACE, "!", "~", "\x7f", "\x00", "é"]
    texts = [a + middle + b for a in edges for middle in ("", "a b") for b in edges]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", strip_ws("t").alias("s")).collect()
    assert [r.s for r in rows] == [r.t.strip(WHITESPACE) for r in rows]
