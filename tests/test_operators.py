"""Column-level steps, CSV readers and the generic describe step."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from epispark.functions import REPORT_DATE_FORMATS
from epispark.functions.codes import SEX_CODES_FOLDED
from epispark.operators import columns as ops
from epispark.operators.profile import describe_by
from epispark.sources.csv import read_raw_csv, read_typed_csv, write_csv


def test_column_steps_chain(spark):
    df = spark.createDataFrame(
        [("a", 130.0, None, "", "X", "m", "1/5/2021", "2021-01-01", "2021-01-04", 4.0)],
        "k string, age double, miss string, ob string, sex string, code string, d string, s string, e string, rec double",
    )
    out = (
        df.transform(ops.null_out_of_range, "age", 0, 120, "age_valid")
        .transform(ops.flag_missing, "miss", "miss_flag")
        .transform(ops.flag_present, "ob", "ob_flag")
        .transform(ops.enforce_domain, "sex", ["Male", "Female"], "Unknown")
        .transform(ops.recode, "code", SEX_CODES_FOLDED, "Unknown", True)
        .transform(ops.parse_dates, ["d", "s", "e"], REPORT_DATE_FORMATS)
        .transform(ops.date_parts, "d", {"y": "year", "m": "month"})
        .transform(ops.reconcile_duration, "s", "e", "rec", "calc", "mismatch")
        .transform(ops.conform, {"key": "k", "age": "age", "valid": "age_valid", "sex": "sex", "code": "code", "y": "y", "m": "m", "calc": "calc", "mismatch": "mismatch", "miss_flag": "miss_flag", "ob_flag": "ob_flag"})
        .first()
    )
    assert (out.age, out.valid, out.sex, out.code, out.y, out.m) == (None, 0, "Unknown", "Male", 2021, 1)
    assert (out.calc, out.mismatch, out.miss_flag, out.ob_flag) == (3, 1, 1, 0)


def test_drop_null_keys(spark):
    df = spark.createDataFrame([("a", 1), (None, 2), ("b", None)], "k string, y int")
    assert ops.drop_null_keys(df, ["k", "y"]).count() == 1


def test_raw_csv_keeps_zeros_and_nulls_missing_tokens(spark):
    path = tempfile.mkdtemp(prefix="epispark-rawcsv-")
    spark.createDataFrame([("01001", "NA", "a, b"), ("02000", "", "c")], "fips string, age string, note string").coalesce(1).write.mode(
        "overwrite"
    ).option("header", "true").option("escape", '"').csv(path)
    rows = sorted(read_raw_csv(spark, path).collect())
    assert rows[0].fips == "01001" and rows[0].age is None and rows[0].note == "a, b"
    assert rows[1].age is None


def test_typed_csv_pins_codes_to_text(spark):
    path = tempfile.mkdtemp(prefix="epispark-typedcsv-")
    df = spark.createDataFrame([("01001", 2021, 10), ("02013", 2022, 20)], "county_fips string, year int, n int")
    write_csv(df, path)
    back = read_typed_csv(spark, path, string_cols=["county_fips"])
    types = dict((f.name, f.dataType.simpleString()) for f in back.schema.fields)
    assert types["county_fips"] == "string" and types["year"] == "int"
    assert sorted(r.county_fips for r in back.collect()) == ["01001", "02013"]


def test_describe_by_statistics(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0), (None, 9.0), ("c", None)], "g string, x double")
    got = {(r.g, r.variable): r for r in describe_by(df, ["g"], ["x"]).collect()}
    assert (got[("a", "x")].n, got[("a", "x")].mean, got[("a", "x")].std) == (2, 2.0, 2**0.5)
    assert got[("b", "x")].std is None and got[("c", "x")].n == 0 and ("None", "x") not in got
    assert len(got) == 3


def test_dates_in_date_parts_are_real_days(spark):
    df = spark.createDataFrame([("2021-02-30",)], "d string")
    row = df.transform(ops.parse_dates, ["d"], REPORT_DATE_FORMATS).transform(ops.date_parts, "d", {"y": "year"}).first()
    assert row.d is None and row.y is None
    assert dt.date(2021, 1, 5) == spark.createDataFrame([("5-1-2021",)], "d string").transform(
        ops.parse_dates, ["d"], REPORT_DATE_FORMATS
    ).first().d
