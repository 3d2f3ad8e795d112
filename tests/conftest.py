"""Shared fixtures: one local Spark session, the test-data folders and a
DuckDB connection over the same Parquet tables."""

from __future__ import annotations

import math
import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

TABLES = ("discharge_raw", "registry_raw", "population")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    from epispark.session import build_session

    session = build_session(
        "local[*]",
        app_name="epispark-tests",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": tempfile.mkdtemp(prefix="epispark-test-ckpt-"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.1")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path


def duck_for(data_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple, str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)


def rows_of(records, columns):
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=_sort_key)


def assert_same_rows(actual, expected, columns, rel=1e-9, abs_tol=1e-9, float_slack=None):
    """Compare two row lists as multisets; floats within tolerance.

    ``float_slack`` maps a column to an absolute tolerance for that column.
    """
    float_slack = float_slack or {}
    a = rows_of(actual, columns)
    e = rows_of(expected, columns)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, x, y in zip(columns, ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"row {i} column {c}: {x!r} vs {y!r}\n{ra}\n{re_}"
                else:
                    tol = float_slack.get(c, abs_tol)
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=tol), (
                        f"row {i} column {c}: {x!r} vs {y!r}\n{ra}\n{re_}"
                    )
            else:
                assert x == y, f"row {i} column {c}: {x!r} vs {y!r}\n{ra}\n{re_}"


def spark_records(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def duck_records(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()], cols


DISCHARGE_DEFAULTS = {
    "record_seq": 1,
    "received_at": None,
    "mrn": "MRN0000000001",
    "admit_date": "2021-01-01",
    "discharge_date": "2021-01-04",
    "los_days": "3",
    "primary_dx_icd10": "J18.9",
    "secondary_dx_icd10": None,
    "patient_age": "40",
    "patient_sex": "Male",
    "patient_zip": "02680",
    "facility_id": "FAC0001",
    "county_fips": "01003",
}

REGISTRY_DEFAULTS = {
    "case_id": "CASE00000000001",
    "received_at": None,
    "report_date": "2021-01-05",
    "condition_name": "Salmonella",
    "icd10_code": "A02.0",
    "patient_age": "30",
    "patient_sex": "Female",
    "county_fips": "01003",
    "outbreak_id": None,
    "hospitalized": "No",
    "died": "No",
    "source_lab": "State Lab",
}

POPULATION_DEFAULTS = {
    "county_fips": "01003",
    "year": 2021,
    "population_total": 100000,
    "population_male": 49000,
    "population_female": 51000,
    "population_under18": 20000,
    "population_65plus": 15000,
    "data_source": "estimates",
}


def make_rows(spark, schema, defaults, rows):
    """A DataFrame of ``rows`` (dicts overriding ``defaults``)."""
    import datetime as dt

    full = []
    for i, r in enumerate(rows):
        row = {**defaults, **r}
        if "received_at" in row and row["received_at"] is None:
            row["received_at"] = dt.datetime(2021, 1, 10, 12, 0, 0) + dt.timedelta(hours=i)
        full.append(tuple(row[f.name] for f in schema.fields))
    return spark.createDataFrame(full, schema)


def discharges(spark, rows):
    from epispark.sources.schemas import DISCHARGE_RAW

    return make_rows(spark, DISCHARGE_RAW, DISCHARGE_DEFAULTS, rows)


def reports(spark, rows):
    from epispark.sources.schemas import REGISTRY_RAW

    return make_rows(spark, REGISTRY_RAW, REGISTRY_DEFAULTS, rows)


def population(spark, rows):
    from epispark.sources.schemas import POPULATION

    return make_rows(spark, POPULATION, POPULATION_DEFAULTS, rows)
