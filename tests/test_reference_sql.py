"""Each job against its reference SQL, evaluated by DuckDB over the same
tables, on the regular test data and on the copy with odd rows (NULLs,
repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck_for, duck_records, spark_records
from epispark import catalog
from epispark.plans.reference_sql import REFERENCE_SQL

# The mean of rounded rates may differ by 0.01 on an exact half tie, since
# the two engines add the cell rates in different orders.
SLACK = {"condition_summary": {"mean_rate_100k": 0.0100001}}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    _check(spark, odd_dir, name)


def _check(spark, data_dir, name):
    con = duck_for(data_dir)
    expected, cols = duck_records(con, REFERENCE_SQL[name])
    df = getattr(catalog, name)(spark, data_dir)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    assert_same_rows(spark_records(df), expected, cols, float_slack=SLACK.get(name))
