"""Each job with a reference statement returns exactly what the statement returns."""

import os

import pytest

from candlewick import jobs
from candlewick.reference_sql import reference_sql
from tests.frames import assert_same_rows, run_duckdb

STATEMENTS = reference_sql()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference_sql(spark, sf001, name):
    actual = getattr(jobs, name)(spark, sf001).toPandas()
    expected = run_duckdb(STATEMENTS[name], sf001)
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference_sql_on_odd_rows(spark, name):
    # a small copy of the tables with nulls, repeated rows and repeated keys
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    actual = getattr(jobs, name)(spark, odd).toPandas()
    expected = run_duckdb(STATEMENTS[name], odd)
    assert_same_rows(actual, expected)
