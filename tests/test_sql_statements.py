"""Tests that each job with a reference SQL statement matches that statement's result on a second engine."""

import pytest

from tests.comparison import assert_matches_sql
from tickpane.catalog import jobs
from tickpane.sql import load_statements

JOBS = jobs()


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", load_statements())
def test_job_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(JOBS[name](spark, data_dir), name, data_dir)
