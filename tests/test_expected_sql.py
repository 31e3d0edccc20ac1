"""Every job with an SQL statement of its result returns the same rows as DuckDB does."""

import os

import pytest

from compare import diff, duck, duck_rows, spark_rows
from evotrace.catalog import JOBS
from evotrace.plans.expected_sql import BY_JOB, BY_STREAM_JOB

SCALES = ("sf0.001", "odd")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_job_matches_expected_sql(spark, data_dir, scale, name):
    tables = os.path.join(data_dir, scale)
    got, columns = spark_rows(JOBS[name](spark, tables))
    want = duck_rows(duck(tables), BY_JOB[name], columns)
    problem = diff(got, want)
    assert problem is None, f"{name} at {scale}: {problem}"


@pytest.mark.parametrize("name", sorted(BY_STREAM_JOB))
def test_stream_job_ends_equal_to_its_sql(spark, data_dir, name):
    tables = os.path.join(data_dir, "sf0.001")
    got, columns = spark_rows(JOBS[name](spark, tables))
    want = duck_rows(duck(tables), BY_STREAM_JOB[name], columns)
    problem = diff(got, want)
    assert problem is None, f"{name}: {problem}"
