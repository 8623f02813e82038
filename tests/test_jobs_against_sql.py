"""Test that every job with a DuckDB reference query returns the same rows as that query."""

import re

import pytest

from fabpulse.plans.catalog import discover_jobs
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    get_physical_plan,
)
from tests.odd_tables import write_tables

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if job.sql]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    result = JOBS[name].run(spark, sample_dir)
    assert_matches_sql(result, JOBS[name].sql, sample_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, odd_dir, name):
    assert_matches_sql(JOBS[name].run(spark, odd_dir), JOBS[name].sql, odd_dir)


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(spark, tmp_path, name):
    write_tables(tmp_path)
    rows = JOBS[name].run(spark, str(tmp_path)).collect()
    if name in JOBS_WITH_SQL:
        with connect_duckdb(str(tmp_path)) as connection:
            assert_rows_equal(rows, connection.sql(JOBS[name].sql).fetchall())
