"""Each job with a DuckDB statement in ``plans/sql`` returns the same rows as that statement."""

import os

import pytest

from cinerank.plans import jobs
from cinerank.plans.sql import duckdb_statements
from oracle import assert_same_rows, duckdb_result

STATEMENTS = duckdb_statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("scale", ["sf0.01"])
def test_job_matches_its_sql_statement(spark, data_root, name, scale):
    tables_dir = os.path.join(data_root, scale)
    got = getattr(jobs, name)(spark, tables_dir).toPandas()
    want = duckdb_result(tables_dir, STATEMENTS[name])
    assert_same_rows(got, want, label=name)
