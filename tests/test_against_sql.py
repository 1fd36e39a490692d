"""Check jobs on the sample tables against their SQL queries, or a Python reference if not expressible in SQL."""

from __future__ import annotations

import duckdb
import pytest

from rollwright.cli import JOBS
from rollwright.plans import sql
from rollwright.sources.schemas import SCHEMAS
from tests import brute_force
from tests.support.tables import assert_same_rows, collect_columns_and_rows

JOBS_WITH_SQL = sorted(JOBS.keys() & set(sql.names()))


@pytest.fixture(scope="module")
def database(sample):
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{sample.data_dir}/{table_name}.parquet'"
            )
        yield connection


@pytest.fixture(scope="module")
def results(spark, run_ahead, sample):
    return run_ahead(
        lambda name: collect_columns_and_rows(JOBS[name](spark, sample.data_dir))
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_query(results, database, name):
    expected = database.sql(sql.build_query(name))
    columns, rows = results[name].result()
    assert columns == expected.columns
    assert_same_rows(rows, expected.fetchall())


@pytest.mark.parametrize("name", sorted(brute_force.JOBS.keys() - JOBS_WITH_SQL))
def test_job_without_sql_matches_brute_force(results, sample, name):
    _, rows = results[name].result()
    assert_same_rows(rows, brute_force.JOBS[name](sample))
