"""Check that every job handles empty input tables."""

from __future__ import annotations

import pytest

from rollwright.cli import JOBS
from tests import brute_force
from tests.support.tables import assert_same_rows, collect_columns_and_rows


@pytest.fixture(scope="module")
def results(spark, run_ahead, empty):
    return run_ahead(
        lambda name: collect_columns_and_rows(JOBS[name](spark, empty.data_dir))
    )


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_handles_empty_tables(results, empty, name):
    _, rows = results[name].result()
    assert_same_rows(
        rows, brute_force.JOBS[name](empty) if name in brute_force.JOBS else []
    )
