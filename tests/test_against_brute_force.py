"""Check every job with an exact result against its brute-force Python reference on the edge-case fleet."""

from __future__ import annotations

import pytest

from rollwright.cli import JOBS
from tests import brute_force
from tests.support.tables import assert_same_rows, collect_columns_and_rows


@pytest.fixture(scope="module")
def results(spark, run_ahead, odd):
    return run_ahead(
        lambda name: collect_columns_and_rows(JOBS[name](spark, odd.data_dir))
    )


@pytest.mark.parametrize("name", sorted(brute_force.JOBS))
def test_job_matches_brute_force_on_edge_cases(results, odd, name):
    reference_job = brute_force.JOBS[name]
    assert reference_job(
        odd
    ), "the made-up fleet should give every job something to report"
    columns, rows = results[name].result()
    assert columns == reference_job.columns
    assert_same_rows(rows, reference_job(odd))
