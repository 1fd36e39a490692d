"""Check that sketches and samples stay within their documented bounds."""

from __future__ import annotations

import random
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta

import pytest

from rollwright.operators import reports, rollout
from rollwright.plans import activity, installs, versions
from rollwright.sources.store import Store
from tests import brute_force
from tests.brute_force.base import group_by
from tests.brute_force.hosts import get_host_build
from tests.support.tables import timestamp_at, collect_rows, write_fleet


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Generate high-cardinality data with more distinct values than the sketches can represent exactly."""
    rng, row_ids = random.Random(1), range(120_000)

    def make_word():
        return "".join(rng.choices("abcdefgh", k=rng.choice([1, 2, 8, 8])))

    base_report = {"project": "agent", "old_output": "Agent 5"}
    base_attempt = {"url": "a.zip", "attempt_no": 1, "http_status": 200}
    data_dir = write_fleet(
        tmp_path_factory.mktemp("crowded"),
        n_files=4,
        version_reports=[
            {
                **base_report,
                "report_id": n,
                "host_id": rng.randrange(90_000),
                "reported_at": timestamp_at(days=n % 9),
            }
            for n in row_ids
        ],
        run_lines=[
            {"run_id": n, "line_no": 1, "line": f"error: {make_word()} {n}"}
            for n in row_ids
        ],
        transfers=[
            {**base_attempt, "run_id": n, "duration_ms": int(rng.lognormvariate(9, 1))}
            for n in row_ids
        ],
    )
    return brute_force.Tables(data_dir)


@pytest.fixture(params=["odd", "crowded"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_active_host_estimates_are_within_tolerance(spark, tables, tmp_path):
    installed_reports = [
        row
        for row in brute_force.JOBS["parse_version_reports"](tables)
        if row.state == "installed"
    ]
    daily_reports = group_by(
        installed_reports, lambda row: (row.project, row.reported_at.date())
    )

    def get_expected_host_count(project, last_day, n_days):
        host_ids = {
            row.host_id
            for days_back in range(n_days)
            for row in daily_reports.get((project, last_day - timedelta(days_back)), [])
        }
        return pytest.approx(len(host_ids), rel=0.05, abs=2)

    actual = {
        row[:2]: row[2:]
        for row in collect_rows(
            versions.approx_active_hosts(spark, tables.data_dir, tmp_path)
        )
    }
    assert actual == {
        key: (get_expected_host_count(*key, 1), get_expected_host_count(*key, 7))
        for key in daily_reports
    }
    sketches_df = Store(spark, tmp_path, "approx_active_hosts").read("sketches")
    range_estimates = dict(
        collect_rows(
            reports.estimate_active_hosts_between(
                sketches_df, date(2025, 3, 2), date(2025, 3, 16)
            )
        )
    )
    assert range_estimates["agent"] == get_expected_host_count(
        "agent", date(2025, 3, 16), 15
    )


def test_transfer_quantiles_are_within_rank_tolerance(spark, tables):
    def get_group_key(row):
        kind = (
            "archive"
            if row.url.endswith(".zip")
            else "digest" if row.url.endswith(".dgst") else "feed"
        )
        return row.proxy or "direct", kind

    timed_transfers = [
        row
        for row in tables.transfers
        if 200 <= (row.http_status or 0) <= 299 and row.duration_ms is not None
    ]
    groups = group_by(timed_transfers, get_group_key)
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(
            activity.approx_transfer_quantiles(spark, tables.data_dir)
        )
    }
    assert actual.keys() == groups.keys()
    for key, (n, *estimates) in actual.items():
        durations = sorted(row.duration_ms for row in groups[key])
        assert n == len(durations) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = bisect_left(durations, estimate) + 1
            max_rank = bisect_right(durations, estimate)
            tolerance = 0.005 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * n <= max_rank + tolerance
            )


def test_frequent_error_estimates_are_within_tolerance(spark, tables):
    error_lines = [
        row.line for row in tables.run_lines if (row.line or "").startswith("error: ")
    ]
    exact_counts, n = Counter(
        re.sub("[0-9]+", "#", line.removeprefix("error: ")) for line in error_lines
    ), len(error_lines)
    actual = collect_rows(activity.approx_frequent_errors(spark, tables.data_dir))
    assert {row[0] for row in actual} >= {
        message for message, count in exact_counts.items() if count >= 0.01 * n
    }
    for message, estimate, n_errors in actual:
        assert (
            n_errors == n
            and exact_counts[message] >= 0.005 * n
            and abs(estimate - exact_counts[message]) <= 0.005 * n
        )


def test_canary_sample_selects_five_percent_of_installs_per_stratum(spark, odd):
    eligible_hosts = [host for host, _ in brute_force.installs.installs(odd)]
    strata = group_by(
        eligible_hosts, lambda host: (host.project, get_host_build(odd, host))
    )
    samples = group_by(
        collect_rows(installs.canary_sample(spark, odd.data_dir)), lambda row: row[1:3]
    )
    assert samples.keys() == strata.keys()
    for key, hosts in strata.items():
        sampled_ids = {row[0] for row in samples[key]}
        assert len(sampled_ids) == len(samples[key]) == -(-len(hosts) // 20)
        assert sampled_ids <= {host.host_id for host in hosts} and {
            row[3] for row in samples[key]
        } == {len(hosts)}


def test_canary_sample_is_uniform_and_deterministic(spark):
    plan_df = spark.range(10_001).selectExpr(
        "id AS host_id", "'a' AS project", "'64' AS build", "'install' AS outcome"
    )
    sampled_ids = {row[0] for row in collect_rows(rollout.sample_canaries(plan_df))}
    assert (
        len(sampled_ids) == 501
        and 0.4 < sum(host_id < 5000 for host_id in sampled_ids) / 501 < 0.6
    )
    assert sampled_ids == {
        row[0] for row in collect_rows(rollout.sample_canaries(plan_df.repartition(7)))
    }
    assert sampled_ids != {
        row[0] for row in collect_rows(rollout.sample_canaries(plan_df, seed=1))
    }
