"""Test jobs on synthetic cloned hosts that share an ID and emit many runs, lines and reports with tied timestamps."""

from __future__ import annotations

import random

import pytest

from rollwright.plans import activity
from tests import brute_force
from tests.support.tables import BASE_TIME, assert_same_rows, timestamp_at, write_fleet


@pytest.fixture(autouse=True)
def many_blocks(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_ledger_tracks_directory_removals_with_tied_timestamps(spark, tmp_path):
    rng = random.Random(1)

    def make_log_line():
        path = "/" + "/".join(
            rng.choices(["a", "ab", "a ", ""], k=rng.choice([1, 2, 3, 3, 4, 4]))
        )
        return (
            rng.choice(
                ["installed: ", "installed: ", "removed: ", "Removed: ", "removed:  "]
            )
            + path
        )

    lines = [
        dict(
            run_id=n % 9,
            line_no=n,
            host_id=rng.randrange(4),
            logged_at=timestamp_at(seconds=rng.randrange(30)),
            line=make_log_line(),
        )
        for n in range(900)
    ]
    observed_files = [
        dict(host_id=n % 3, path="/" + make_log_line().partition("/")[2], kind="file")
        for n in range(200)
    ]
    tables = brute_force.Tables(
        write_fleet(
            tmp_path / "in", run_lines=lines + lines[::7], observed_files=observed_files
        )
    )
    expected = brute_force.JOBS["installed_file_ledger"](tables)
    assert {row.finding for row in expected} == {
        "unscanned",
        "present",
        "vanished",
        "reappeared",
        "removed",
    }
    for _ in ("first run", "rerun"):
        assert_same_rows(
            activity.installed_file_ledger(
                spark, tables.data_dir, str(tmp_path / "out")
            ),
            expected,
        )


def test_change_attribution_handles_long_killed_and_negative_duration_runs(
    spark, tmp_path
):
    rng = random.Random(2)
    common_fields = dict(project="agent", received_at=BASE_TIME)
    outputs = ["Agent 1", "Agent 2", "Agent 3", "crash", None]
    log_messages = [
        "info: now at v1",
        "info: now at v2",
        "info: now at 3",
        "info: now at ",
        "info: uninstalled",
        None,
    ]
    reports, runs, lines = [], [], []
    for n in range(600):
        reported_at = timestamp_at(seconds=rng.randrange(400))
        reports.append(
            dict(
                report_id=n,
                host_id=n % 3,
                reported_at=reported_at,
                new_output=rng.choice(outputs),
                **common_fields,
            )
        )
    for n in range(150):
        start = rng.randrange(-20, 420)
        duration = rng.choice([None, -9, -1, 0, 1, 5, 40, 300])
        timestamps = dict(
            started_at=timestamp_at(seconds=start),
            ended_at=(
                None if duration is None else timestamp_at(seconds=start + duration)
            ),
        )
        runs.append(
            dict(
                run_id=n,
                host_id=n % 2,
                exit_code=rng.choice([0, 0, 1, None]),
                **timestamps,
                **common_fields,
            )
        )
        lines += [
            dict(run_id=n, line_no=line_no, line=rng.choice(log_messages))
            for line_no in range(rng.randrange(3))
        ]
    data_dir = write_fleet(
        tmp_path,
        version_reports=reports,
        installer_runs=runs + runs[::5],
        run_lines=lines * 2,
    )
    expected = brute_force.JOBS["version_change_attribution"](
        brute_force.Tables(data_dir)
    )
    assert {row.cause for row in expected} == {"installer", "unconfirmed", "outside"}
    assert_same_rows(activity.version_change_attribution(spark, data_dir), expected)
