"""Tests that streaming output is independent of arrival order, micro-batch boundaries, restarts and replays."""

from __future__ import annotations

import random
import re
import shutil
from itertools import product

import pytest
from pyspark.errors import StreamingQueryException

from rollwright.cli import JOBS
from rollwright.plans import live
from rollwright.sources.fleet import Fleet
from rollwright.sources.store import Store
from rollwright.streaming import downloads, runs
from tests import brute_force
from tests.support.odd_fleet import generate_edge_case_fleet
from tests.support.tables import (
    append_table_file,
    assert_same_rows,
    timestamp_at,
    write_fleet,
)

STREAMING_JOB_SOURCES = {
    "release_feed_ingest": ["responses"],
    "stream_latest_release": ["responses"],
    "stream_feed_health": ["responses"],
    "installed_version_upsert": ["version_reports"],
    "host_version_history": ["version_reports"],
    "stream_outdated_hosts": ["version_reports"],
    "stream_verify_downloads": ["artifacts", "digest_texts"],
    "stream_unfinished_restarts": ["run_lines"],
    "stream_run_sessions": ["installer_runs"],
}


def get_expected_side_output(job_name, tables):
    """Return a job's side table name, columns to compare and expected rows, or None if there is none to check."""
    if job_name == "release_feed_ingest":
        raw_by_id = {row.response_id: row.raw for row in tables.responses}
        parsed_responses = brute_force.JOBS["extract_releases"](tables)
        rows = [
            (row.response_id, row.reject_reason, raw_by_id[row.response_id])
            for row in parsed_responses
            if row.reject_reason
        ]
        return "quarantine", ["response_id", "reject_reason", "raw"], rows
    if job_name == "stream_feed_health":
        late_responses = [
            row
            for row in tables.responses
            if (row.received_at - row.fetched_at).total_seconds() > 86_400
        ]
        return (
            "late",
            ["response_id", "raw"],
            [(row.response_id, row.raw) for row in late_responses],
        )
    if job_name == "installed_version_upsert":
        parsed_reports = brute_force.JOBS["parse_version_reports"](tables)
        return (
            "quarantine",
            ["report_id"],
            [(row.report_id,) for row in parsed_reports if row.state == "unreadable"],
        )
    return None


def second_commit(folder, _):
    """Return the second batch's commit log files. Omitting them from a checkpoint copy makes Spark replay the batch."""
    return ["1", ".1.crc"] if folder.endswith("commits") else []


def run_in_three_batches(spark, folder, job_name):
    """Run a job three times, appending a third of its shuffled input each time and replaying a batch on the last run."""
    tables = generate_edge_case_fleet(seed=2)
    rng = random.Random(job_name)
    shuffled_sources = {
        table: rng.sample(tables[table], len(tables[table]))
        for table in STREAMING_JOB_SOURCES[job_name]
    }
    data_dir = write_fleet(
        folder / "in", **{**tables, **dict.fromkeys(shuffled_sources, [])}
    )
    out_dir = folder / "out"
    for batch_index in range(3):
        for table, rows in shuffled_sources.items():
            append_table_file(folder / "in", table, rows[batch_index::3])
        if batch_index == 2:
            out_dir = shutil.copytree(
                out_dir, folder / "interrupted", ignore=second_commit
            )
        result_df = JOBS[job_name](spark, data_dir, out_dir)
    return data_dir, out_dir, result_df


@pytest.fixture(scope="module")
def deliveries(spark, run_ahead, tmp_path_factory):
    root = tmp_path_factory.mktemp("deliveries")
    return run_ahead(
        lambda job_name: run_in_three_batches(spark, root / job_name, job_name)
    )


@pytest.mark.parametrize("name", STREAMING_JOB_SOURCES)
def test_out_of_order_input_matches_brute_force_across_restarts_and_replay(
    spark, deliveries, name
):
    data_dir, out_dir, result_df = deliveries[name].result()
    input_tables = brute_force.Tables(data_dir)
    assert_same_rows(result_df, brute_force.JOBS[name](input_tables))
    if side_output := get_expected_side_output(name, input_tables):
        table, columns, rows = side_output
        assert_same_rows(Store(spark, out_dir, name).read(table).select(columns), rows)


def test_restart_after_mid_backlog_failure_does_not_double_count(
    spark, odd, tmp_path, monkeypatch
):
    original_publish = Store._publish

    def fail_on_second_batch(store, draft):
        if draft.version == 2:
            raise OSError("made-up outage")
        original_publish(store, draft)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up outage"
    ):
        patch.setattr(Store, "_publish", fail_on_second_batch)
        live.release_feed_ingest(spark, odd.data_dir, tmp_path)
    store = Store(spark, tmp_path, "release_feed_ingest")
    assert store.snapshot().version == 1
    resumed_df = live.release_feed_ingest(spark, odd.data_dir, tmp_path)
    assert_same_rows(resumed_df, brute_force.JOBS["release_feed_ingest"](odd))
    version = store.snapshot().version
    live.release_feed_ingest(spark, odd.data_dir, tmp_path)
    assert store.snapshot().version == version


def test_late_reports_split_and_merge_validity_intervals(spark, tmp_path):
    def ingest_reports(*reports):
        common_fields = {
            "host_id": 1,
            "project": "agent",
            "received_at": timestamp_at(days=9),
        }
        rows = [
            {
                **common_fields,
                "report_id": n,
                "reported_at": timestamp_at(days=day),
                "old_output": output,
            }
            for n, day, output in reports
        ]
        append_table_file(tmp_path, "version_reports", rows)
        return live.host_version_history(spark, tmp_path, tmp_path / "out").drop(
            "host_id", "project"
        )

    assert_same_rows(
        ingest_reports((1, 1, "Agent 5"), (2, 2, "Agent 5"), (3, 4, "Agent 5")),
        [(timestamp_at(days=1), None, "v5", 3)],
    )
    split_intervals = [
        (timestamp_at(days=1), timestamp_at(days=3), "v5", 2),
        (timestamp_at(days=3), timestamp_at(days=4), None, 1),
        (timestamp_at(days=4), None, "v5", 1),
    ]
    assert_same_rows(ingest_reports((4, 3, None)), split_intervals)
    assert_same_rows(
        ingest_reports((5, 3, "Agent 5")), [(timestamp_at(days=1), None, "v5", 4)]
    )


def test_late_run_merges_two_sessions_in_active_query(spark, tmp_path):
    def append_runs(*minutes):
        rows = [
            {
                "run_id": n,
                "host_id": 1,
                "started_at": timestamp_at(minutes=n),
                "received_at": timestamp_at(days=1),
            }
            for n in minutes
        ]
        append_table_file(tmp_path, "installer_runs", rows)

    append_runs(0, 60)
    store = Store(spark, tmp_path, "sessions")
    query = runs.track_sessions(
        Fleet(spark, tmp_path).stream("installer_runs"), store, every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert_same_rows(
            store.read("sessions").select("session_start", "n_runs"),
            [(timestamp_at(), 1), (timestamp_at(minutes=60), 1)],
        )
        append_runs(30)
        # The first call may return after a source poll that started before the new file was written.
        query.processAllAvailable()
        query.processAllAvailable()
        assert_same_rows(
            store.read("sessions").select("session_start", "n_runs"),
            [(timestamp_at(), 3)],
        )
    finally:
        query.stop()


def generate_weekly_history(job_name, n_weeks):
    """Yield synthetic weekly rows for 20 hosts, each closing the interval opened by the previous week's row."""
    for week, host_id in product(range(-n_weeks, 1), range(20)):
        record_id = week * 20 + host_id
        event_time = timestamp_at(weeks=week)
        if job_name == "stream_verify_downloads":
            yield {
                "artifact_id": record_id,
                "url": "a.zip",
                "fetched_at": event_time,
                "content": b"x",
            }
        elif job_name == "stream_run_sessions":
            yield {
                "run_id": record_id,
                "host_id": host_id,
                "started_at": event_time,
                "received_at": timestamp_at(),
            }
        else:
            report = {
                "report_id": record_id,
                "host_id": host_id,
                "project": "agent",
                "old_output": f"Agent {week % 2}",
            }
            yield {**report, "reported_at": event_time, "received_at": timestamp_at()}


def count_scanned_rows(spark, action):
    """Run the action and return the number of rows output by Parquet scans, according to Spark SQL metrics."""
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    status_store = spark._jsparkSession.sharedState().statusStore()
    drain_listener_bus = spark._jsc.sc().listenerBus().waitUntilEmpty
    drain_listener_bus()
    first_execution_id = status_store.executionsList().last().executionId() + 1
    action()
    drain_listener_bus()
    n_rows = 0
    for execution_id in range(
        first_execution_id, status_store.executionsList().last().executionId() + 1
    ):
        metric_values = dict(
            re.findall(
                r"(\d+) -> ([\d,]+)",
                status_store.executionMetrics(execution_id).mkString(" "),
            )
        )
        scans = [
            node
            for node in as_list(status_store.planGraph(execution_id).allNodes())
            if "Scan parquet" in node.name()
        ]
        row_metrics = [
            metric
            for scan in scans
            for metric in as_list(scan.metrics())
            if metric.name() == "number of output rows"
        ]
        n_rows += sum(
            int(metric_values.get(str(metric.accumulatorId()), "0").replace(",", ""))
            for metric in row_metrics
        )
    return n_rows


@pytest.mark.parametrize(
    "job", ["host_version_history", "stream_run_sessions", "stream_verify_downloads"]
)
def test_incremental_scan_does_not_grow_with_history_size(spark, tmp_path, job):
    def measure_incremental_scan(n_weeks):
        folder = tmp_path / str(n_weeks)
        table = STREAMING_JOB_SOURCES[job][0]
        rows = list(generate_weekly_history(job, n_weeks))
        JOBS[job](spark, write_fleet(folder, **{table: rows}), folder)
        new_row = {
            column: timestamp_at(weeks=4) if column.endswith("_at") else value
            for column, value in rows[-1].items()
        }
        append_table_file(folder, table, [new_row | {next(iter(new_row)): 1000}])
        return count_scanned_rows(spark, lambda: JOBS[job](spark, folder, folder))

    assert 0 < measure_incremental_scan(30) <= measure_incremental_scan(3)


def test_results_stay_pending_until_event_time_passes_timeout(spark, tmp_path):
    def ingest_events(record_id, **offset):
        append_table_file(
            tmp_path,
            "artifacts",
            [
                {
                    "artifact_id": record_id,
                    "url": "a",
                    "fetched_at": timestamp_at(**offset),
                    "content": b"x",
                }
            ],
        )
        stop_event = {
            "run_id": record_id,
            "line_no": 1,
            "logged_at": timestamp_at(**offset),
            "line": "info: service stopped",
        }
        append_table_file(tmp_path, "run_lines", [stop_event])
        live.stream_verify_downloads(spark, tmp_path, tmp_path)
        live.stream_unfinished_restarts(spark, tmp_path, tmp_path)

    upload = {"artifact_id": 9, "fetched_at": timestamp_at()}
    write_fleet(
        tmp_path, artifacts=[upload], digest_texts=[{**upload, "digest_text": ""}]
    )
    ingest_events(1)
    ingest_events(2, hours=1)
    verification_store = Store(spark, tmp_path, "stream_verify_downloads")
    alert_store = Store(spark, tmp_path, "stream_unfinished_restarts")
    assert_same_rows(
        downloads.get_current_results(verification_store).select(
            "artifact_id", "pending"
        ),
        [(1, False), (2, True)],
    )
    assert_same_rows(
        runs.get_current_alerts(alert_store).select("run_id", "pending"),
        [(1, False), (2, True)],
    )
    assert_same_rows(
        verification_store.read("waiting").select("artifact_id"), [(1,), (2,)]
    )
