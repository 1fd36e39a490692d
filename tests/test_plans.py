"""Test the jobs' physical plans when no table is small enough to broadcast."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from rollwright.cli import JOBS

# These jobs exist to store file contents or raw responses, so they are allowed to shuffle those payloads.
PAYLOAD_SHUFFLE_JOBS = {
    "host_snapshot_load",
    "release_feed_ingest",
    "stream_feed_health",
}


@pytest.fixture
def operators_of(spark, empty, configure, monkeypatch):
    """Return a function that runs a job and lists the physical operator descriptions for its result and writes."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "10000",
        }
    )
    plans, write_parquet = [], DataFrameWriter.parquet

    def capture_plan(df):
        plans.append(
            spark._jvm.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "formatted"
            )
        )

    def capture_plan_and_write(writer, *args, **options):
        capture_plan(writer._df)
        write_parquet(writer, *args, **options)

    def get_job_operators(name, tables=empty):
        capture_plan(JOBS[name](spark, tables.data_dir))
        return [
            operator
            for plan in plans
            for operator in re.findall(r"^\(\d+\) (.+?)\n\n", plan, re.M | re.S)
        ]

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return get_job_operators


def filter_operators(operators, *operator_types):
    return [operator for operator in operators if operator.split()[0] in operator_types]


def find_table_scans(operators, table):
    return [
        scan
        for scan in filter_operators(operators, "Scan")
        if f"/{table}.parquet" in scan
    ]


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_unscalable_operators(operators_of, name):
    operators = operators_of(name)
    assert filter_operators(operators, "Scan")
    assert not filter_operators(
        operators, "CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"
    )
    for broadcast in filter_operators(operators, "BroadcastExchange"):
        assert re.search(
            r"Input \[2\]: \[_word#\w+, _set#\w+\]", broadcast
        ), "only the bounded filter is broadcast"
    for window in filter_operators(operators, "Window"):
        assert not re.search(
            r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)", window
        )
    if name not in PAYLOAD_SHUFFLE_JOBS:
        for exchange in filter_operators(operators, "Exchange"):
            assert not re.search(r"\b(content|raw)#", exchange)


@pytest.mark.parametrize(
    "job", ["daily_version_adoption", "forecast_rollout_completion"]
)
def test_daily_curves_use_sort_merge_join_even_for_small_inputs(
    operators_of, odd, configure, job
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10MB"})
    operators = operators_of(job, odd)
    assert not filter_operators(operators, "BroadcastExchange", "ShuffledHashJoin")
    assert filter_operators(operators, "SortMergeJoin")


def test_rollout_scans_each_large_input_once(operators_of):
    operators = operators_of("rollout_plan")
    for table in ("hosts", "fact_lines", "host_commands", "responses", "digest_texts"):
        assert len(find_table_scans(operators, table)) == 1
    assert sorted(
        "content:binary" in scan for scan in find_table_scans(operators, "artifacts")
    ) == [False, True]
    assert len(filter_operators(operators, "ArrowEvalPython")) == 1


@pytest.mark.parametrize(
    "name",
    ["fleet_removal", "reconcile_files", "service_restart_plan", "fleet_update_report"],
)
def test_chained_operators_do_not_rescan_inputs(operators_of, name):
    operators = operators_of(name)
    for table in (
        "fact_lines",
        "host_commands",
        "unit_lines",
        "observed_files",
        "responses",
    ):
        assert len(find_table_scans(operators, table)) <= 1


@pytest.mark.parametrize("job", ["verified_mirror_publish", "mirror_retention"])
def test_archives_are_copied_without_shuffling_content(operators_of, odd, job):
    operators = operators_of(job, odd)
    assert any(
        "content#" in join for join in filter_operators(operators, "BroadcastHashJoin")
    )
    assert not any(
        "content#" in exchange
        for exchange in filter_operators(operators, "Exchange", "BroadcastExchange")
    )


def test_download_demand_scans_archive_content_once(operators_of):
    assert (
        sum(
            "content:binary" in scan
            for scan in find_table_scans(
                operators_of("site_download_demand"), "artifacts"
            )
        )
        == 1
    )


def test_scans_use_predicate_pushdown_and_column_pruning(operators_of):
    operators = operators_of("host_gate")
    (facts_scan,), (commands_scan,) = find_table_scans(
        operators, "fact_lines"
    ), find_table_scans(operators, "host_commands")
    assert (
        "In(source, [cgroup,cpuinfo,init])" in facts_scan
        and "line_no" not in facts_scan
    )
    assert (
        "EqualTo(command,apt)" in commands_scan and "path:string" not in commands_scan
    )


def test_filter_on_validation_result_does_not_reparse_responses(operators_of):
    assert "".join(operators_of("resolve_target")).count("regexp_extract_all(") == 1
