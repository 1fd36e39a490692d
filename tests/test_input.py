"""Test supported input table layouts and schema validation."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rollwright.plans import feeds, live
from rollwright.sources.fleet import Fleet
from rollwright.sources.schemas import SchemaMismatch
from rollwright.sources.store import Store
from tests.brute_force import JOBS as EXPECTED
from tests.support.tables import append_table_file, assert_same_rows


def test_schema_error_lists_missing_columns_and_type_mismatches(spark, tmp_path):
    pq.write_table(
        pa.table({"host_id": ["1"], "command": ["apt"]}),
        tmp_path / "host_commands.parquet",
    )
    with pytest.raises(
        SchemaMismatch, match="host_id is string, expected bigint; path is missing"
    ):
        Fleet(spark, tmp_path).host_commands.count()
    with pytest.raises(SchemaMismatch):
        Fleet(spark, tmp_path).stream("host_commands")


def test_stream_accepts_empty_source_directory(spark, tmp_path):
    (tmp_path / "responses.parquet").mkdir()
    assert Fleet(spark, tmp_path).stream("responses").isStreaming


def test_reads_table_partitioned_by_declared_and_undeclared_columns(
    spark, odd, tmp_path
):
    responses_df = Fleet(spark, odd.data_dir).responses.where(
        "startswith(project, 'a')"
    )
    with_status_df = responses_df.selectExpr("*", "response_id % 2 AS status")
    with_status_df.write.parquet(
        f"{tmp_path}/responses.parquet", partitionBy=["status", "project"]
    )
    for job in (feeds.extract_releases, live.stream_latest_release):
        assert_same_rows(
            job(spark, tmp_path),
            [row for row in EXPECTED[job.__name__](odd) if row.project[0] == "a"],
        )


def test_backlog_is_split_into_size_limited_micro_batches(
    spark, odd, tmp_path, configure
):
    configure({"spark.rollwright.maxBytesPerBatch": "1"})
    assert_same_rows(
        live.stream_feed_health(spark, odd.data_dir, tmp_path),
        EXPECTED["stream_feed_health"](odd),
    )
    assert Store(spark, tmp_path, "stream_feed_health").snapshot().version == 2


def test_new_file_with_old_modification_time_is_not_skipped(spark, odd, tmp_path):
    rows = [vars(row) for row in odd.responses]
    append_table_file(tmp_path, "responses", rows[:10])
    live.stream_latest_release(spark, tmp_path, tmp_path / "out")
    os.utime(append_table_file(tmp_path, "responses", rows[10:]), (86_400, 86_400))
    resumed_df = live.stream_latest_release(spark, tmp_path, tmp_path / "out")
    assert_same_rows(resumed_df, EXPECTED["stream_latest_release"](odd))
