"""Tests for the side tables that batch jobs write, and for the CLI."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from rollwright import cli
from rollwright.plans import activity, artifacts, hosts, installs, inventories
from rollwright.sources.copies import iter_artifact_batches
from rollwright.sources.fleet import Fleet
from rollwright.sources.schemas import SchemaMismatch
from rollwright.sources.store import Store
from tests.brute_force import JOBS as EXPECTED
from tests.brute_force.artifacts import entries_of
from tests.support.tables import (
    append_table_file,
    assert_same_rows,
    timestamp_at,
    collect_rows,
    sha256,
)


def values(rows):
    return [tuple(vars(row).values()) for row in rows]


def list_table_subdirs(store, table):
    return {
        path.name
        for path in Path(store.snapshot().location(table)).iterdir()
        if path.is_dir()
    }


def test_rollout_plan_is_partitioned_by_outcome_and_overwritten_on_rerun(
    spark, odd, sample, tmp_path
):
    installs.rollout_plan(spark, sample.data_dir, tmp_path)
    installs.rollout_plan(spark, odd.data_dir, tmp_path)
    store = Store(spark, tmp_path, "rollout_plan")
    assert_same_rows(store.read("plan"), EXPECTED["rollout_plan"](odd))
    assert {"outcome=install", "outcome=up_to_date"} <= list_table_subdirs(
        store, "plan"
    )


def test_snapshot_load_stores_valid_rows_and_quarantines_invalid_rows(
    spark, odd, tmp_path
):
    hosts.host_snapshot_load(spark, odd.data_dir, tmp_path)
    store = Store(spark, tmp_path, "host_snapshot_load")
    host_ids = {host.host_id for host in odd.hosts}
    required_columns = {
        "fact_lines": "line",
        "host_commands": "command",
        "unit_lines": "line",
        "observed_files": "path",
    }
    for table, column in required_columns.items():
        rows = getattr(odd, table)
        valid_rows = [
            row for row in rows if row.host_id in host_ids and getattr(row, column)
        ]
        unknown_host_rows = [
            (*row, "unknown_host")
            for row in values(row for row in rows if row.host_id not in host_ids)
        ]
        blank_rows = values(
            row for row in rows if row.host_id in host_ids and not getattr(row, column)
        )
        assert_same_rows(store.read(table), values(valid_rows))
        assert_same_rows(
            store.read(f"{table}_quarantine"),
            unknown_host_rows + [(*row, "no_value") for row in blank_rows],
        )


def test_snapshot_load_fails_on_missing_column(spark, tmp_path):
    pq.write_table(pa.table({"host_id": [1]}), tmp_path / "hosts.parquet")
    with pytest.raises(SchemaMismatch, match="project is missing"):
        hosts.host_snapshot_load(spark, tmp_path, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_unpack_stores_member_content_and_records_unreadable_archives(
    spark, odd, tmp_path
):
    artifacts.unpack_archives(spark, odd.data_dir, tmp_path)
    store = Store(spark, tmp_path, "unpack_archives")
    entries_by_id = {
        row.artifact_id: entries_of(odd, row.artifact_id) for row in odd.artifacts
    }
    members = [
        (artifact_id, *entry)
        for artifact_id, entries in entries_by_id.items()
        for entry in entries or []
        if entry[0][-1] != "/"
    ]
    assert_same_rows(
        store.read("members").select("artifact_id", "name", "content"), members
    )
    unreadable = [
        (artifact_id,)
        for artifact_id, entries in entries_by_id.items()
        if entries is None
    ]
    assert_same_rows(store.read("unreadable").select("artifact_id"), unreadable)


def test_mirror_stores_published_content_and_quarantines_rejected_artifacts(
    spark, odd, tmp_path
):
    artifacts.verified_mirror_publish(spark, odd.data_dir, tmp_path)
    store = Store(spark, tmp_path, "verified_mirror_publish")
    published_ids = {
        row.artifact_id for row in EXPECTED["verified_mirror_publish"](odd)
    }
    mirrored_rows = [
        (row.url, row.content)
        for row in odd.artifacts
        if row.artifact_id in published_ids
    ]
    checks = zip(odd.artifacts, EXPECTED["verify_artifacts"](odd))
    rejected_rows = [
        (row.artifact_id, check.result)
        for row, check in checks
        if row.url and check.result != "ok"
    ]
    assert_same_rows(store.read("mirror").select("url", "content"), mirrored_rows)
    assert_same_rows(
        store.read("quarantine").select("artifact_id", "result"), rejected_rows
    )


def test_mirror_publishes_from_files(spark, tmp_path):
    downloads = {
        "mon/my agent/v1": (b"old", b"old"),
        "tue/my agent/v1": (b"new", b"new"),
        "x/agent/v2": (b"a", b"b"),
    }
    for day, (subdir, (content, digest_input)) in enumerate(downloads.items()):
        folder = tmp_path / "in" / subdir
        folder.mkdir(parents=True)
        (folder / "a.zip").write_bytes(content)
        (folder / "a.zip.dgst").write_text(f"SHA256= {sha256(digest_input)}\n")
        os.utime(folder / "a.zip", (0, 1_740_787_200 + day * 86_400))
    manifest_df = artifacts.verified_mirror_publish(
        spark, tmp_path / "in", tmp_path, from_files=True
    )
    expected = [
        ("http://example.test/my agent/v1/a.zip", sha256(b"new"), 0),
        ("http://example.test/agent/v2/a.zip", None, 1),
    ]
    assert_same_rows(manifest_df.select("url", "sha256", "n_rejected"), expected)
    store = Store(spark, tmp_path, "verified_mirror_publish")
    assert_same_rows(
        store.read("mirror").select("content", "fetched_at"),
        [(b"new", timestamp_at(days=1))],
    )


def test_content_modified_after_verification_is_not_published(spark, tmp_path):
    artifacts_df = spark.read.parquet(
        str(
            append_table_file(
                tmp_path, "artifacts", [{"artifact_id": 1, "content": b"swapped"}]
            )
        )
    )
    (batch_df,) = iter_artifact_batches(
        artifacts_df,
        spark.sql(f"SELECT 1L AS artifact_id, '{sha256(b'verified')}' AS sha256"),
    )
    with pytest.raises(
        PySparkException, match="archive 1 changed after its verification"
    ):
        batch_df.collect()


def test_artifacts_are_batched_by_source_file_with_bounded_size(spark, tmp_path):
    for ids in (range(3), range(3, 6), range(6, 26), range(26, 30)):
        append_table_file(
            tmp_path,
            "artifacts",
            [{"artifact_id": n, "content": b"%d" % n} for n in ids],
        )
    requested_df = spark.range(26).selectExpr(
        "id AS artifact_id", "sha2(string(id), 256) AS sha256"
    )
    batches = [
        collect_rows(batch_df.select("artifact_id"))
        for batch_df in iter_artifact_batches(
            Fleet(spark, tmp_path).artifacts, requested_df, 10
        )
    ]
    assert len(batches) >= 3 and max(map(len, batches)) < 20
    assert_same_rows(
        [row for rows in batches for row in rows], [(n,) for n in range(26)]
    )


def test_mirror_rerun_writes_only_changed_rows(spark, tmp_path):
    def publish(*downloads):
        rows = [
            {
                "artifact_id": n,
                "url": url,
                "fetched_at": timestamp_at(days=n),
                "content": b"%d" % n,
            }
            for n, url in downloads
        ]
        append_table_file(tmp_path, "artifacts", rows)
        digests = [
            {"artifact_id": n, "digest_text": f"SHA256= {sha256(b'%d' % n)}"}
            for n, _ in downloads
        ]
        append_table_file(tmp_path, "digest_texts", digests)
        existing_files = set(tmp_path.glob("*/mirror/*/*.parquet"))
        artifacts.verified_mirror_publish(spark, tmp_path, tmp_path)
        new_files = set(tmp_path.glob("*/mirror/*/*.parquet")) - existing_files
        mirror_df = (
            Store(spark, tmp_path, "verified_mirror_publish")
            .read("mirror")
            .select("url", "content")
        )
        return sum(pq.read_metadata(file).num_rows for file in new_files), sorted(
            collect_rows(mirror_df)
        )

    assert publish((1, "a")) == (1, [("a", b"1")])
    assert publish() == (0, [("a", b"1")])
    assert publish((2, "b")) == (1, [("a", b"1"), ("b", b"2")])
    assert publish((3, "a")) == (1, [("a", b"3"), ("b", b"2")])


def test_retention_writes_a_pruned_copy(spark, odd, tmp_path):
    artifacts.mirror_retention(spark, odd.data_dir, tmp_path)
    store = Store(spark, tmp_path, "mirror_retention")
    decisions = EXPECTED["mirror_retention"](odd)
    retained_ids = {row.artifact_id for row in decisions if row.keep}
    for table in ("artifacts", "digest_texts"):
        expected = values(
            row for row in getattr(odd, table) if row.artifact_id in retained_ids
        )
        assert_same_rows(store.read(table).drop("sha256"), expected)
    assert_same_rows(store.read("dropped"), [row for row in decisions if not row.keep])


def test_run_outcomes_partitions_by_day_and_stores_orphan_lines_separately(
    spark, odd, tmp_path
):
    activity.run_outcomes(spark, odd.data_dir, tmp_path)
    store = Store(spark, tmp_path, "run_outcomes")
    run_ids = {run.run_id for run in odd.installer_runs}
    assert list_table_subdirs(store, "records") == {
        f"day={run.started_at.date()}" for run in odd.installer_runs
    }
    assert_same_rows(
        store.read("orphan_lines"),
        values(row for row in odd.run_lines if row.run_id not in run_ids),
    )


def test_inventory_merge_is_idempotent(spark, odd, tmp_path):
    inventories.install_inventory_merge(spark, odd.data_dir, tmp_path)
    rerun_df = inventories.install_inventory_merge(
        spark, odd.data_dir, tmp_path, reuse_inventory=True
    )
    assert_same_rows(rerun_df, EXPECTED["install_inventory_merge"](odd))


def test_inventory_delete_is_idempotent(spark, odd, tmp_path):
    inventories.removal_inventory_delete(spark, odd.data_dir, tmp_path)
    rerun_df = inventories.removal_inventory_delete(
        spark, odd.data_dir, tmp_path, reuse_inventory=True
    )
    remaining_rows = EXPECTED["removal_inventory_delete"](odd)
    assert_same_rows(rerun_df, remaining_rows)
    deleted_keys = {(row.host_id, row.path) for row in odd.observed_files} - {
        row[:2] for row in remaining_rows
    }
    store = Store(spark, tmp_path, "removal_inventory_delete")
    assert_same_rows(
        store.read("deleted_paths").select("host_id", "path"), deleted_keys
    )


@pytest.mark.parametrize(
    ("name", "table"), [("version_census", "result"), ("fleet_removal", "plan")]
)
def test_cli_stores_and_prints_result(
    spark, odd, tmp_path, capsys, configure, name, table
):
    configure({"spark.rollwright.checkSchemas": "true"})
    cli.main([name, "--input", odd.data_dir, "--output", str(tmp_path), "--show", "2"])
    assert "only showing top 2 rows" in capsys.readouterr().out
    assert_same_rows(Store(spark, tmp_path, name).read(table), EXPECTED[name](odd))


def test_releases_can_be_extracted_from_saved_responses(spark, tmp_path, configure):
    # Synthetic HTTP responses; the first contains an invalid UTF-8 byte.
    folder = tmp_path / "in" / "agent"
    folder.mkdir(parents=True)
    (folder / "1.http").write_bytes(
        b'HTTP/2 200\r\nserver: \xff\r\n\r\n{"tag_name":"5.1.0"}'
    )
    (folder / "2.http").write_bytes(b"HTTP/2 403\r\n")
    (folder / "notes.txt").write_text("not a response")
    configure({"spark.rollwright.checkSchemas": "true"})
    cli.main(
        [
            "extract_releases",
            "--input",
            str(tmp_path / "in"),
            "--output",
            str(tmp_path),
            "--from-files",
        ]
    )
    releases_df = (
        Store(spark, tmp_path, "extract_releases")
        .read("result")
        .select("project", "status", "release_version")
    )
    assert_same_rows(releases_df, [("agent", 200, "v5.1.0"), ("agent", 403, None)])


def test_cli_distinguishes_current_and_unreferenced_directories(
    spark, tmp_path, capsys
):
    store = Store(spark, tmp_path, "rollout_plan")
    locations = []
    for _ in range(2):
        with store.rewrite() as draft:
            draft.replace("plan", spark.range(1))
        locations.append(store.snapshot().location("plan"))
    cli.main(["tables", "rollout_plan", "--output", str(tmp_path)])
    assert (
        capsys.readouterr().out
        == f"rows\tplan\t{locations[1]}\nunreferenced\t-\t{locations[0]}\n"
    )


def test_cli_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.JOBS) <= set(capsys.readouterr().out.split())
