"""Test the table store and scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from rollwright.scale.parallel import run_concurrently
from rollwright.sources import scratch
from rollwright.sources import store as store_module
from rollwright.sources.store import Store
from tests.support.tables import assert_same_rows


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path, "job")


def upsert_rows(spark, store, rows, **options):
    with store.update() as txn:
        txn.upsert(
            "t",
            spark.sql(f"SELECT * FROM VALUES {rows} AS t(key, value, _deleted)"),
            ["key"],
            **options,
        )


def test_rewrite_replaces_all_tables_and_preserves_open_snapshots(spark, store):
    with store.rewrite() as txn:
        txn.replace("a", spark.range(2))
        txn.replace("b", spark.range(1))
    old_snapshot = store.snapshot()
    with store.rewrite() as txn:
        txn.replace("a", spark.range(5, 6))
        assert_same_rows(store.read("a"), [(0,), (1,)])
    assert_same_rows(store.read("a"), [(5,)])
    assert_same_rows(old_snapshot.read("a"), [(0,), (1,)])
    with pytest.raises(FileNotFoundError):
        store.read("b")


def test_interrupted_transaction_is_not_committed(spark, store):
    with store.rewrite() as txn:
        txn.append("a", spark.range(1))
    with pytest.raises(KeyboardInterrupt), store.update() as txn:
        txn.append("a", spark.range(1, 2))
        raise KeyboardInterrupt
    with store.update() as txn:
        txn.append("a", spark.range(1, 2))
    assert_same_rows(store.read("a"), [(0,), (1,)])


def test_concurrent_write_fails_on_second_commit(spark, store):
    with pytest.raises(FileExistsError), store.rewrite() as slow_txn:
        slow_txn.replace("a", spark.range(1))
        with store.rewrite() as fast_txn:
            fast_txn.replace("a", spark.range(7, 8))
    assert_same_rows(store.read("a"), [(7,)])


def test_upserts_insert_update_and_delete_across_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MERGE_EVERY", 4)
    upsert_rows(spark, store, "(1, 10, false), (2, 20, false), (3, 30, false)")
    upsert_rows(spark, store, "(1, 11, false), (2, 0, true)")
    upsert_rows(spark, store, "(1, 5, false), (4, 40, false)")
    assert_same_rows(store.read("t"), [(1, 5), (3, 30), (4, 40)])
    upsert_rows(spark, store, "(4, 0, true)")
    assert len(store.snapshot().tables["t"].folders) == 1
    upsert_rows(spark, store, "(2, 22, false)")
    assert_same_rows(store.read("t"), [(1, 5), (2, 22), (3, 30)])


def test_stale_change_is_ignored_even_after_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MERGE_EVERY", 2)
    for rows in (
        "(1, 1, false), (2, 5, false)",
        "(1, 9, true)",
        "(1, 8, false), (2, 4, true)",
    ):
        upsert_rows(spark, store, rows, newest_by=["value"])
    assert_same_rows(store.read("t"), [(2, 5)])


def test_partial_compaction_limits_folder_count_and_preserves_tombstones(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MERGE_EVERY", 2)
    for n in range(1, 9):
        with store.update() as txn:
            txn.append("log", spark.range(n, n + 1))
        upsert_rows(spark, store, f"({n}, 0, false), ({n - 3}, 0, true)")
        assert {len(table.folders) for table in store.snapshot().tables.values()} == {
            n.bit_count()
        }
        assert_same_rows(
            store.read("t"), [(key, 0) for key in range(max(n - 2, 1), n + 1)]
        )
    assert_same_rows(store.read("log"), [(n,) for n in range(1, 9)])


def test_route_writes_matching_rows_and_columns_to_each_table(spark, store):
    with store.rewrite() as txn:
        columns_by_table = {
            "even": ["id"],
            "odd": ["id", "twice"],
            "neither": ["twice"],
        }
        txn.route(
            spark.range(3).selectExpr("id", "id * 2 AS twice"),
            "if(id % 2 = 0, 'even', 'odd')",
            columns_by_table,
        )
    assert_same_rows(store.read("even"), [(0,), (2,)])
    assert_same_rows(store.read("odd"), [(1, 2)])
    assert store.read("neither").dtypes == [("twice", "bigint")]
    assert store.read("neither").isEmpty()


def test_snapshot_uses_latest_manifest(store):
    for position in range(1, 20):
        with store.update([position]):
            pass
        assert (store.snapshot().version, store.snapshot().position) == (
            position,
            [position],
        )


def make_stub_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_uses_configured_checkpoint_dir():
    assert (
        scratch.get_checkpoint_dir(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_stub_session(master, {}))


def test_scope_exit_deletes_only_data_materialized_in_scope(spark):
    persistent_df = scratch.materialize(spark.range(2))
    with scratch.passing_steps(spark):
        (temporary_df,) = run_concurrently(
            spark, lambda: scratch.materialize(persistent_df)
        )
        files = [Path(urlparse(file).path) for file in temporary_df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files) and persistent_df.count() == 2
