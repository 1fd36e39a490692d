"""Jobs that apply planned installs and removals to the fleet's stored file inventory.

Each job loads the latest scan into the ``inventory`` table, applies its changes, and commits both steps atomically.
With ``reuse_inventory``, it updates the table from a previous run instead. The jobs are idempotent in both modes.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rollwright.operators import inventory, layout, rollout
from rollwright.plans import views
from rollwright.sources.fleet import Fleet
from rollwright.sources.store import Transaction, Store


def install_inventory_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    reuse_inventory: bool = False,
) -> DataFrame:
    """Merge the planned installs into the file inventory as inserts, updates and deletes."""
    fleet = Fleet(spark, data_dir)
    hosts = layout.with_presence_bitmask(
        views.get_host_eligibility(fleet, fleet.hosts), fleet.observed_files
    )
    plan = views.get_rollout_plan(
        fleet,
        hosts,
        "dat_path",
        "json_path",
        "jsons_path",
        "present_paths",
        hashed=True,
    )
    scan = fleet.observed_files.selectExpr(
        *inventory.KEY_COLUMNS, "mode", "sha256", "'unchanged' AS change"
    )
    with _open_inventory_transaction(
        Store(spark, out_dir, "install_inventory_merge"), scan, reuse_inventory
    ) as txn:
        txn.upsert(
            "inventory",
            inventory.build_install_changes(rollout.filter_planned_installs(plan)),
            inventory.KEY_COLUMNS,
        )
        return txn.read("inventory")


def removal_inventory_delete(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    reuse_inventory: bool = False,
) -> DataFrame:
    """Delete the paths covered by planned removals from the file inventory and record them in ``deleted_paths``."""
    fleet = Fleet(spark, data_dir)
    scan = fleet.observed_files.selectExpr(*inventory.KEY_COLUMNS, "kind", "size_bytes")
    with _open_inventory_transaction(
        Store(spark, out_dir, "removal_inventory_delete"), scan, reuse_inventory
    ) as txn:
        # Removals delete most of a host's files, so rewrite the remaining rows instead of writing incremental changes.
        files = inventory.with_deleted_flag(
            txn.take("inventory"), views.get_removal_outcomes(fleet)
        )
        columns_by_table = dict.fromkeys(["inventory", "deleted_paths"], scan.columns)
        txn.route(files, "if(deleted, 'deleted_paths', 'inventory')", columns_by_table)
        return txn.read("inventory")


@contextmanager
def _open_inventory_transaction(
    store: Store, scan: DataFrame, reuse: bool
) -> Iterator[Transaction]:
    with store.update() if reuse else store.rewrite() as txn:
        if "inventory" not in txn.tables:
            txn.upsert("inventory", scan.distinct(), inventory.KEY_COLUMNS)
        yield txn
