"""Jobs that simulate an uninstall on every host."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollwright.operators import layout, removal, services
from rollwright.plans import views
from rollwright.sources.fleet import Fleet
from rollwright.sources.store import Store


def fleet_removal(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Determine each host's removal outcome, units to stop and remaining cleanup. Writes ``plan``."""
    fleet = Fleet(spark, data_dir)
    plan = views.get_removal_outcomes(fleet).selectExpr(
        "host_id",
        "outcome",
        "stop_units",
        "helper_removed",
        "config_folder",
        "cleanup_command",
    )
    with Store(spark, out_dir, "fleet_removal").rewrite() as txn:
        return txn.replace("plan", plan)


def removal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the paths on each host that a removal requires, optionally deletes and leaves behind."""
    fleet = Fleet(spark, data_dir)
    hosts = services.with_units(fleet.hosts, fleet.unit_lines)
    return removal.audit_removal(
        layout.with_presence_bitmask(hosts, fleet.observed_files)
    )
