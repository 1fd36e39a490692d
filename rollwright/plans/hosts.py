"""Jobs that analyze host facts, builds, tools, units and proxies."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from rollwright.operators import platform, proxies, services, snapshot
from rollwright.plans import views
from rollwright.scale.parallel import run_concurrently
from rollwright.sources.fleet import Fleet
from rollwright.sources.scratch import materialize
from rollwright.sources.store import Transaction, Store


def host_snapshot_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load valid host facts, quarantine the rest, and return a summary that accounts for every input row.

    Writes each fact table under its own name, its rejects to ``<name>_quarantine``, and the summary to ``account``.
    """
    fleet = Fleet(spark, data_dir)
    fleet.validate("hosts", *snapshot.VALUE_COLUMNS)
    tables = {name: getattr(fleet, name) for name in snapshot.VALUE_COLUMNS}
    unknown_hosts = materialize(
        snapshot.find_unknown_hosts(fleet.hosts, tables.values())
    )
    with Store(spark, out_dir, "host_snapshot_load").rewrite() as txn:
        summaries = run_concurrently(
            spark,
            *(
                partial(_load_table, txn, name, df, unknown_hosts)
                for name, df in tables.items()
            ),
        )
        return txn.replace("account", reduce(DataFrame.union, summaries))


def normalize_arch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each host's architecture to a build, falling back to the oldest ARM build on ARM hosts without an FPU."""
    fleet = Fleet(spark, data_dir)
    hosts = platform.with_build(fleet.hosts, fleet.fact_lines)
    return hosts.selectExpr("host_id", "machine AS raw_machine", "build AS machine")


def host_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the installer supports each host and report the first failed check, if any."""
    fleet = Fleet(spark, data_dir)
    hosts = views.get_host_eligibility(fleet, fleet.hosts)
    return hosts.selectExpr(
        "host_id", "gate_reason IS NULL AS eligible", "gate_reason AS reason"
    )


def pick_package_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each host's package manager by priority, with its commands and the package that provides ``tput``."""
    fleet = Fleet(spark, data_dir)
    attribute_exprs = [
        f"{platform.build_manager_attribute_sql(name)} AS {name}"
        for name in platform.PackageManager._fields[1:]
    ]
    return platform.with_commands(fleet.hosts, fleet.host_commands).selectExpr(
        "host_id", "manager", *attribute_exprs
    )


def missing_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing commands per host and installer action, with the packages that provide them."""
    fleet = Fleet(spark, data_dir)
    return platform.find_missing_requirements(
        platform.with_commands(fleet.hosts, fleet.host_commands)
    )


def select_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each host's service instances or default unit, and flag whether the project is known to the host."""
    fleet = Fleet(spark, data_dir)
    return services.with_units(fleet.hosts, fleet.unit_lines).selectExpr(
        "host_id", "units", "known", "used_default"
    )


def service_stop_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts where an install or removal would fail to stop the running service or would stop the wrong one."""
    fleet = Fleet(spark, data_dir)
    return services.check_service_stops(fleet.hosts, fleet.unit_lines)


def proxy_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each host's download proxy chain to its exit node to detect broken, cyclic or inactive chains."""
    return proxies.resolve_proxy_chains(Fleet(spark, data_dir).hosts)


def proxy_safe_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign hosts to restart waves so that no proxy restarts before the hosts that download through it."""
    return proxies.assign_restart_waves(Fleet(spark, data_dir).hosts)


def _load_table(
    draft: Transaction, name: str, rows: DataFrame, unknown_hosts: DataFrame
) -> DataFrame:
    classified = snapshot.classify_rows(
        rows, unknown_hosts, snapshot.VALUE_COLUMNS[name]
    )
    columns_by_table = {
        name: rows.columns,
        f"{name}_quarantine": [*rows.columns, "verdict"],
    }
    written = draft.route(
        classified,
        f"if(verdict = 'loaded', '{name}', '{name}_quarantine')",
        columns_by_table,
    )
    return snapshot.summarize_verdicts(written, name)
