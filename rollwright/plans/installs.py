"""Jobs that plan installs and updates for the whole fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollwright.functions.text import is_set
from rollwright.operators import platform, rollout, services
from rollwright.plans import views
from rollwright.sources.fleet import Fleet
from rollwright.sources.scratch import materialize
from rollwright.sources.store import Store


def rollout_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Determine whether each host installs, is up to date or fails, and why. Writes ``plan`` partitioned by outcome."""
    fleet = Fleet(spark, data_dir)
    plan = _build_rollout_plan(fleet).selectExpr(
        "host_id", "outcome", "reason", "target_version", "artifact_id"
    )
    with Store(spark, out_dir, "rollout_plan").rewrite() as txn:
        return txn.replace("plan", plan, split_by="outcome")


def local_archive_install(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Plan installs from local archives and report unmet host and archive requirements. Writes ``installs``."""
    fleet = Fleet(spark, data_dir)
    installs = rollout.check_local_installs(
        views.get_host_eligibility(fleet, fleet.hosts), fleet.artifacts
    )
    with Store(spark, out_dir, "local_archive_install").rewrite() as txn:
        return txn.replace("installs", installs)


def pinned_version_install(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Plan pinned installs, with feasibility, change direction and whether they lag the feed. Writes ``installs``."""
    fleet = Fleet(spark, data_dir)
    pinned_hosts = fleet.hosts.where(
        f"{is_set('pinned_version')} AND local_install IS NOT TRUE"
    )
    plan = views.get_rollout_plan(
        fleet,
        views.get_host_eligibility(fleet, pinned_hosts),
        "installed_version",
        "feed_version",
    )
    with Store(spark, out_dir, "pinned_version_install").rewrite() as txn:
        return txn.replace("installs", rollout.classify_pin_changes(plan))


def rollout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rollout by site, by project and fleet-wide, with each group's most common failure reason."""
    return rollout.summarize_rollout(
        _build_rollout_plan(Fleet(spark, data_dir), "site")
    )


def site_download_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archives each site will download, ranked by the benefit of caching them."""
    return rollout.compute_download_demand(
        _build_rollout_plan(Fleet(spark, data_dir), "site")
    )


def service_restart_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the units that each planned install restarts or that must be started manually afterwards."""
    fleet = Fleet(spark, data_dir)
    planned_installs = rollout.filter_planned_installs(
        _build_rollout_plan(fleet, "pids")
    ).selectExpr("host_id", "project", "pids")
    return services.plan_restarts(materialize(planned_installs), fleet.unit_lines)


def rollout_preflight(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check whether each planned install would abort, leave files missing or restart with an empty config.

    Writes ``verdicts``.
    """
    fleet = Fleet(spark, data_dir)
    plan = _build_rollout_plan(fleet, "pids", "dat_path", "json_path", "jsons_path")
    planned_installs = materialize(
        rollout.filter_planned_installs(plan).drop("download")
    )
    verdicts = rollout.run_preflight_checks(
        planned_installs,
        services.check_service_stops(planned_installs, fleet.unit_lines),
        fleet.observed_files,
    )
    with Store(spark, out_dir, "rollout_preflight").rewrite() as txn:
        return txn.replace("verdicts", verdicts)


def canary_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a deterministic 5% canary sample of the planned installs, stratified by project and build."""
    return rollout.sample_canaries(_build_rollout_plan(Fleet(spark, data_dir), "build"))


def rollout_prerequisites(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the package install commands that the rollout triggers on hosts missing a required tool."""
    tool_columns = [f"has_{tool}" for tool in platform.INSTALL_TOOLS]
    return rollout.plan_prerequisite_installs(
        _build_rollout_plan(
            Fleet(spark, data_dir), "gate_reason", "manager", *tool_columns
        )
    )


def _build_rollout_plan(fleet: Fleet, *keep: str) -> DataFrame:
    return views.get_rollout_plan(
        fleet, views.get_host_eligibility(fleet, fleet.hosts), *keep
    )
