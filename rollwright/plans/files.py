"""Jobs that compare the expected and observed files on each host."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollwright.operators import archives, file_audits, layout, platform, services
from rollwright.plans import views
from rollwright.sources.fleet import Fleet


def managed_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 30 installer-managed paths for each host, resolved from its settings and the defaults."""
    return layout.expand_managed_paths(Fleet(spark, data_dir).hosts).selectExpr(
        "host_id", "path_id", "path"
    )


def reconcile_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether an install would write, keep, remove or skip each managed path on each host."""
    fleet = Fleet(spark, data_dir)
    hosts_with_build = platform.with_build(fleet.hosts, fleet.fact_lines, "has_nogroup")
    hosts = views.get_host_downloads(
        fleet, layout.with_presence_bitmask(hosts_with_build, fleet.observed_files)
    ).selectExpr(
        "host_id",
        "project",
        "dat_path",
        "json_path",
        "jsons_path",
        "present_paths",
        "has_nogroup",
        "target_source",
        "target_version",
        "if(local_install, local_artifact_id, artifact_id) AS artifact_id",
    )
    return layout.reconcile(archives.with_shipped_files(hosts, fleet.artifacts))


def render_start_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the start commands for each host's two drop-ins from its target version and config layout."""
    fleet = Fleet(spark, data_dir)
    return services.render_dropin_commands(views.get_host_targets(fleet, fleet.hosts))


def effective_start_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each service's effective start commands by applying drop-in overrides to its unit file."""
    fleet = Fleet(spark, data_dir)
    start_commands = services.resolve_start_commands(fleet.hosts, fleet.observed_files)
    return start_commands.selectExpr(
        "host_id", "unit", "commands", "last_path", "n_dropins"
    )


def start_command_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services whose effective start command does not match the installed version and config layout."""
    fleet = Fleet(spark, data_dir)
    return services.find_start_command_drift(
        services.resolve_start_commands(fleet.hosts, fleet.observed_files)
    )


def instance_config_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each service instance has the config referenced by its template's effective start command."""
    fleet = Fleet(spark, data_dir)
    return services.check_instance_configs(
        fleet.hosts, fleet.unit_lines, fleet.observed_files
    )


def unconfigured_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find service instances that would fail to restart because their instance config is missing."""
    fleet = Fleet(spark, data_dir)
    return services.find_unconfigured_instances(
        fleet.hosts, fleet.unit_lines, fleet.observed_files
    )


def permission_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find managed files whose mode, owner or group differs from what the installer set."""
    fleet = Fleet(spark, data_dir)
    hosts = platform.with_facts(fleet.hosts, fleet.fact_lines, "has_nogroup")
    return file_audits.find_permission_drift(hosts, fleet.observed_files)


def config_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag empty placeholder and invalid configs, and report how widely each valid config is shared."""
    fleet = Fleet(spark, data_dir)
    return file_audits.classify_configs(fleet.hosts, fleet.observed_files)


def binary_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each installed binary to a verified archive to detect wrong builds and binaries of unknown origin."""
    fleet = Fleet(spark, data_dir)
    hosts = platform.with_build(fleet.hosts, fleet.fact_lines)
    verified_files = file_audits.get_verified_files(fleet.artifacts, fleet.digest_texts)
    return file_audits.trace_binary_provenance(
        hosts, fleet.observed_files, verified_files, fleet.base_url
    )


def stale_data_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each host's data files with its target archive and flag updates blocked by a marker file."""
    fleet = Fleet(spark, data_dir)
    hosts_with_build = platform.with_build(fleet.hosts, fleet.fact_lines)
    hosts = views.get_host_downloads(
        fleet,
        layout.with_presence_bitmask(
            hosts_with_build, fleet.observed_files, [layout.DATA_MARKER]
        ),
    )
    return file_audits.classify_data_files(
        hosts, fleet.observed_files, fleet.artifacts, fleet.digest_texts
    )


def orphaned_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts that still have configs and logs but no binary, and report the disk usage of those files."""
    fleet = Fleet(spark, data_dir)
    return file_audits.summarize_orphaned_files(fleet.hosts, fleet.observed_files)


def resolve_symlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every observed symlink to its final target to detect broken links."""
    return file_audits.resolve_links(Fleet(spark, data_dir).observed_files)
