"""Jobs that report the installed, target and historical versions of hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollwright.operators import census, layout, reports, targets
from rollwright.plans import views
from rollwright.sources.fleet import Fleet
from rollwright.sources.store import Store


def fleet_update_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the update check for every host and report update availability and the exit code. Writes ``report``."""
    fleet = Fleet(spark, data_dir)
    report = targets.build_update_report(
        _check_for_updates(fleet, views.get_host_eligibility(fleet, fleet.hosts))
    )
    with Store(spark, out_dir, "fleet_update_report").rewrite() as txn:
        return txn.replace("report", report)


def resolve_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each host's target version by precedence: pinned version, local install, then latest feed release."""
    fleet = Fleet(spark, data_dir)
    return views.get_host_targets(fleet, fleet.hosts).selectExpr(
        "host_id", "project", "target_version", "target_source"
    )


def update_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each host's version with its target: verdict 0 if an update is available, 1 if not, 2 if pinned."""
    fleet = Fleet(spark, data_dir)
    hosts = _check_for_updates(fleet, fleet.hosts)
    return hosts.selectExpr(
        "host_id", "installed_version IS NOT NULL AS installed", "verdict", "message"
    )


def version_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hosts by project and installed version, with each version's share and rank."""
    return census.version_census(Fleet(spark, data_dir).hosts)


def releases_behind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many releases each installation is behind, since when, and the size of the version gap."""
    fleet = Fleet(spark, data_dir)
    return census.releases_behind(fleet.hosts, views.get_releases(fleet))


def stranded_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts considered up to date that are not running the feed's version, such as those on a pre-release."""
    fleet = Fleet(spark, data_dir)
    return targets.find_stranded_hosts(views.get_host_targets(fleet, fleet.hosts))


def parse_version_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the installed version from the output of the binary's version command."""
    parsed = reports.parse_reports(Fleet(spark, data_dir).version_reports)
    return parsed.selectExpr(
        "report_id", "host_id", "project", "reported_at", "flag", "version", "state"
    ).distinct()


def daily_version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each version's adoption curve: the count and share of hosts running it at the end of each day."""
    fleet = Fleet(spark, data_dir)
    return reports.compute_daily_adoption(
        views.get_version_history(fleet), fleet.version_reports
    )


def release_uptake_and_rollbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each release's adoption speed and rollback count to help identify bad releases."""
    fleet = Fleet(spark, data_dir)
    return reports.compute_release_uptake(
        views.get_version_history(fleet), views.get_releases(fleet)
    )


def approx_active_hosts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each project's distinct host count per day and trailing week. Writes the daily ``sketches``."""
    parsed = reports.parse_reports(Fleet(spark, data_dir).version_reports)
    with Store(spark, out_dir, "approx_active_hosts").rewrite() as txn:
        return reports.estimate_active_hosts(
            txn.replace("sketches", reports.build_daily_host_sketches(parsed))
        )


def _check_for_updates(fleet: Fleet, hosts: DataFrame) -> DataFrame:
    hosts_with_presence = layout.with_presence_bitmask(
        hosts, fleet.observed_files, [layout.UNIT]
    )
    return targets.with_check_message(
        views.get_host_targets(fleet, hosts_with_presence)
    )
