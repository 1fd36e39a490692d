"""Jobs that analyze installer activity: runs, console output and downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollwright.operators import attribution, console, ledger, reports, runs, transfers
from rollwright.plans import views
from rollwright.scale.parallel import run_concurrently
from rollwright.sources.fleet import Fleet
from rollwright.sources.scratch import materialize
from rollwright.sources.store import Store


def dispatch_invocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each recorded command line as the installer does, returning the requested action or rejection reason."""
    invocations = runs.with_action(Fleet(spark, data_dir).installer_runs)
    return invocations.selectExpr(
        "run_id", "action", "value", "proxy", "problem"
    ).distinct()


def run_outcomes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate console output into one record per run, with its outcome, first error and installed version.

    Writes ``records``, partitioned by start date, and ``orphan_lines``, the lines with no matching run.
    """
    fleet = Fleet(spark, data_dir)
    records = materialize(
        console.build_run_records(fleet.installer_runs, fleet.run_lines)
    )
    # Range partitioning produces few files per day while spreading high-volume days across several write tasks.
    by_day = records.where("day IS NOT NULL").repartitionByRange(
        spark.sparkContext.defaultParallelism, "day", "run_id"
    )
    orphan_lines = console.lines_for_runs(fleet.run_lines, records.where("day IS NULL"))
    with Store(spark, out_dir, "run_outcomes").rewrite() as txn:
        stored, _ = run_concurrently(
            spark,
            lambda: txn.replace("records", by_day, split_by="day"),
            lambda: txn.replace("orphan_lines", orphan_lines),
        )
        return stored.drop("day")


def installed_file_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay each host's file install and removal events and reconcile them with the file scan. Writes ``ledger``."""
    fleet = Fleet(spark, data_dir)
    reconciled = ledger.reconcile_with_scan(
        ledger.replay_events(ledger.parse_file_events(fleet.run_lines)),
        fleet.observed_files,
    )
    with Store(spark, out_dir, "installed_file_ledger").rewrite() as txn:
        return txn.replace("ledger", reconciled)


def version_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each reported version change to a run, to detect changes made outside the installer."""
    fleet = Fleet(spark, data_dir)
    effects = console.version_effects(fleet.installer_runs, fleet.run_lines)
    return attribution.attribute_changes(
        reports.find_version_transitions(views.get_observations(fleet)),
        fleet.installer_runs,
        effects,
    )


def install_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the updates that pass each stage, from target resolution to installed version, per project and week."""
    fleet = Fleet(spark, data_dir)
    return console.funnel(fleet.installer_runs, fleet.run_lines)


def service_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure service downtime during updates, and how often the service stays down, per project and day."""
    fleet = Fleet(spark, data_dir)
    return console.downtime(fleet.installer_runs, fleet.run_lines)


def unprivileged_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report who runs the installer without root privileges, and whether those runs are canceled, fail or succeed."""
    fleet = Fleet(spark, data_dir)
    return console.unprivileged_calls(fleet.installer_runs, fleet.run_lines)


def abandoned_work_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temporary extraction directories that runs never cleaned up, which consume disk space on the hosts."""
    return console.abandoned_work_folders(Fleet(spark, data_dir).run_lines)


def approx_frequent_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find error messages that account for at least 1% of all errors, with approximate counts."""
    return console.frequent_errors(Fleet(spark, data_dir).run_lines)


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts with three or more consecutive installer failures, and when they recovered."""
    return runs.find_failure_streaks(Fleet(spark, data_dir).installer_runs)


def failure_trait_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find host traits and trait pairs that correlate with failed runs."""
    fleet = Fleet(spark, data_dir)
    return runs.compute_trait_lift(
        fleet.installer_runs, views.get_host_eligibility(fleet, fleet.hosts)
    )


def installs_against_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each past update with the feed's latest version at the time, to detect stale responses."""
    fleet = Fleet(spark, data_dir)
    installed_versions = console.last_installed_versions(fleet.run_lines)
    return runs.installs_against_feed(
        fleet.installer_runs, installed_versions, views.get_validated_responses(fleet)
    )


def retry_policy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every download against the retry policy: up to five retries, ten seconds apart, within one minute."""
    return transfers.audit_retries(Fleet(spark, data_dir).transfers)


def proxy_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each download proxy's daily failure rate with the previous seven days and flag spikes."""
    return transfers.compute_proxy_reliability(Fleet(spark, data_dir).transfers)


def approx_transfer_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail download durations per proxy and file type."""
    return transfers.estimate_duration_quantiles(Fleet(spark, data_dir).transfers)
