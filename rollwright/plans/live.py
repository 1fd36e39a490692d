"""Streaming jobs that incrementally update a stored table from an input table.

Each call processes the files that have arrived since the last call with the same ``out_dir`` and returns the
table. If ``every`` is set to a trigger interval such as ``"1 minute"``, the call runs until the query is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollwright.plans import views
from rollwright.sources.fleet import Fleet
from rollwright.sources.store import Store
from rollwright.streaming import downloads, feed, reports, runs


def release_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest feed responses into the releases table in micro-batches and quarantine rejected responses."""
    store = Store(spark, out_dir, "release_feed_ingest")
    feed.ingest_releases(
        Fleet(spark, data_dir).stream("responses"), store, every
    ).awaitTermination()
    return store.read("releases").selectExpr(
        "project",
        "release_version",
        "first_seen",
        "last_seen",
        "n_responses",
        "is_latest",
    )


def stream_latest_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each project's current release and whether the last poll of its feed failed."""
    store = Store(spark, out_dir, "stream_latest_release")
    feed.track_latest_release(
        Fleet(spark, data_dir).stream("responses"), store, every
    ).awaitTermination()
    return store.read("latest")


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count accepted and rejected responses per feed in sliding one-day windows; quarantine those over a day late."""
    store = Store(spark, out_dir, "stream_feed_health")
    feed.track_feed_health(
        Fleet(spark, data_dir).stream("responses"), store, every
    ).awaitTermination()
    return store.read("windows")


def installed_version_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each host's installed version, handling late reports, duplicates and removals."""
    store = Store(spark, out_dir, "installed_version_upsert")
    stream = Fleet(spark, data_dir).stream("version_reports")
    reports.track_installed_versions(stream, store, every).awaitTermination()
    return store.read("installed").selectExpr(
        "host_id", "project", "version", "reported_at", "report_id"
    )


def host_version_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each host's version history (SCD Type 2); late reports split or merge existing periods."""
    store = Store(spark, out_dir, "host_version_history")
    reports.track_version_history(
        Fleet(spark, data_dir).stream("version_reports"), store, every
    ).awaitTermination()
    return store.read("periods").select(
        "host_id", "project", "valid_from", "valid_to", "version", "n_reports"
    )


def stream_outdated_hosts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track hosts whose latest reported version is behind the current release."""
    fleet = Fleet(spark, data_dir)
    store = Store(spark, out_dir, "stream_outdated_hosts")
    hosts = views.get_host_targets(fleet, fleet.hosts)
    reports.track_outdated_hosts(
        fleet.stream("version_reports"), hosts, store, every
    ).awaitTermination()
    return store.read("outdated").drop("project")


def stream_verify_downloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Match archives to their digest files as both arrive and maintain one verification result per download."""
    fleet = Fleet(spark, data_dir)
    store = Store(spark, out_dir, "stream_verify_downloads")
    downloads.verify_downloads(
        fleet.stream("artifacts"), fleet.stream("digest_texts"), store, every
    ).awaitTermination()
    return store.read("results").drop("waits_until")


def stream_unfinished_restarts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Record an alert for each service stop that is not followed by a start or removal within one minute."""
    store = Store(spark, out_dir, "stream_unfinished_restarts")
    runs.track_restart_alerts(
        Fleet(spark, data_dir).stream("run_lines"), store, every
    ).awaitTermination()
    return store.read("alerts")


def stream_run_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Group each host's runs into maintenance sessions, with each session's attempt count and final outcome."""
    store = Store(spark, out_dir, "stream_run_sessions")
    runs.track_sessions(
        Fleet(spark, data_dir).stream("installer_runs"), store, every
    ).awaitTermination()
    return store.read("sessions").selectExpr(
        "host_id", "session_start", "last_start", "n_runs", "n_failed", "ended_well"
    )
