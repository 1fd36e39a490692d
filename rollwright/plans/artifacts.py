"""Jobs that process the stored archives and their digest files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollwright.operators import archives, downloads, feed, mirror, platform
from rollwright.plans import views
from rollwright.scale.parallel import run_concurrently
from rollwright.sources.copies import sync_artifact_table
from rollwright.sources.fleet import Fleet
from rollwright.sources.raw_files import read_archive_folder
from rollwright.sources.scratch import materialize
from rollwright.sources.store import Store

_VERIFIED_COLUMNS = (
    "artifact_id",
    "url",
    "fetched_at",
    "sha256",
    "size_bytes",
    "result",
)


def match_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each host's archive name and URL, and look up the matching stored artifact."""
    fleet = Fleet(spark, data_dir)
    hosts = views.get_host_downloads(
        fleet, platform.with_build(fleet.hosts, fleet.fact_lines)
    )
    return hosts.selectExpr(
        "host_id",
        "artifact_name",
        "url",
        "digest_url",
        "artifact_id IS NOT NULL AS available",
        "artifact_id",
    )


def digest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the digest files into one row per line, with algorithm and digest."""
    return downloads.parse_digest_lines(Fleet(spark, data_dir).digest_texts)


def verify_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each stored archive's SHA-256 against its digest file and report the reason for any failure."""
    verified = views.get_verified_artifacts(Fleet(spark, data_dir))
    return verified.selectExpr("artifact_id", "expected", "sha256 AS actual", "result")


def unpack_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract all archives into a table of files. Writes ``members``, including file content, and ``unreadable``."""
    metadata_columns = ["artifact_id", "member_no", "name", "size_bytes", "sha256"]
    columns_by_table = {
        "members": [*metadata_columns, "content"],
        "unreadable": ["artifact_id", "problem"],
    }
    unpacked = archives.unpack(Fleet(spark, data_dir).artifacts)
    with Store(spark, out_dir, "unpack_archives").rewrite() as txn:
        stored = txn.route(
            unpacked, "if(problem IS NULL, 'members', 'unreadable')", columns_by_table
        )
        return stored.where("part = 'members'").selectExpr(*metadata_columns)


def archive_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each archive contains the files the installer copies, and whether it includes the helper."""
    fleet = Fleet(spark, data_dir)
    return archives.check_layouts(fleet.artifacts, fleet.base_url)


def verified_mirror_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    from_files: bool = False,
) -> DataFrame:
    """Publish the latest valid download of each URL to a mirror and quarantine those that fail verification.

    Writes ``manifest``, ``mirror`` (with archive content) and ``quarantine``. If ``from_files`` is set, ``data_dir``
    is a directory tree of archives and their digest files instead of a directory of tables.
    """
    fleet = Fleet(spark, data_dir)
    if from_files:
        artifacts, digest_texts = read_archive_folder(spark, data_dir, fleet.base_url)
    else:
        artifacts = fleet.artifacts
        digest_texts = fleet.digest_texts
    verified = downloads.with_verification(
        artifacts.where("url IS NOT NULL"), digest_texts
    ).selectExpr(*_VERIFIED_COLUMNS)
    with Store(spark, out_dir, "verified_mirror_publish").rewrite(keep="mirror") as txn:
        verification_results = txn.route(
            verified,
            "if(result = 'ok', 'verified', 'quarantine')",
            {"verified": _VERIFIED_COLUMNS, "quarantine": _VERIFIED_COLUMNS},
        )
        manifest = txn.replace("manifest", mirror.build_manifest(verification_results))
        sync_artifact_table(
            txn,
            "mirror",
            artifacts,
            verification_results.join(manifest, "artifact_id", "semi"),
        )
        return manifest


def mirror_retention(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Determine which archives are still needed by any host, and write a copy of the store with only those.

    Writes the pruned ``artifacts`` and ``digest_texts`` tables, and the retention decisions in ``kept`` and ``dropped``.
    """
    fleet = Fleet(spark, data_dir)
    hosts = views.get_host_downloads(
        fleet, platform.with_build(fleet.hosts, fleet.fact_lines)
    )
    verified = materialize(
        views.get_verified_artifacts(fleet).selectExpr(*_VERIFIED_COLUMNS)
    )
    decisions = mirror.evaluate_retention(hosts, verified, fleet.base_url)
    with Store(spark, out_dir, "mirror_retention").rewrite(keep="artifacts") as txn:
        columns_by_table = dict.fromkeys(["kept", "dropped"], decisions.columns)
        stored = txn.route(decisions, "if(keep, 'kept', 'dropped')", columns_by_table)
        retained_ids = stored.where("part = 'kept'").selectExpr("artifact_id")
        run_concurrently(
            spark,
            lambda: sync_artifact_table(
                txn,
                "artifacts",
                fleet.artifacts,
                verified.join(retained_ids, "artifact_id", "semi"),
            ),
            lambda: txn.replace(
                "digest_texts",
                fleet.digest_texts.join(retained_ids, "artifact_id", "semi"),
            ),
        )
        return stored.drop("part")


def artifact_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find releases that hosts in the fleet could not install because the archive is missing or invalid."""
    fleet = Fleet(spark, data_dir)
    releases = feed.with_latest_flag(views.get_releases(fleet))
    hosts = views.get_host_eligibility(fleet, fleet.hosts)
    return mirror.find_coverage_gaps(
        releases, hosts, views.get_verified_artifacts(fleet), fleet.base_url
    )


def artifact_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect archives replaced at the same URL along with their digest, which checksum verification cannot catch."""
    return mirror.find_mutations(views.get_verified_artifacts(Fleet(spark, data_dir)))


def release_member_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that each release adds, removes or changes relative to the previous release, per build."""
    fleet = Fleet(spark, data_dir)
    manifest = mirror.build_manifest(views.get_verified_artifacts(fleet))
    return mirror.diff_release_members(
        views.get_releases(fleet), manifest, fleet.artifacts, fleet.base_url
    )
