"""Download mirror operations: publishing, retention, coverage gaps and change detection."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollwright.functions.sql import exprs, literals, explode_records, named_struct
from rollwright.functions.urls import DEFAULT_BASE_URL, archive_url
from rollwright.operators.archives import with_members
from rollwright.operators.platform import BUILDS
from rollwright.scale.joins import skew_safe_join, prefilter_by_keys
from rollwright.scale.timeline import with_adjacent_rows
from rollwright.sources.scratch import materialize

RECENT_DAYS = 14

_VERIFIED_SORT_KEY_SQL = "if(result = 'ok', struct(fetched_at, artifact_id), NULL)"


def build_manifest(verified: DataFrame) -> DataFrame:
    """Select the latest download that passed verification for each URL. A newer invalid one never replaces it."""
    by_url = verified.where("url IS NOT NULL").groupBy("url")
    latest_valid = by_url.agg(
        *exprs(
            f"max_by(struct(artifact_id, sha256, size_bytes), {_VERIFIED_SORT_KEY_SQL}) AS good",
            "count_if(result != 'ok') AS n_rejected",
        )
    )
    return latest_valid.selectExpr(
        "url",
        "if(good IS NULL, 'withheld', 'published') AS status",
        "good.*",
        "n_rejected",
    )


def find_mutations(verified: DataFrame) -> DataFrame:
    """Return valid downloads whose checksum differs from the previous valid download of the same URL."""
    valid_downloads = verified.where("url IS NOT NULL AND result = 'ok'").selectExpr(
        "artifact_id", "url", "fetched_at", "sha256"
    )
    with_previous = with_adjacent_rows(
        valid_downloads,
        ["url"],
        ["fetched_at", "artifact_id"],
        ["artifact_id", "sha256"],
    )
    return with_previous.where("sha256 != previous.sha256").selectExpr(
        "artifact_id",
        "url",
        "fetched_at AS changed_at",
        "previous.artifact_id AS previous_artifact_id",
        "sha256",
        "previous.sha256 AS previous_sha256",
    )


def find_coverage_gaps(
    releases: DataFrame,
    gated_hosts: DataFrame,
    verified: DataFrame,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """Return releases whose archive is missing or invalid for a build that the project's supported hosts require."""
    required_builds = (
        gated_hosts.where("gate_reason IS NULL")
        .groupBy("project", "build")
        .agg(*exprs("count(*) AS n_hosts"))
    )
    required_archives = skew_safe_join(
        releases, required_builds, "project", how="inner"
    ).selectExpr(
        "*", f"{archive_url(base_url, 'project', 'release_version', 'build')} AS url"
    )
    download_status = verified.groupBy("url").agg(
        *exprs(
            "max_by(result, struct(fetched_at, artifact_id)) AS result",
            "bool_or(result = 'ok') AS any_ok",
        )
    )
    gaps = required_archives.join(download_status, "url", "left").where(
        "result IS DISTINCT FROM 'ok'"
    )
    return gaps.selectExpr(
        "project",
        "release_version",
        "build AS machine",
        "coalesce(result, 'never_fetched') AS problem",
        "any_ok IS TRUE AS older_copy_ok",
        "is_latest",
        "n_hosts",
    )


def evaluate_retention(
    matched_hosts: DataFrame,
    archives: DataFrame,
    base_url: str = DEFAULT_BASE_URL,
    recent_days: int = RECENT_DAYS,
) -> DataFrame:
    """Return the first matching retention reason, if any, per verified archive. ``archives`` is read multiple times.

    ``local``: a host installs from it. ``target``: a host would download it. ``installed``: it is the published
    copy of a host's installed version. ``recent``: it is at most ``recent_days`` older than the latest archive.
    """
    installed_url_sql = archive_url(base_url, "project", "installed_version", "build")
    references_sql = explode_records(
        [
            named_struct(
                claim="'local'",
                artifact_id="if(local_install, local_artifact_id, NULL)",
                url="NULL",
            ),
            named_struct(claim="'target'", artifact_id="artifact_id", url="NULL"),
            named_struct(
                claim="'installed'", artifact_id="NULL", url=installed_url_sql
            ),
        ]
    )
    published = build_manifest(archives).selectExpr(
        "url", "artifact_id AS published_id"
    )
    referenced_artifacts = (
        skew_safe_join(
            matched_hosts.selectExpr(references_sql).distinct(), published, "url"
        )
        .selectExpr("claim", "coalesce(artifact_id, published_id) AS artifact_id")
        .groupBy("artifact_id")
        .agg(
            *exprs(
                *(
                    f"bool_or(claim = '{reason}') AS is_{reason}"
                    for reason in ("local", "target", "installed")
                )
            )
        )
    )
    with_latest_fetch = archives.withColumn(
        "newest_at", archives.selectExpr("max(fetched_at)").scalar()
    )
    with_reasons = with_latest_fetch.join(
        referenced_artifacts, "artifact_id", "left"
    ).selectExpr(
        "*",
        f"""CASE
            WHEN is_local THEN 'local'
            WHEN is_target THEN 'target'
            WHEN is_installed THEN 'installed'
            WHEN fetched_at >= newest_at - INTERVAL {recent_days} DAYS THEN 'recent'
        END AS reason""",
    )
    return with_reasons.selectExpr(
        "artifact_id",
        "reason IS NOT NULL AS keep",
        "reason",
        "coalesce(size_bytes, 0) AS size_bytes",
    )


def diff_release_members(
    releases: DataFrame,
    manifest: DataFrame,
    artifacts: DataFrame,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """Return the files added, removed or changed between consecutive releases, per build.

    ``manifest`` comes from :func:`build_manifest`. A build is skipped unless both archives exist and are readable.
    """
    pair_keys = ["project", "release_version", "build", "previous_version"]
    pair_complete_sql = (
        f"count(*) OVER (PARTITION BY {', '.join(pair_keys)}) = 2 AS complete"
    )
    paired_archives = _pair_consecutive_releases(releases, base_url).join(
        manifest.where("status = 'published'"), "url"
    )
    paired_archives = materialize(
        paired_archives.selectExpr(
            *pair_keys, "is_later", "artifact_id", pair_complete_sql
        ).where("complete")
    )
    archive_members = with_members(
        prefilter_by_keys(artifacts, paired_archives, "artifact_id"), hashed=True
    ).selectExpr("artifact_id", "members")
    readable_archives = paired_archives.join(
        archive_members.where("members IS NOT NULL"), "artifact_id"
    )
    files = (
        readable_archives.selectExpr(
            *pair_keys, "is_later", "members", pair_complete_sql
        )
        .where("complete")
        .selectExpr(*pair_keys, "is_later", "inline(members)")
    )
    file_pairs = files.groupBy(*pair_keys, "name").agg(
        *exprs(
            "max_by(struct(sha256, size_bytes), if(is_later, NULL, member_no)) AS earlier",
            "max_by(struct(sha256, size_bytes), if(is_later, member_no, NULL)) AS later",
        )
    )
    return file_pairs.where("earlier.sha256 IS DISTINCT FROM later.sha256").selectExpr(
        "project",
        "release_version",
        "build AS machine",
        "name",
        "previous_version",
        "CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'removed' ELSE 'changed' END AS change",
        "coalesce(later.size_bytes, 0) - coalesce(earlier.size_bytes, 0) AS size_delta",
    )


def _pair_consecutive_releases(releases: DataFrame, base_url: str) -> DataFrame:
    """Return the previous and current archive URLs for each build of every release that has a predecessor."""
    with_previous = with_adjacent_rows(
        releases, ["project"], ["first_seen", "release_version"], ["release_version"]
    )
    builds = with_previous.where("previous IS NOT NULL").selectExpr(
        "project",
        "release_version",
        "previous.release_version AS previous_version",
        f"explode(array({literals(dict.fromkeys(BUILDS.values()))})) AS build",
    )
    url_sql = archive_url(
        base_url, "project", "if(is_later, release_version, previous_version)", "build"
    )
    return builds.selectExpr("*", "explode(array(false, true)) AS is_later").selectExpr(
        "*", f"{url_sql} AS url"
    )
