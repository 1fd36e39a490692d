"""Report the fleet's version distribution and its lag behind known releases."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollwright.functions.sql import exprs
from rollwright.functions.text import is_set
from rollwright.functions.versions import installed_parts, release_parts, with_v_prefix
from rollwright.scale.joins import skew_safe_join
from rollwright.scale.running import materialize_ordered_blocks


def version_census(hosts: DataFrame) -> DataFrame:
    """Count hosts per project and installed version, with each version's share and rank within its project."""
    version_counts = (
        hosts.selectExpr(
            "*", f"coalesce({with_v_prefix('current_version')}, 'none') AS version"
        )
        .groupBy("project", "version")
        .agg(
            *exprs(
                "count(*) AS n_hosts",
                f"count_if({is_set('pinned_version')}) AS n_pinned",
                f"count_if({is_set('pids')}) AS n_running",
            )
        )
    )
    # Window over distinct host counts to keep partitions small: a project with n hosts has fewer than sqrt(2n).
    count_histogram = version_counts.groupBy("project", "n_hosts").agg(
        *exprs("count(*) AS n_versions")
    )
    ranks = count_histogram.selectExpr(
        "project",
        "n_hosts",
        "n_hosts / sum(n_hosts * n_versions) OVER (PARTITION BY project) AS share",
        "int(sum(n_versions) OVER (PARTITION BY project ORDER BY n_hosts DESC) - n_versions + 1) AS popularity",
    )
    return skew_safe_join(version_counts, ranks, "project", "n_hosts").selectExpr(
        *version_counts.columns, "share", "popularity"
    )


def releases_behind(hosts: DataFrame, releases: DataFrame) -> DataFrame:
    """Return each installed host's count of newer releases, when it fell behind, and its major/minor/patch gap."""
    installed = hosts.where(is_set("current_version")).selectExpr(
        "host_id", "project", f"{with_v_prefix('current_version')} AS version"
    )
    version_lags = _newer_releases(installed, releases).selectExpr(
        "project",
        "version",
        "n_newer",
        "behind_since",
        """CASE
            WHEN n_newer = 0 THEN NULL
            WHEN highest.major > parts.major THEN 'major'
            WHEN highest.minor > parts.minor THEN 'minor'
            ELSE 'patch'
        END AS gap""",
    )
    return skew_safe_join(installed, version_lags, "project", "version").drop(
        "project", "version"
    )


def _newer_releases(installed: DataFrame, releases: DataFrame) -> DataFrame:
    """Return the count, earliest ``first_seen`` and highest version parts of newer releases per installed version.

    Releases and installed versions are sorted together in descending order, so running aggregates over the preceding
    rows cover the newer releases without a range join. A version's own release can sort before it without being
    newer: the suffix of ``5.1.0-rc.2``, for example, only counts when it is parsed as a release. That release is then
    excluded, falling back to the second-earliest and second-highest values where needed.
    """
    release_versions = releases.selectExpr(
        "project", "release_version AS version", "first_seen", "false AS in_use"
    )
    installed_versions = installed.selectExpr(
        "project", "version", "NULL AS first_seen", "true AS in_use"
    )
    versions = (
        release_versions.unionByName(installed_versions)
        .groupBy("project", "version")
        .agg(*exprs("min(first_seen) AS first_seen", "bool_or(in_use) AS in_use"))
    )
    parsed_versions = (
        versions.selectExpr(
            "*",
            f"{release_parts('version')} AS as_release",
            "explode(array(false, true)) AS released",
        )
        .where("if(released, first_seen IS NOT NULL, in_use)")
        .selectExpr(
            "*", f"if(released, as_release, {installed_parts('version')}) AS parts"
        )
    )
    running_stats = materialize_ordered_blocks(
        parsed_versions, ["project"], ["parts DESC", "released", "version"]
    ).running(
        n=("sum", "int(released)"),
        earliest=("min", "if(released, first_seen, NULL)"),
        highest=("max", "if(released, parts, NULL)"),
    )
    running_stats = running_stats.running(
        next_earliest=(
            "min",
            "if(released AND n_before > 0, greatest(first_seen, earliest_before), NULL)",
        ),
        next_highest=("max", "if(released AND n_before > 0, parts, NULL)"),
    )
    return running_stats.rows.where("NOT released").selectExpr(
        "project",
        "version",
        "parts",
        "first_seen IS NOT NULL AND as_release > parts AS own_is_before",
        "n_before - int(own_is_before) AS n_newer",
        "if(own_is_before AND first_seen = earliest_before, next_earliest_before, earliest_before) AS behind_since",
        "if(own_is_before AND as_release = highest_before, next_highest_before, highest_before) AS highest",
    )
