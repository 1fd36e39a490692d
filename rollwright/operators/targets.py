"""Resolve each host's target version and compare it with the installed version."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollwright.functions.text import is_set
from rollwright.functions.versions import (
    NEWER_RELEASE,
    NOTHING_NEWER,
    PINNED,
    installed_parts,
    release_parts,
    supersedes,
    with_v_prefix,
)
from rollwright.operators.layout import UNIT, is_present
from rollwright.scale.joins import skew_safe_join


def with_target(hosts: DataFrame, latest_releases: DataFrame) -> DataFrame:
    """Add ``feed_version``, ``installed_version``, ``target_source``, ``target_version`` and ``verdict``.

    The precedence is pinned version, then a local install's current version, then the feed. Pinned hosts skip the
    version comparison and get a separate verdict, so they are reinstalled even if already on the pinned version.
    """
    parsed_releases = latest_releases.selectExpr(
        "*", f"{release_parts('feed_version')} AS feed_parts"
    )
    return skew_safe_join(hosts, parsed_releases, "project").selectExpr(
        "*",
        f"{with_v_prefix('current_version')} AS installed_version",
        f"""CASE
            WHEN {is_set("pinned_version")} THEN 'pinned'
            WHEN local_install AND installed_version IS NOT NULL THEN 'local'
            WHEN feed_version IS NOT NULL THEN 'feed'
            ELSE 'none'
        END AS target_source""",
        f"coalesce({with_v_prefix('pinned_version')}, if(local_install, installed_version, NULL), feed_version)"
        " AS target_version",
        f"""CASE
            WHEN target_source = 'none' THEN NULL
            WHEN target_source = 'pinned' THEN {PINNED}
            WHEN target_source = 'local' THEN {NOTHING_NEWER}
            WHEN {supersedes("feed_version", "installed_version", "feed_parts")} THEN {NEWER_RELEASE}
            ELSE {NOTHING_NEWER}
        END AS verdict""",
    )


def with_check_message(hosts: DataFrame) -> DataFrame:
    """Add the update check's ``message``. Requires the target and unit file presence columns.

    The check detects an installation by its unit file rather than its binary. An installed, pinned host gets no message.
    """
    return hosts.selectExpr(
        "*",
        f"""CASE
            WHEN NOT {is_present(UNIT)} THEN 'not_installed'
            WHEN verdict IS NULL THEN 'no_target'
            WHEN verdict = {NEWER_RELEASE} THEN 'found'
            WHEN verdict = {NOTHING_NEWER} THEN 'no_new_version'
        END AS message""",
    )


def build_update_report(hosts: DataFrame) -> DataFrame:
    """Report each host's expected update check outcome and exit code. Requires ``gate_reason`` and ``message``."""
    return hosts.selectExpr(
        "host_id",
        "project",
        """CASE
            WHEN gate_reason IS NOT NULL THEN 'error:' || gate_reason
            WHEN message IN ('not_installed', 'no_target') THEN 'error:' || message
            ELSE coalesce(message, 'pinned')
        END AS outcome""",
        "if(startswith(outcome, 'error:'), 1, 0) AS exit_code",
        "installed_version AS current_version",
        "if(outcome = 'found', target_version, NULL) AS offered_version",
    )


def find_stranded_hosts(hosts: DataFrame) -> DataFrame:
    """Find hosts in :func:`with_target` output that are not on the feed version but will not be updated."""
    mismatched_hosts = hosts.where(
        f"target_source = 'feed' AND verdict = {NOTHING_NEWER} AND installed_version != feed_version"
    )
    return mismatched_hosts.selectExpr(
        "host_id",
        "project",
        "installed_version",
        "target_version",
        f"""CASE
            WHEN {installed_parts("installed_version")} > feed_parts THEN 'ahead'
            WHEN contains(installed_version, '-') THEN 'prerelease'
            ELSE 'same_parts'
        END AS cause""",
    )
