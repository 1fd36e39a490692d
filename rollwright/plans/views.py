"""Intermediate DataFrames shared by multiple jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollwright.operators import (
    downloads,
    feed,
    layout,
    platform,
    removal,
    reports,
    rollout,
    services,
    targets,
)
from rollwright.sources.fleet import Fleet


def get_validated_responses(fleet: Fleet) -> DataFrame:
    """Return every feed response with its release or reject reason."""
    return feed.validate_responses(fleet.responses)


def get_releases(fleet: Fleet) -> DataFrame:
    """Return every release seen in a feed."""
    return feed.aggregate_releases(get_validated_responses(fleet))


def get_verified_artifacts(fleet: Fleet) -> DataFrame:
    """Return every stored archive with its verification result."""
    return downloads.with_verification(fleet.artifacts, fleet.digest_texts)


def get_observations(fleet: Fleet) -> DataFrame:
    """Return the valid version reports, deduplicated by host, project and timestamp."""
    return reports.deduplicate_reports(
        reports.filter_valid_reports(reports.parse_reports(fleet.version_reports))
    )


def get_version_history(fleet: Fleet) -> DataFrame:
    """Return the periods in which each host ran each version, computed in batch from all reports."""
    return reports.build_version_periods(get_observations(fleet))


def get_host_eligibility(
    fleet: Fleet, hosts: DataFrame, *extra_facts: str
) -> DataFrame:
    """Return the hosts with their build, available commands and ineligibility reason, if any."""
    return platform.with_eligibility(
        hosts, fleet.fact_lines, fleet.host_commands, *extra_facts
    )


def get_host_targets(fleet: Fleet, hosts: DataFrame) -> DataFrame:
    """Return the hosts with their target version and update check verdict."""
    return targets.with_target(
        hosts, feed.get_latest_releases(get_validated_responses(fleet))
    )


def get_host_downloads(fleet: Fleet, hosts_with_build: DataFrame) -> DataFrame:
    """Return the hosts with their target version and the matching stored download."""
    return downloads.with_download(
        get_host_targets(fleet, hosts_with_build), fleet.artifacts, fleet.base_url
    )


def get_rollout_plan(
    fleet: Fleet,
    hosts_with_eligibility: DataFrame,
    *extra_columns: str,
    hashed: bool = False,
) -> DataFrame:
    """Return the rollout plan for the given hosts, including ``extra_columns`` and, if ``hashed``, file hashes."""
    return rollout.plan(
        get_host_downloads(fleet, hosts_with_eligibility),
        fleet.artifacts,
        fleet.digest_texts,
        *extra_columns,
        hashed=hashed,
    )


def get_removal_outcomes(fleet: Fleet) -> DataFrame:
    """Return every host with its removal outcome."""
    hosts = services.with_units(fleet.hosts, fleet.unit_lines)
    hosts = layout.with_presence_bitmask(
        hosts,
        fleet.observed_files,
        (*removal.REQUIRED_PATH_IDS, *removal.OPTIONAL_PATH_IDS),
    )
    return removal.with_removal_outcome(get_host_eligibility(fleet, hosts))
