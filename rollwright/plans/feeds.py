"""Jobs that parse and audit the release feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollwright.operators import feed, feed_audits
from rollwright.plans import views
from rollwright.sources.fleet import Fleet
from rollwright.sources.raw_files import read_response_folder


def extract_releases(
    spark: SparkSession, data_dir: str, from_files: bool = False
) -> DataFrame:
    """Parse each stored feed response into a release version or a reject reason.

    With ``from_files``, ``data_dir`` is a directory tree of raw responses instead of a directory of tables.
    """
    responses = (
        read_response_folder(spark, data_dir)
        if from_files
        else Fleet(spark, data_dir).responses
    )
    validated = feed.validate_responses(responses)
    return validated.selectExpr(
        "response_id",
        "project",
        "fetched_at",
        "status",
        "n_tags",
        "tag",
        "release_version",
        "reject_reason",
    ).distinct()


def feed_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every change to a feed's latest version, with the direction of the change."""
    return feed.find_version_changes(
        views.get_validated_responses(Fleet(spark, data_dir))
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a feed returned no valid response, with their main reject reason and end time."""
    return feed.find_outages(views.get_validated_responses(Fleet(spark, data_dir)))


def tag_rule_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find responses where the tag the installer would extract differs from the tag in the JSON."""
    return feed_audits.find_tag_mismatches(
        views.get_validated_responses(Fleet(spark, data_dir))
    )


def release_asset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each release's listed assets with the stored artifacts by name and size."""
    fleet = Fleet(spark, data_dir)
    release_assets = feed_audits.extract_release_assets(
        views.get_validated_responses(fleet)
    )
    return feed_audits.audit_assets(release_assets, fleet.artifacts, fleet.base_url)
