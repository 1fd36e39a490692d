"""Parse feed responses as JSON and reconcile them with the installer's extracted tags and stored downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollwright.functions.documents import (
    get_integer_member,
    get_object_array_member,
    parse_strict_object,
    get_string_member,
    get_top_level_string,
    parse_typed_object,
    with_parseable_json,
)
from rollwright.functions.sql import compute_once, exprs
from rollwright.functions.urls import DEFAULT_BASE_URL, asset_url
from rollwright.operators.downloads import get_latest_per_url
from rollwright.operators.feed import TAG_KEY

_BODY_SQL = "if(contains(raw, '{'), substring(raw, instr(raw, '{')), NULL)"


def find_tag_mismatches(validated_responses: DataFrame) -> DataFrame:
    """Find 2xx responses where delimiter-based extraction and JSON parsing yield different tags."""
    successful_responses = _with_body(
        validated_responses.where("status BETWEEN 200 AND 299")
    )
    tags = compute_once(
        successful_responses, member=get_top_level_string("body", TAG_KEY)
    ).selectExpr(
        "response_id",
        "project",
        "tag AS text_tag",
        "nullif(member, '') AS json_tag",
        "CASE WHEN json_tag IS NULL THEN 'text_only' WHEN tag IS NULL THEN 'json_only' ELSE 'different' END AS kind",
    )
    return tags.where("text_tag IS DISTINCT FROM json_tag").distinct()


def extract_release_assets(validated_responses: DataFrame) -> DataFrame:
    """Extract each release's assets and their ``declared_size`` from its latest well-formed response."""
    bodies = _with_body(validated_responses.where("reject_reason IS NULL"))
    latest_bodies = (
        compute_once(bodies, well_formed=f"{parse_strict_object('body')} IS NOT NULL")
        .where("well_formed")
        .groupBy("project", "release_version")
        .agg(*exprs("max_by(body, struct(fetched_at, response_id)) AS body"))
    )
    assets = compute_once(latest_bodies, members=parse_typed_object("body")).selectExpr(
        "project",
        "release_version",
        f"explode_outer({get_object_array_member('members', 'assets')}) AS asset",
    )
    return (
        assets.selectExpr("*", f"{get_string_member('asset', 'name')} AS name")
        .where("name IS NOT NULL")
        .groupBy("project", "release_version", "name")
        .agg(*exprs(f"max({get_integer_member('asset', 'size')}) AS declared_size"))
    )


def audit_assets(
    release_assets: DataFrame, artifacts: DataFrame, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """Compare the size of each asset from :func:`extract_release_assets` with the latest stored download of its URL."""
    stored_sizes = artifacts.selectExpr(
        "artifact_id", "url", "fetched_at", "bigint(length(content)) AS stored_size"
    )
    assets_with_url = release_assets.selectExpr(
        "*", f"{asset_url(base_url, 'project', 'release_version', 'name')} AS url"
    )
    return assets_with_url.join(
        get_latest_per_url(stored_sizes, "stored_size"), "url", "left"
    ).selectExpr(
        "* EXCEPT (url)",
        """CASE
            WHEN stored_size IS NULL THEN 'not_stored'
            WHEN stored_size = declared_size THEN 'ok'
            ELSE 'size_differs'
        END AS finding""",
    )


def _with_body(responses: DataFrame) -> DataFrame:
    return with_parseable_json(
        responses.selectExpr("*", f"{_BODY_SQL} AS body"), "body", "body"
    )
