"""Derive releases, version changes and outages from stored "latest release" feed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollwright.functions.sql import compute_once, exprs, literal, named_struct
from rollwright.functions.text import field, first_line, remove_carriage_returns
from rollwright.functions.versions import release_parts, with_v_prefix
from rollwright.scale.joins import skew_safe_join
from rollwright.scale.timeline import group_consecutive_states
from rollwright.sources.scratch import materialize

TAG_KEY = "tag_name"
REJECT_REASONS = ("fetch_failed", "http_status", "ambiguous_tag", "no_tag")


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add ``status``, ``n_tags``, ``tag``, ``reject_reason`` and, for accepted responses, ``release_version``.

    As in the installer, the tag is extracted by splitting on delimiters rather than parsing JSON. The response,
    including headers, is split on commas and newlines. Exactly one segment must contain the key, and the tag is its
    fourth quote-delimited field. The status comes from the first hop, so redirects are rejected. Unlike on a host,
    a response with no tag or multiple tags is rejected instead of yielding an invalid version.
    Supports streaming DataFrames and does not deduplicate.
    """
    tag_pattern = rf"r'{TAG_KEY}[^,\n]*+'"
    segment_prefix_sql = rf"substring_index(substring_index(substring_index(_text, '{TAG_KEY}', 1), ',', -1), '\n', -1)"
    parsed_responses = compute_once(
        responses.selectExpr("*", f"{remove_carriage_returns('raw')} AS _text"),
        _status=field(first_line("raw"), 2),
        _quoted=f"""split_part({segment_prefix_sql} || regexp_extract(_text, {tag_pattern}, 0), '"', 4)""",
        n_tags=f"coalesce(regexp_count(_text, {tag_pattern}), 0)",
    )
    return parsed_responses.selectExpr(
        "* EXCEPT (_text, _status, _quoted)",
        r"CAST(if(_status RLIKE r'^[0-9]{1,9}\z', _status, NULL) AS INT) AS status",
        "if(n_tags = 1 AND _quoted != '', _quoted, NULL) AS tag",
        """CASE
            WHEN raw IS NULL THEN 'fetch_failed'
            WHEN (status BETWEEN 200 AND 299) IS NOT TRUE THEN 'http_status'
            WHEN n_tags > 1 THEN 'ambiguous_tag'
            WHEN tag IS NULL THEN 'no_tag'
        END AS reject_reason""",
        f"if(reject_reason IS NULL, {with_v_prefix('tag')}, NULL) AS release_version",
    )


def filter_accepted_responses(validated_responses: DataFrame) -> DataFrame:
    """Return the accepted responses without their raw text. Does not deduplicate."""
    return validated_responses.where("reject_reason IS NULL").selectExpr(
        "response_id", "project", "fetched_at", "release_version"
    )


def get_latest_releases(validated_responses: DataFrame) -> DataFrame:
    """Return each project's most recently reported version as ``feed_version``. It may not be the highest version."""
    latest_version_sql = (
        "max_by(release_version, struct(fetched_at, response_id)) AS feed_version"
    )
    return (
        filter_accepted_responses(validated_responses)
        .groupBy("project")
        .agg(*exprs(latest_version_sql))
    )


def aggregate_releases(validated_responses: DataFrame) -> DataFrame:
    """Return one row per project and release, with ``first_seen`` and the latest response's time and id (``newest``)."""
    aggregations = exprs(
        "min(fetched_at) AS first_seen",
        "max(struct(fetched_at, response_id)) AS newest",
    )
    return (
        filter_accepted_responses(validated_responses)
        .groupBy("project", "release_version")
        .agg(*aggregations)
    )


def with_latest_flag(releases: DataFrame) -> DataFrame:
    """Add ``is_latest`` to the output of :func:`aggregate_releases`. It is true for exactly one release per project."""
    latest_responses = releases.groupBy("project").agg(
        *exprs("max(newest) AS _last_word")
    )
    return skew_safe_join(releases, latest_responses, "project").selectExpr(
        "* EXCEPT (_last_word)", "newest = _last_word AS is_latest"
    )


def find_version_changes(validated_responses: DataFrame) -> DataFrame:
    """Find accepted responses whose version differs from the project's previous accepted response."""
    version_intervals = group_consecutive_states(
        filter_accepted_responses(validated_responses).distinct(),
        ["project"],
        "fetched_at",
        "response_id",
        "release_version",
        {},
    )
    interval_starts = materialize(
        version_intervals.selectExpr(
            "first_id AS response_id",
            "project",
            "first_at AS fetched_at",
            "previous_state AS previous_version",
            "state AS release_version",
        )
    )
    first_occurrences = interval_starts.groupBy("project", "release_version").agg(
        *exprs("min_by(response_id, struct(fetched_at, response_id)) AS debut_id")
    )
    changes = skew_safe_join(
        interval_starts.where("previous_version IS NOT NULL"),
        first_occurrences,
        "project",
        "release_version",
    ).selectExpr(
        "*",
        f"{release_parts('previous_version')} AS old",
        f"{release_parts('release_version')} AS new",
    )
    return changes.selectExpr(
        *interval_starts.columns,
        "CASE WHEN new > old THEN 'forward' WHEN new < old THEN 'backward' ELSE 'sideways' END AS direction",
        "response_id != debut_id AS seen_before",
    )


def find_outages(validated_responses: DataFrame, min_length: int = 2) -> DataFrame:
    """Find intervals of at least ``min_length`` consecutive rejected responses, each with its most frequent reason."""
    responses = validated_responses.selectExpr(
        "response_id", "project", "fetched_at", "reject_reason"
    ).distinct()
    reason_count_exprs = {
        reason: f"if(reject_reason = '{reason}', 1L, 0L)" for reason in REJECT_REASONS
    }
    status_intervals = group_consecutive_states(
        responses,
        ["project"],
        "fetched_at",
        "response_id",
        "reject_reason IS NULL",
        {"n_responses": "1L", **reason_count_exprs},
    )
    ranked_reasons_sql = ", ".join(
        named_struct(rank=f"-{reason}", reason=literal(reason))
        for reason in REJECT_REASONS
    )
    return status_intervals.where(
        f"NOT state AND n_responses >= {min_length}"
    ).selectExpr(
        "project",
        "first_id AS first_response_id",
        "first_at AS started_at",
        "next_at AS recovered_at",
        "n_responses",
        f"least({ranked_reasons_sql}).reason AS main_reason",
    )
