"""Parse digest files, verify stored downloads, and match downloads to hosts.

Archives are hashed in the scan stage. Only ids, sizes and checksums are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollwright.functions.sql import compute_once, exprs
from rollwright.functions.urls import (
    DEFAULT_BASE_URL,
    DIGEST_SUFFIX,
    archive_name,
    archive_url,
)
from rollwright.scale.joins import skew_safe_join

# Digest file format: the algorithm/digest separator, the marker of a SHA-256 line, and the placeholder
# content for a release with no published digest file.
DIGEST_SEPARATOR = "= "
SHA256_MARKER = "256="
NO_DIGEST_PUBLISHED = "Not Found"

# Verification result, derived from the columns of with_checksum and get_expected_digests.
VERIFICATION_RESULT_SQL = """CASE
    WHEN sha256 IS NULL THEN 'no_download'
    WHEN expected IS NULL THEN 'no_digest'
    WHEN unpublished THEN 'unsupported'
    WHEN expected != sha256 THEN 'mismatch'
    ELSE 'ok'
END"""

_DIGEST_LINES_SQL = r"split(digest_text, '\n')"
_DIGEST_SQL = f"split_part(line, '{DIGEST_SEPARATOR}', 2)"
_IS_SHA256 = f"contains(line, '{SHA256_MARKER}')"


def parse_digest_lines(digest_texts: DataFrame) -> DataFrame:
    """Parse each non-blank line of a digest file into an algorithm and a digest, without trimming whitespace."""
    lines = digest_texts.selectExpr(
        "artifact_id", f"posexplode({_DIGEST_LINES_SQL}) AS (position, line)"
    )
    return lines.where(r"line RLIKE r'[^ \t\r]'").selectExpr(
        "artifact_id",
        "position + 1 AS line_no",
        f"split_part(line, '{DIGEST_SEPARATOR}', 1) AS algorithm",
        f"{_DIGEST_SQL} AS digest",
        f"{_IS_SHA256} AS is_256",
    )


def get_expected_digests(digest_texts: DataFrame) -> DataFrame:
    """Extract each digest file's expected SHA-256. Multiple SHA-256 lines are concatenated so they never match."""
    return digest_texts.selectExpr(
        "artifact_id",
        "fetched_at AS digest_fetched_at",
        rf"array_join(transform(filter({_DIGEST_LINES_SQL}, line -> {_IS_SHA256}), line -> {_DIGEST_SQL}), '\n') AS expected",
        rf"trim(TRAILING '\n' FROM digest_text) = '{NO_DIGEST_PUBLISHED}' AS unpublished",
    )


def with_checksum(artifacts: DataFrame) -> DataFrame:
    """Add the ``sha256`` and ``size_bytes`` of the content, both null for a failed download."""
    return compute_once(
        artifacts, sha256="sha2(content, 256)", size_bytes="bigint(length(content))"
    )


def with_verification(artifacts: DataFrame, digest_texts: DataFrame) -> DataFrame:
    """Add the checksum, the ``expected`` digest and the ``result`` of an exact comparison between them."""
    checksums = with_checksum(artifacts).join(
        get_expected_digests(digest_texts), "artifact_id", "left"
    )
    return checksums.selectExpr("*", f"{VERIFICATION_RESULT_SQL} AS result")


def get_latest_per_url(downloads: DataFrame, column: str) -> DataFrame:
    """Return ``column`` from the latest download of each URL. Uploads have no URL and are excluded."""
    latest_value_sql = f"max_by({column}, struct(fetched_at, artifact_id)) AS {column}"
    return (
        downloads.where("url IS NOT NULL").groupBy("url").agg(*exprs(latest_value_sql))
    )


def with_download(
    hosts: DataFrame, artifacts: DataFrame, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """Add the archive name, URLs and ``artifact_id`` for each host's build and target version.

    The latest download is used regardless of its content, matching the behavior on the host.
    """
    hosts_with_url = hosts.selectExpr(
        "*",
        f"{archive_name('project', 'build')} AS artifact_name",
        f"{archive_url(base_url, 'project', 'target_version', 'build')} AS url",
    )
    hosts_with_artifact = skew_safe_join(
        hosts_with_url,
        get_latest_per_url(artifacts, "artifact_id"),
        "url",
        spread_by="host_id",
    )
    return hosts_with_artifact.selectExpr(
        "*", f"url || '{DIGEST_SUFFIX}' AS digest_url"
    )
