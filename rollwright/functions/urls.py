"""SQL expressions for release archive names and URLs. Each evaluates to null if any input is null."""

from __future__ import annotations

from rollwright.functions.sql import literal
from rollwright.functions.text import after_prefix

DEFAULT_BASE_URL = "http://example.test"
ARCHIVE_SUFFIX = ".zip"
DIGEST_SUFFIX = ".dgst"


def archive_name(project: str, build: str) -> str:
    """Return the archive file name for a project and build."""
    return f"concat({project}, '-linux-', {build}, '{ARCHIVE_SUFFIX}')"


def asset_url(base_url: str, project: str, version: str, name: str) -> str:
    """Return the URL of a release asset."""
    return f"concat({literal(base_url)}, '/', {project}, '/', {version}, '/', {name})"


def archive_url(base_url: str, project: str, version: str, build: str) -> str:
    """Return the URL of the release archive for a build."""
    return asset_url(base_url, project, version, archive_name(project, build))


def project_from_url(base_url: str, url: str) -> str:
    """Extract the project name from a URL; null or empty if the URL does not match the expected format."""
    return f"regexp_extract({after_prefix(url, base_url + '/')}, '^([^/]++)/', 1)"
