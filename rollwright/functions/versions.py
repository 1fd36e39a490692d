"""SQL expressions for the installer's version format and ordering.

This is not semantic versioning. A version always has three parts: the first, second and last dot-separated
fields, so ``5.4`` parses as (5, 4, 4) and ``1.2.3.4`` as (1, 2, 4). The ``-suffix`` is stripped only from
the installed version, which is why ``5.0.0`` never replaces ``5.0.0-rc1``.

Each part is parsed from its leading decimal digits and defaults to 0 if it has none. It is deliberately not
evaluated as shell arithmetic, where ``08`` is an error and ``1-2`` is negative.
"""

from __future__ import annotations

NEWER_RELEASE = 0
NOTHING_NEWER = 1
PINNED = 2

# Later major versions are launched with the "run" subcommand.
LAST_MAJOR_WITHOUT_RUN = 4


def with_v_prefix(version: str) -> str:
    """Add a leading ``v`` if it is missing; return null if the version is null or empty."""
    return f"CASE WHEN startswith({version}, 'v') THEN {version} WHEN {version} != '' THEN 'v' || {version} END"


def release_parts(version: str) -> str:
    """Parse a target version into a ``(major, minor, patch)`` struct. Structs compare field by field."""
    major = _extract_number(version, r"^v?([0-9]+)")
    minor = _extract_number(version, r"^[^.]*+\.([0-9]+)")
    patch = _extract_number(version, r"(?:^v?|\.)([0-9]++)[^.]*+\z")
    return f"named_struct('major', {major}, 'minor', {minor}, 'patch', {patch})"


def installed_parts(version: str) -> str:
    """Parse an installed version after stripping its suffix. All parts are 0 if nothing is installed."""
    return release_parts(f"substring_index({version}, '-', 1)")


def supersedes(release: str, installed: str, parts: str | None = None) -> str:
    """Check whether an update would replace ``installed`` with ``release``.

    Both versions must be normalized with :func:`with_v_prefix`. Pass precomputed :func:`release_parts` as
    ``parts`` to avoid parsing the same release for every row.
    """
    return f"(NOT ({release} <=> {installed}) AND {parts or release_parts(release)} > {installed_parts(installed)})"


def launch_mode(version: str) -> str:
    """Return ``run`` if this version of the program needs a subcommand to start, otherwise ``bare``."""
    return (
        f"if({release_parts(version)}.major > {LAST_MAJOR_WITHOUT_RUN}, 'run', 'bare')"
    )


def _extract_number(version: str, pattern: str) -> str:
    return f"coalesce(try_cast('0' || regexp_extract({version}, r'{pattern}', 1) AS BIGINT), 0)"
