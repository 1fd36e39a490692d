"""SQL expressions for host file paths. All operations are lexical and never follow symlinks."""

from __future__ import annotations


def normalize_folder(path: str) -> str:
    """Strip trailing slashes from a configured directory path; return null if it is null or empty."""
    return f"if({path} != '', trim(TRAILING '/' FROM {path}), NULL)"


def parent(path: str) -> str:
    """Return the part of the path before the last slash."""
    return (
        f"left({path}, length({path}) - length(substring_index({path}, '/', -1)) - 1)"
    )


def is_within(path: str, *roots: str) -> str:
    """Check whether the path equals or is under any of the roots. A null root never matches."""
    predicate = " OR ".join(
        f"startswith({path} || '/', {root} || '/')" for root in roots
    )
    return f"coalesce({predicate}, false)"


def resolve_symlink_target(link: str, target: str) -> str:
    """Return the absolute target path of a symlink, normalizing ``.``, ``..`` and repeated slashes."""
    segments = f"split(if(startswith({target}, '/'), {target}, {parent(link)} || '/' || {target}), '/')"
    return f"""aggregate(
        {segments},
        CAST(array() AS ARRAY<STRING>),
        (kept, segment) -> CASE
            WHEN segment IN ('', '.') THEN kept
            WHEN segment = '..' THEN slice(kept, 1, greatest(size(kept) - 1, 0))
            ELSE concat(kept, array(segment))
        END,
        kept -> '/' || array_join(kept, '/'))"""
