"""SQL expressions for command output and settings, where null and empty strings both mean "unset"."""

from __future__ import annotations

from rollwright.functions.sql import literal


def is_set(text: str) -> str:
    """Check whether the text is neither null nor empty. The result is never null."""
    return f"coalesce({text} != '', false)"


def default_if_empty(text: str, default: str) -> str:
    """Return the text, or the literal ``default`` if it is null or empty."""
    return f"if({text} != '', {text}, {literal(default)})"


def starts_with(text: str, prefix: str) -> str:
    """Check whether the text starts with the literal ``prefix``."""
    return f"startswith({text}, {literal(prefix)})"


def after_prefix(text: str, prefix: str) -> str:
    """Strip the literal ``prefix``; return null if the text does not start with it."""
    return (
        f"if({starts_with(text, prefix)}, substring({text}, {len(prefix) + 1}), NULL)"
    )


def remove_carriage_returns(text: str) -> str:
    """Remove all carriage returns from the text."""
    return rf"replace({text}, '\r', '')"


def first_line(text: str) -> str:
    """Return the text before the first newline, with carriage returns removed."""
    return remove_carriage_returns(rf"substring_index({text}, '\n', 1)")


def field(line: str, position: int) -> str:
    """Return the field at 1-based ``position``, splitting on runs of spaces and tabs; empty if out of range."""
    return rf"regexp_extract({line}, r'^[ \t]*+(?:[^ \t]++[ \t]++){{{position - 1}}}([^ \t]++)', 1)"


def has_word(line: str, word: str) -> str:
    """Check whether ``word`` occurs literally with no adjacent ASCII letter, digit or underscore.

    The substring check runs first so that the regex is compiled only for lines that could match.
    """
    escaped = rf"replace({word}, r'\E', r'\E\\E\Q')"
    pattern = rf"concat(r'(?<![A-Za-z0-9_])\Q', {escaped}, r'\E(?![A-Za-z0-9_])')"
    return f"(contains({line}, {word}) AND regexp_like({line}, {pattern}))"
