"""SQL expressions for ``TIMESTAMP_NTZ`` arithmetic, independent of the session time zone."""

from __future__ import annotations

_TIME_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def elapsed(start: str, end: str, unit: str) -> str:
    """Return the number of whole units (e.g. ``1 second``) from ``start`` to ``end``, truncated toward zero."""
    return f"((({end}) - ({start})) DIV INTERVAL '{unit}')"


def time_bucket(timestamp: str, width: str) -> str:
    """Return the index of the fixed-width time bucket (e.g. ``10 minutes``) containing ``timestamp``."""
    return elapsed(_TIME_ORIGIN, timestamp, width)


def day(timestamp: str) -> str:
    """Return the calendar date of a timestamp."""
    return f"CAST({timestamp} AS DATE)"


def week_start(timestamp: str) -> str:
    """Return the date of the Monday on or before a timestamp."""
    return f"date_sub({day(timestamp)}, weekday({day(timestamp)}))"
