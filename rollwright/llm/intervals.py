"""Utilities for position intervals within documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollwright.functions.sql import exprs


def merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge adjacent or overlapping ``[start, end)`` intervals within each document."""
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY start, end"
    prev_max_end = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged = intervals.selectExpr(
        *keys, "start", "end", f"coalesce(start > {prev_max_end}, true) AS opens"
    )
    numbered = flagged.selectExpr(
        "*", f"count_if(opens) OVER ({window_spec}) AS stretch"
    )
    return (
        numbered.groupBy(*keys, "stretch")
        .agg(*exprs("min(start) AS start", "max(end) AS end"))
        .drop("stretch")
    )
