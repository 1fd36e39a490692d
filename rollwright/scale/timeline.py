"""Lag/lead and gaps-and-islands operators that avoid processing a key's entire history in one task.

Both operators use two passes. The first processes a key's rows within each range-partitioned block. The second
regroups only the boundary rows, at most two per block, and leaves the rest in their blocks. The rows a task
handles per key are therefore bounded by the block size or by twice the number of blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from rollwright.functions.sql import exprs
from rollwright.scale.blocks import with_range_blocks


def with_adjacent_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``previous`` and ``next`` structs of the adjacent rows' ``value_cols``, or null if there is no such row.

    ``order_by`` must be unique within a key.
    """
    struct_sql = f"struct({', '.join(value_cols)})"
    window_sql = _build_window_sql(keys, order_by)
    within_block_df = with_range_blocks(df, keys, order_by).selectExpr(
        "*",
        f"lag({struct_sql}) {window_sql} AS _previous",
        f"lead({struct_sql}) {window_sql} AS _next",
    )
    return _regroup_boundary_rows(
        within_block_df, "_previous IS NULL OR _next IS NULL"
    ).selectExpr(
        *df.columns,
        f"coalesce(_previous, lag({struct_sql}) {window_sql}) AS previous",
        f"coalesce(_next, lead({struct_sql}) {window_sql}) AS next",
    )


def group_consecutive_states(
    df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    id_col: str,
    state_expr: str,
    sum_exprs: Mapping[str, str],
) -> DataFrame:
    """Return one row per segment of consecutive rows with equal state, ordering by ``timestamp_col`` and ``id_col``.

    The output has the keys, ``state``, the first row's ``first_at`` and ``first_id``, the last row's ``last_at`` and
    the total of each of ``sum_exprs``. ``previous_state``, ``next_state`` and the start time ``next_at`` describe the
    adjacent segments and are null if there is no such segment. States are compared with null-safe equality.
    """
    segments_df = with_range_blocks(df, keys, [timestamp_col, id_col]).selectExpr(
        *keys,
        "_block",
        f"{state_expr} AS state",
        f"{timestamp_col} AS first_at",
        f"{id_col} AS first_id",
        f"{timestamp_col} AS last_at",
        "false AS _follows",
        "NULL AS previous_state",
        "NULL AS next_state",
        "NULL AS next_at",
        *(f"{expression} AS {name}" for name, expression in sum_exprs.items()),
    )
    regrouped_df = _regroup_boundary_rows(
        _merge_adjacent_segments(segments_df, keys, list(sum_exprs)),
        "NOT _follows OR next_at IS NULL",
    )
    return _merge_adjacent_segments(regrouped_df, keys, list(sum_exprs)).drop(
        "_block", "_follows"
    )


def _merge_adjacent_segments(
    segments_df: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Merge adjacent segments with equal state, preserving previous/next values resolved in an earlier pass."""
    window_sql = _build_window_sql(keys, ["first_at", "first_id"])
    flagged_df = segments_df.selectExpr(
        "*",
        f"lag(true, 1, false) {window_sql} AS _preceded",
        f"_follows OR NOT (lag(true, 1, false) {window_sql} AND lag(state) {window_sql} <=> state) AS _starts",
        f"coalesce(next_at, if(lead(state) {window_sql} <=> state, NULL, lead(first_at) {window_sql})) AS _ended_at",
        f"if(_follows, previous_state, lag(state) {window_sql}) AS _before",
        f"if(next_at IS NULL, lead(state) {window_sql}, next_state) AS _after",
    )
    grouped = flagged_df.selectExpr(
        "*", f"count_if(_starts) {window_sql} AS _number"
    ).groupBy(*keys, "_block", "_number", "state")
    return grouped.agg(
        *exprs(
            "min(first_at) AS first_at",
            "min(if(_starts, first_id, NULL)) AS first_id",
            "max(last_at) AS last_at",
            "bool_and(_preceded) AS _follows",
            "max(if(_starts, _before, NULL)) AS previous_state",
            "max(if(_ended_at IS NULL, NULL, _after)) AS next_state",
            "max(_ended_at) AS next_at",
            *(f"sum({name}) AS {name}" for name in sum_cols),
        )
    ).drop("_number")


def _regroup_boundary_rows(df: DataFrame, boundary_condition: str) -> DataFrame:
    """Reassign each key's block boundary rows to a single separate block."""
    return df.selectExpr(
        "* EXCEPT (_block)", f"if({boundary_condition}, NULL, _block) AS _block"
    )


def _build_window_sql(keys: Sequence[str], order_by: Sequence[str]) -> str:
    return (
        f"OVER (PARTITION BY {', '.join(keys)}, _block ORDER BY {', '.join(order_by)})"
    )
