"""Running totals, ranks and exact medians for groups of any size.

A window partitioned by group sorts the whole group in one task. To avoid that, rows are range-partitioned
into blocks of roughly equal size, and each row's running value within its block is combined with the totals
of the preceding blocks. Only those totals, one row per group and block, need a group-wide window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from rollwright.functions.sql import exprs
from rollwright.scale.blocks import with_range_blocks
from rollwright.sources.scratch import materialize

_MERGE_SQL_BY_AGGREGATE = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class OrderedBlocks:
    """Range-partitioned rows with a fixed order per group, created by :func:`materialize_ordered_blocks`."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    def running(self, **measures: tuple[str, str]) -> OrderedBlocks:
        """Add a running and an overall aggregate for each ``name=(function, expression)``, using sum, min or max.

        ``<name>_before`` covers the group's rows strictly before the current row; ``<name>_overall`` covers all of them.
        """
        keys_sql = ", ".join(self.keys)
        preceding_blocks_window = (
            f"OVER (PARTITION BY {keys_sql} ORDER BY _block {_PRECEDING_ROWS_FRAME})"
        )
        preceding_rows_window = f"OVER (PARTITION BY {keys_sql}, _block ORDER BY {', '.join(self.order)} {_PRECEDING_ROWS_FRAME})"
        total_exprs = []
        carry_exprs = []
        running_exprs = []
        for name, (agg_func, expression) in measures.items():
            total_exprs.append(f"{agg_func}({expression}) AS {name}")
            carry_exprs.append(
                f"{agg_func}({name}) {preceding_blocks_window} AS _{name}_carried"
            )
            carry_exprs.append(
                f"{agg_func}({name}) OVER (PARTITION BY {keys_sql}) AS {name}_overall"
            )
            running_sql = _MERGE_SQL_BY_AGGREGATE[agg_func].format(
                f"_{name}_carried", f"{agg_func}({expression}) {preceding_rows_window}"
            )
            running_exprs.append(f"{running_sql} AS {name}_before")
        block_keys = [*self.keys, "_block"]
        block_totals_df = (
            self.rows.groupBy(*block_keys)
            .agg(*exprs(*total_exprs))
            .selectExpr(*block_keys, *carry_exprs)
        )
        running_df = self.rows.join(block_totals_df, block_keys).selectExpr(
            "*", *running_exprs
        )
        return replace(
            self, rows=running_df.drop(*(f"_{name}_carried" for name in measures))
        )


def materialize_ordered_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> OrderedBlocks:
    """Range-partition rows into blocks and materialize them to keep block assignments stable. Keys must not be null."""
    return OrderedBlocks(
        materialize(with_range_blocks(df, keys, order_by)), keys, order_by
    )


def with_median_flag(
    counts_df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add ``is_median`` to a frequency table of distinct values, ignoring nulls.

    If there are two middle values, the lower one is flagged.
    """
    cumulative_df = (
        materialize_ordered_blocks(counts_df, keys, [value_col])
        .running(seen=("sum", f"if({value_col} IS NULL, 0, {weight_col})"))
        .rows
    )
    median_condition = f"(seen_overall + 1) DIV 2 BETWEEN seen_before + 1 AND seen_before + {weight_col}"
    return cumulative_df.selectExpr(
        *counts_df.columns,
        f"{value_col} IS NOT NULL AND {median_condition} AS is_median",
    )
