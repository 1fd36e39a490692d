"""Attribute each version change reported by a host to the installer run, if any, that caused it.

Cloned hosts share a host id, so many runs can overlap many changes. To avoid a many-to-many range join, each
installation's changes are indexed in order and each run is mapped to the index range it overlaps. That range is split
into aligned (dyadic) blocks of 1, 2, 4, ... changes, runs are aggregated per block, and each change is joined to the
one block of each size that contains it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollwright.functions.sql import exprs
from rollwright.operators.reports import INSTALLATION_KEY
from rollwright.scale.running import materialize_ordered_blocks
from rollwright.sources.scratch import materialize

_BLOCK_KEY = [*INSTALLATION_KEY, "level", "block"]
_CHANGE_KEY = [*INSTALLATION_KEY, "changed_at", "previous_version", "version"]
# Null-safe join key for the version, so that uninstalls also match.
_STATE_EXPR = "coalesce('at ' || version, 'absent') AS state"


def attribute_changes(
    changes: DataFrame, runs: DataFrame, effects: DataFrame
) -> DataFrame:
    """Return each change with its ``cause``, candidate run count (``n_runs``) and attributed ``run_id``.

    A run is a candidate if it was active between ``unchanged_at`` and ``changed_at``. A candidate matches if its row in
    ``effects`` has the new ``version``. If several match, the latest start is chosen, with ties broken by highest id.
    """
    indexed_changes, run_ranges = _index_changes_and_runs(changes, runs)
    effect_ranges = run_ranges.join(effects.selectExpr("run_id", _STATE_EXPR), "run_id")
    run_counts = _split_into_dyadic_blocks(run_ranges).groupBy(*_BLOCK_KEY).count()
    latest_runs = (
        _split_into_dyadic_blocks(effect_ranges)
        .groupBy(*_BLOCK_KEY, "state")
        .agg(*exprs("max(struct(started_at, run_id)) AS maker"))
    )
    change_blocks = indexed_changes.selectExpr(
        "*", _explode_levels("n_changes")
    ).selectExpr("*", "number >> level AS block", _STATE_EXPR)
    matches_by_change = (
        change_blocks.join(run_counts, _BLOCK_KEY, "left")
        .join(latest_runs, [*_BLOCK_KEY, "state"], "left")
        .groupBy(*_CHANGE_KEY)
    )
    return matches_by_change.agg(
        *exprs("coalesce(sum(count), 0) AS n_runs", "max(maker).run_id AS run_id")
    ).selectExpr(
        *_CHANGE_KEY,
        "n_runs",
        "CASE WHEN run_id IS NOT NULL THEN 'installer' WHEN n_runs > 0 THEN 'unconfirmed' ELSE 'outside' END AS cause",
        "run_id",
    )


def _index_changes_and_runs(
    changes: DataFrame, runs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the changes indexed by ``number``, and the overlapping runs with their index range ``[low, high)``."""
    change_intervals = materialize(changes).selectExpr(
        *_CHANGE_KEY, "array(unchanged_at, changed_at) AS ends"
    )
    run_intervals = runs.selectExpr(
        *INSTALLATION_KEY,
        "run_id",
        "array(started_at, coalesce(ended_at, started_at)) AS ends",
    )
    endpoints = change_intervals.unionByName(run_intervals, allowMissingColumns=True)
    endpoints = endpoints.selectExpr(
        "* EXCEPT (ends)", "posexplode(ends) AS (side, moment)"
    )
    running_counts = materialize_ordered_blocks(
        endpoints, INSTALLATION_KEY, ["moment", "side"]
    ).running(
        opened=("sum", "int(run_id IS NULL AND side = 0)"),
        closed=("sum", "int(run_id IS NULL AND side = 1)"),
    )
    endpoints = materialize(running_counts.rows)
    indexed_changes = endpoints.where("run_id IS NULL AND side = 1").selectExpr(
        *_CHANGE_KEY, "closed_before AS number", "closed_overall AS n_changes"
    )
    run_ranges = endpoints.where("run_id IS NOT NULL").groupBy(
        *INSTALLATION_KEY, "run_id"
    )
    run_ranges = run_ranges.agg(
        *exprs(
            "min_by(moment, side) AS started_at",
            "min_by(closed_before, side) AS low",
            "max_by(opened_before, side) AS high",
        )
    )
    return indexed_changes, run_ranges.where("low < high")


def _split_into_dyadic_blocks(ranges: DataFrame) -> DataFrame:
    """Split each range into the fewest blocks of size ``2 ** level`` that start at a multiple of their size."""
    block_bounds = ranges.selectExpr("*", _explode_levels("high - low")).selectExpr(
        "*", "-((-low) >> level) AS first_block", "high >> level AS end_block"
    )
    boundary_blocks_sql = "array(if(first_block % 2 = 1, first_block, NULL), if(end_block % 2 = 1, end_block - 1, NULL))"
    return block_bounds.where("first_block < end_block").selectExpr(
        "*", f"explode(array_compact({boundary_blocks_sql})) AS block"
    )


def _explode_levels(count_expr: str) -> str:
    return f"explode(sequence(0, length(bin({count_expr})) - 1)) AS level"
