"""Traversals of graphs in which every node has at most one outgoing edge.

Both operators use pointer jumping: each pass at least doubles the distance covered from every node, so a chain of
a million nodes takes at most about 20 passes. Each pass is materialized, and resolved nodes are not rewritten.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation

from rollwright.functions.sql import exprs
from rollwright.scale.joins import skew_safe_join
from rollwright.sources.scratch import materialize

# All jumps in a pass join against the same table, so it is shuffled or broadcast only once.
JUMPS_PER_PASS = 3


def traverse_chains(
    edges: DataFrame,
    scope: Sequence[str] = (),
    sums: Sequence[str] = (),
    max_steps: float = math.inf,
) -> DataFrame:
    """Follow the edges from every node until a terminal node is reached.

    ``edges`` has one row per ``scope`` and ``node``. Each row either has an ``outcome`` (a terminal node) or points
    via ``ahead`` to another node in the same scope. Returns each path's final ``outcome``, its length ``n_steps``
    and the totals of the ``sums`` columns. The outcome is null for a path that never terminates, and may be null
    for one longer than ``max_steps``.
    """
    paths = edges.selectExpr(*scope, "node", "ahead", "outcome", "1L AS n_steps", *sums)
    sums = ["n_steps", *sums]
    resolved: list[DataFrame] = []
    distance = 1
    while True:
        # Any terminating path longer than the current distance has a terminating suffix of exactly that length.
        # If there is no such suffix, all unresolved paths lead into cycles.
        paths, may_terminate = _materialize_and_check(
            paths,
            f"bool_or(outcome IS NULL) AND bool_or(outcome IS NOT NULL AND n_steps = {distance})",
        )
        all_paths = _union_all([*resolved, paths])
        if not may_terminate or distance >= max_steps:
            return all_paths.drop("ahead")
        resolved.append(paths.where("outcome IS NOT NULL"))
        successors = all_paths.selectExpr(
            *scope,
            "node AS ahead",
            f"struct(ahead, outcome, {', '.join(sums)}) AS onward",
        )
        paths = paths.where("outcome IS NULL")
        for _ in range(JUMPS_PER_PASS):
            paths = _jump_pointers(paths, successors, scope, sums)
        distance *= 1 + JUMPS_PER_PASS


def compute_upstream_stats(edges: DataFrame) -> DataFrame:
    """For each ``node``, compute statistics on the upstream nodes that reach it by following ``ahead``.

    Returns ``on_ring`` (whether the node is on a cycle), ``n_upstream`` (excluding the node itself) and ``depth``
    (the length of the longest chain ending at the node, or null on a cycle). An ``ahead`` that references an
    unknown node is ignored.
    """
    nodes = edges.selectExpr(
        "node",
        "ahead",
        "node AS lowest",
        "1L AS n_reaching",
        "0L AS depth",
        "true AS fed",
    )
    resolved: list[DataFrame] = []
    distance = 1
    while True:
        nodes, changed = _materialize_and_check(
            _run_doubling_pass(nodes, distance), "bool_or(changed)"
        )
        if not changed:
            break
        resolved.append(nodes.where("ahead IS NULL AND NOT fed"))
        nodes = nodes.where("ahead IS NOT NULL OR fed").drop("ring", "changed")
        distance *= 2
    # Only cycle nodes still have `fed` set at convergence. A node that reaches a cycle is upstream of every node on it.
    component_sizes = (
        nodes.where("ring IS NOT NULL")
        .groupBy("ring")
        .agg(*exprs("count(*) AS n_members"))
    )
    cycle_nodes = skew_safe_join(
        nodes.where("fed"), component_sizes, "ring"
    ).selectExpr(
        "node",
        "true AS on_ring",
        "n_members - 1 AS n_upstream",
        "CAST(NULL AS BIGINT) AS depth",
    )
    non_cycle_nodes = _union_all([*resolved, nodes.where("NOT fed")]).selectExpr(
        "node", "false AS on_ring", "n_reaching - 1 AS n_upstream", "depth"
    )
    return non_cycle_nodes.unionByName(cycle_nodes)


def _jump_pointers(
    paths: DataFrame, successors: DataFrame, scope: Sequence[str], sums: Sequence[str]
) -> DataFrame:
    """Extend each unresolved path with the known path from the node it currently points to."""
    return skew_safe_join(
        paths, successors, *scope, "ahead", spread_by=", ".join([*scope, "node"])
    ).selectExpr(
        *scope,
        "node",
        "if(outcome IS NULL, onward.ahead, ahead) AS ahead",
        "coalesce(outcome, onward.outcome) AS outcome",
        *(f"{name} + if(outcome IS NULL, onward.{name}, 0) AS {name}" for name in sums),
    )


def _run_doubling_pass(nodes: DataFrame, distance: int) -> DataFrame:
    """Run one pointer-doubling pass of :func:`compute_upstream_stats`.

    On entry, ``ahead`` is ``distance`` hops downstream, ``lowest`` is the minimum node along that path, and
    ``n_reaching`` and ``depth`` cover the nodes fewer than ``distance`` hops upstream. ``fed`` is true if some node
    is exactly ``distance`` hops upstream. Once ``lowest`` converges on a cycle, it identifies that cycle.
    """
    predecessors = nodes.where("ahead IS NOT NULL").selectExpr(
        "ahead AS node", "n_reaching", "depth"
    )
    upstream_stats = predecessors.groupBy("node").agg(
        *exprs("sum(n_reaching) AS n_far", "max(depth) AS far_depth")
    )
    successors = nodes.selectExpr("node AS ahead", "ahead AS further", "lowest AS ring")
    return skew_safe_join(
        nodes.join(upstream_stats, "node", "left"),
        successors,
        "ahead",
        spread_by="node",
    ).selectExpr(
        "node",
        "further AS ahead",
        "least(lowest, ring) AS lowest",
        "ring",
        "n_reaching + coalesce(n_far, 0) AS n_reaching",
        f"coalesce(far_depth + {distance}, depth) AS depth",
        "n_far IS NOT NULL AS fed",
        "if(n_far IS NULL, fed, coalesce(ring < lowest, false)) AS changed",
    )


def _materialize_and_check(df: DataFrame, agg_condition: str) -> tuple[DataFrame, bool]:
    """Materialize ``df`` and evaluate a boolean aggregate in the same action. Task retries cannot affect the result."""
    observation = Observation()
    materialized = materialize(
        df.observe(observation, *exprs(f"{agg_condition} AS holds"))
    )
    return materialized, bool(observation.get["holds"])


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
