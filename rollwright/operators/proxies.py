"""Dependency graph of hosts that use other hosts as download proxies."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollwright.functions.sql import named_struct
from rollwright.functions.text import is_set
from rollwright.scale.chains import compute_upstream_stats, traverse_chains
from rollwright.scale.joins import skew_safe_join


def resolve_proxy_chains(hosts: DataFrame) -> DataFrame:
    """Return the exit host and hop count of each host's proxy chain, and whether all of its proxies are running."""
    proxies = hosts.selectExpr(
        "host_id AS ahead",
        "proxy_host_id IS NULL AS is_exit",
        f"if({is_set('pids')}, 0L, 1L) AS n_stopped",
    )
    edges = hosts.selectExpr("host_id AS node", "proxy_host_id AS ahead")
    classified_edges = skew_safe_join(
        edges, proxies, "ahead", spread_by="node"
    ).selectExpr(
        "*",
        f"""CASE
            WHEN ahead IS NULL THEN {named_struct(status="'direct'", exit_host_id="node")}
            WHEN is_exit IS NULL THEN {named_struct(status="'broken'", exit_host_id="NULL")}
            WHEN is_exit THEN {named_struct(status="'chained'", exit_host_id="ahead")}
        END AS outcome""",
    )
    return traverse_chains(classified_edges, sums=["n_stopped"]).selectExpr(
        "node AS host_id",
        "coalesce(outcome.status, 'loop') AS status",
        "outcome.exit_host_id",
        "CASE status WHEN 'direct' THEN 0 WHEN 'chained' THEN int(n_steps) END AS hops",
        "if(status = 'chained', n_stopped = 0, NULL) AS all_running",
    )


def assign_restart_waves(hosts: DataFrame) -> DataFrame:
    """Assign each host the earliest restart wave after all of its dependents. Hosts in a cycle get a null wave."""
    return compute_upstream_stats(
        hosts.selectExpr("host_id AS node", "proxy_host_id AS ahead")
    ).selectExpr(
        "node AS host_id",
        "n_upstream AS n_dependents",
        "on_ring",
        "int(depth + 1) AS wave",
    )
