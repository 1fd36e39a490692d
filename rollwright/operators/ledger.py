"""Per-host ledger of installed and removed files, reconstructed from installer logs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollwright.functions.sql import exprs
from rollwright.functions.text import after_prefix, starts_with
from rollwright.operators.console import INSTALLED, REMOVED
from rollwright.scale.joins import skew_safe_join
from rollwright.scale.running import materialize_ordered_blocks
from rollwright.sources.scratch import materialize

_EVENT_ORDER_COLUMNS = ("logged_at", "run_id", "line_no")


def parse_file_events(run_lines: DataFrame) -> DataFrame:
    """Parse console lines into distinct install and removal events for absolute paths, stripping trailing slashes."""
    is_install, is_removal = (
        starts_with("line", f"{prefix}/") for prefix in (INSTALLED, REMOVED)
    )
    path_sql = (
        f"coalesce({after_prefix('line', INSTALLED)}, {after_prefix('line', REMOVED)})"
    )
    events = run_lines.where(f"{is_install} OR {is_removal}").selectExpr(
        "host_id",
        *_EVENT_ORDER_COLUMNS,
        f"{is_install} AS is_install",
        f"trim(TRAILING '/' FROM {path_sql}) AS path",
    )
    return events.distinct()


def replay_events(events: DataFrame) -> DataFrame:
    """Return the install count, latest install run and subsequent removal time for each host and installed path.

    Folder removals are recursive.
    """
    events = materialize(events)
    installs = events.where("is_install").groupBy("host_id", "path")
    installs = installs.agg(
        *exprs(
            "count(*) AS n_installs",
            f"max(struct({', '.join(_EVENT_ORDER_COLUMNS)})) AS last",
        )
    )
    installs = materialize(installs.selectExpr("* EXCEPT (last)", "last.*"))
    first_removals = _find_first_removals(installs, events.where("NOT is_install"))
    return installs.join(first_removals, ["host_id", "path"], "left").selectExpr(
        "host_id",
        "path",
        "n_installs",
        "run_id",
        "logged_at AS installed_at",
        "removed_at",
    )


def reconcile_with_scan(ledger: DataFrame, observed_files: DataFrame) -> DataFrame:
    """Compare a :func:`replay_events` ledger with the file scan and add a ``finding``. Symlinks are not followed."""
    scanned_hosts = observed_files.selectExpr(
        "host_id", "true AS is_scanned"
    ).distinct()
    observed_paths = observed_files.selectExpr(
        "host_id", "path", "true AS is_seen"
    ).distinct()
    return skew_safe_join(
        ledger.join(observed_paths, ["host_id", "path"], "left"),
        scanned_hosts,
        "host_id",
    ).selectExpr(
        *ledger.columns,
        """CASE
            WHEN is_scanned IS NULL THEN 'unscanned'
            WHEN removed_at IS NULL THEN if(is_seen, 'present', 'vanished')
            ELSE if(is_seen, 'reappeared', 'removed')
        END AS finding""",
    )


def _find_first_removals(installs: DataFrame, removals: DataFrame) -> DataFrame:
    """Return ``removed_at``, the time of the first subsequent removal, for each install that has one.

    Each install is added to the timelines of its path and all ancestor folders, where a running minimum finds the
    next removal. This avoids joining every file to every removal on hosts with many events.
    """
    removals = removals.selectExpr("host_id", "path AS root", *_EVENT_ORDER_COLUMNS)
    depths = installs.selectExpr(
        "*", "explode(sequence(1, size(split(path, '/')))) AS depth"
    )
    install_prefixes = depths.selectExpr(
        "host_id",
        "substring_index(path, '/', depth) AS root",
        *_EVENT_ORDER_COLUMNS,
        "path",
    )
    install_prefixes = skew_safe_join(
        install_prefixes,
        removals.selectExpr("host_id", "root").distinct(),
        "host_id",
        "root",
        how="semi",
    )
    timelines = install_prefixes.unionByName(removals, allowMissingColumns=True)
    latest_first = materialize_ordered_blocks(
        timelines,
        ["host_id", "root"],
        [f"{name} DESC" for name in _EVENT_ORDER_COLUMNS],
    )
    with_next_removal = latest_first.running(
        removal=("min", "if(path IS NULL, logged_at, NULL)")
    ).rows.where("path IS NOT NULL")
    return with_next_removal.groupBy("host_id", "path").agg(
        *exprs("min(removal_before) AS removed_at")
    )
