"""Derive run outcomes and metrics from the installer's console output.

A run's log lines are only aggregated, never collected or sorted, so runs can be arbitrarily long.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from rollwright.functions.sql import exprs, literals
from rollwright.functions.text import after_prefix, starts_with
from rollwright.functions.times import day, elapsed, week_start
from rollwright.scale.joins import skew_safe_join, prefilter_by_keys
from rollwright.scale.running import with_median_flag

# Prefixes of the log lines that mark a run's progress.
ERROR = "error: "
INSTALLED = "installed: "
REMOVED = "removed: "
TARGET = "info: target "
FETCHING = "info: fetching "
UNPACKED = "info: unpacked into "
NOW_AT = "info: now at "
# Log lines that must match exactly.
STOPPED = "info: service stopped"
STARTED = "info: service started"
UNINSTALLED = "info: uninstalled"
DECLINED = "declined, leaving"


def build_run_records(runs: DataFrame, run_lines: DataFrame) -> DataFrame:
    """Build one record per run with its ``outcome``. The start ``day`` is null for runs found only in ``run_lines``."""
    parsed_lines = run_lines.selectExpr(
        "run_id",
        "line_no",
        f"{starts_with('line', INSTALLED)} AS is_install",
        f"line = '{UNINSTALLED}' AS is_removal",
        f"{after_prefix('line', ERROR)} AS error",
        f"{after_prefix('line', NOW_AT)} AS reached",
    ).distinct()
    log_summaries = parsed_lines.groupBy("run_id").agg(
        *exprs(
            "count(*) AS n_lines",
            "count_if(is_install) AS n_installed",
            "bool_or(is_removal) AS removed",
            "min_by(error, if(error IS NULL, NULL, line_no)) AS first_error",
            "max_by(reached, if(reached IS NULL, NULL, line_no)) AS version",
        )
    )
    run_metadata = runs.selectExpr(
        "run_id", "host_id", "project", "exit_code", f"{day('started_at')} AS day"
    ).distinct()
    return run_metadata.join(log_summaries, "run_id", "full").selectExpr(
        "run_id",
        "host_id",
        "project",
        """CASE
            WHEN exit_code IS NULL THEN 'killed'
            WHEN exit_code != 0 THEN 'failed'
            WHEN version IS NOT NULL THEN 'installed'
            WHEN removed THEN 'removed'
            ELSE 'no_change'
        END AS outcome""",
        "first_error",
        "version",
        "coalesce(n_lines, 0) AS n_lines",
        "coalesce(n_installed, 0) AS n_installed",
        "day",
    )


def lines_for_runs(run_lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the deduplicated log lines of the given runs. Most other runs are filtered out during the scan."""
    run_ids = runs.selectExpr("run_id")
    return skew_safe_join(
        prefilter_by_keys(run_lines, run_ids, "run_id"), run_ids, "run_id", how="semi"
    ).distinct()


def last_installed_versions(run_lines: DataFrame) -> DataFrame:
    """Return the last installed ``version`` logged by each run."""
    last_version_sql = f"max_by({after_prefix('line', NOW_AT)}, line_no) AS version"
    return (
        run_lines.where(starts_with("line", NOW_AT))
        .groupBy("run_id")
        .agg(*exprs(last_version_sql))
    )


def version_effects(runs: DataFrame, run_lines: DataFrame) -> DataFrame:
    """Return runs that logged a new ``version``, regardless of outcome, and successful uninstalls (null version)."""
    effect_lines = run_lines.where(
        f"{starts_with('line', NOW_AT)} OR line = '{UNINSTALLED}'"
    )
    records = build_run_records(runs, effect_lines).where(
        "version IS NOT NULL OR outcome = 'removed'"
    )
    return records.selectExpr("run_id", "version")


def funnel(runs: DataFrame, run_lines: DataFrame) -> DataFrame:
    """Count the runs that reach each ordered stage (target, fetch, unpack, install) per project and week.

    The first pass finds each run's first target and last install; the second finds the fetch and unpack between them.
    """
    is_target = starts_with("line", TARGET)
    is_fetch = starts_with("line", FETCHING)
    boundary_lines = run_lines.where(f"{is_target} OR {starts_with('line', NOW_AT)}")
    bounds = boundary_lines.groupBy("run_id").agg(
        *exprs(
            f"min(if({is_target}, line_no, NULL)) AS targeted",
            f"max(if({is_target}, NULL, line_no)) AS installed",
        )
    )
    stage_events = run_lines.where(
        f"{is_target} OR {is_fetch} OR {starts_with('line', UNPACKED)}"
    ).selectExpr(
        "run_id",
        "line_no",
        f"{is_fetch} AS is_fetch",
        f"{starts_with('line', UNPACKED)} AS is_unpack",
    )
    progress = (
        skew_safe_join(
            stage_events, bounds.where("targeted IS NOT NULL"), "run_id", how="inner"
        )
        .groupBy("run_id")
        .agg(
            *exprs(
                "min(if(is_fetch AND line_no > targeted, line_no, NULL)) AS fetched",
                "max(if(is_unpack, line_no, NULL)) AS last_unpacked",
                "max(if(is_unpack AND line_no < installed, line_no, NULL)) AS unpacked_for_install",
            )
        )
    )
    run_metadata = runs.selectExpr(
        "run_id", "project", "exit_code", f"{week_start('started_at')} AS week"
    ).distinct()
    return (
        run_metadata.join(progress, "run_id")
        .groupBy("project", "week")
        .agg(
            *exprs(
                "count(*) AS n_targeted",
                "count(fetched) AS n_fetching",
                "count_if(last_unpacked > fetched) AS n_unpacked",
                "count_if(unpacked_for_install > fetched) AS n_installed",
                "count_if(unpacked_for_install > fetched AND exit_code = 0) AS n_succeeded",
            )
        )
    )


def downtime(runs: DataFrame, run_lines: DataFrame) -> DataFrame:
    """Aggregate service downtime per project and day, excluding uninstall runs."""
    run_projects = runs.selectExpr("run_id", "project").distinct()
    duration_counts = (
        _service_outages(run_lines)
        .join(run_projects, "run_id")
        .groupBy("project", "day", "ms")
        .count()
    )
    return (
        with_median_flag(duration_counts, ["project", "day"], "ms", "count")
        .groupBy("project", "day")
        .agg(
            *exprs(
                "sum(count) AS n_stops",
                "sum(if(ms IS NULL, count, 0)) AS n_not_restarted",
                "sum(ms * count) AS total_ms",
                "max(if(is_median, ms, NULL)) AS median_ms",
                "max(ms) AS max_ms",
            )
        )
    )


def unprivileged_calls(runs: DataFrame, run_lines: DataFrame) -> DataFrame:
    """Count total, declined, failed and successful runs per project and non-root user."""
    non_root_runs = (
        runs.where("uid != 0")
        .selectExpr("run_id", "project", "uid", "exit_code <=> 0 AS succeeded")
        .distinct()
    )
    declined_runs = (
        run_lines.where(f"line = '{DECLINED}'")
        .selectExpr("run_id", "true AS declined")
        .distinct()
    )
    return (
        non_root_runs.join(declined_runs, "run_id", "left")
        .groupBy("project", "uid")
        .agg(
            *exprs(
                "count(*) AS n_calls",
                "count(declined) AS n_declined",
                "count_if(declined IS NULL AND NOT succeeded) AS n_failed",
                "count_if(declined IS NULL AND succeeded) AS n_succeeded",
            )
        )
    )


def abandoned_work_folders(run_lines: DataFrame) -> DataFrame:
    """Find folders that a run extracted an archive into and did not remove afterwards.

    A run logs its new version only after cleanup, so that line implies removal even if the removal line is missing.
    """
    is_unpack = starts_with("line", UNPACKED)
    folder_events = run_lines.where(
        f"{is_unpack} OR {starts_with('line', REMOVED)}"
    ).selectExpr(
        "*",
        f"coalesce({after_prefix('line', UNPACKED)}, {after_prefix('line', REMOVED)}) AS folder",
    )
    completions = (
        run_lines.where(starts_with("line", NOW_AT))
        .groupBy("run_id")
        .agg(*exprs("max(line_no) AS ended_no"))
    )
    latest_events = folder_events.groupBy("run_id", "folder").agg(
        *exprs(
            "max_by(host_id, line_no) AS host_id",
            "max_by(logged_at, line_no) AS unpacked_at",
            f"max_by({is_unpack}, line_no) AS abandoned",
            "max(line_no) AS unpacked_no",
        )
    )
    abandoned_folders = skew_safe_join(
        latest_events.where("abandoned"), completions, "run_id"
    ).where("(ended_no > unpacked_no) IS NOT TRUE")
    return abandoned_folders.selectExpr("run_id", "folder", "host_id", "unpacked_at")


def frequent_errors(run_lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find error messages, with numbers masked, that account for roughly ``min_share`` or more of all error lines.

    Counts come from a fixed-size, mergeable top-k sketch. Its error is well below ``min_share / 4``, so a threshold of
    ``0.75 * min_share`` keeps every message at or above ``min_share`` and none below ``min_share / 2``.
    """
    n_candidates = math.ceil(2 / min_share)
    messages = run_lines.where(starts_with("line", ERROR)).selectExpr(
        "run_id",
        "line_no",
        f"regexp_replace({after_prefix('line', ERROR)}, '[0-9]+', '#') AS message",
    )
    sketch = messages.distinct().selectExpr(
        "count(*) AS n_errors",
        f"approx_top_k(message, {n_candidates}, {50 * n_candidates}) AS candidates",
    )
    frequent_messages = sketch.selectExpr("n_errors", "inline(candidates)").where(
        f"count >= {0.75 * min_share}D * n_errors"
    )
    return frequent_messages.selectExpr(
        "item AS message", "count AS n_estimate", "n_errors"
    )


def _service_outages(run_lines: DataFrame) -> DataFrame:
    """Return the ``day`` of each run's first service stop and the ``ms`` until restart (null if never restarted)."""
    first_stops = (
        run_lines.where(f"line IN ({literals([STOPPED, UNINSTALLED])})")
        .groupBy("run_id")
        .agg(
            *exprs(
                "min(line_no) AS stop_no",
                "min_by(logged_at, line_no) AS stopped_at",
                f"bool_or(line = '{UNINSTALLED}') AS removed",
            )
        )
    )
    service_events = run_lines.where(
        f"line IN ({literals([STOPPED, STARTED])})"
    ).selectExpr("run_id", "line_no", "logged_at", f"line = '{STARTED}' AS is_start")
    outages = (
        skew_safe_join(
            service_events, first_stops.where("NOT removed"), "run_id", how="inner"
        )
        .groupBy("run_id")
        .agg(
            *exprs(
                "min(stopped_at) AS stopped_at",
                "min_by(logged_at, if(is_start AND line_no > stop_no, line_no, NULL)) AS started_at",
            )
        )
    )
    return outages.selectExpr(
        "run_id",
        f"{day('stopped_at')} AS day",
        f"{elapsed('stopped_at', 'started_at', '1 millisecond')} AS ms",
    )
