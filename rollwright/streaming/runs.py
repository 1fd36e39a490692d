"""Incrementally maintained tables built from the installer run and console log streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollwright.functions.sql import exprs, literals, explode_records, named_struct
from rollwright.functions.times import time_bucket
from rollwright.operators.console import STARTED, STOPPED, UNINSTALLED
from rollwright.operators.runs import IS_FAILED
from rollwright.sources.scratch import materialize
from rollwright.sources.store import Transaction, Store
from rollwright.streaming.runner import (
    advance_event_time,
    deduplicate_batch,
    start_incremental_query,
    build_replacement_changes,
    filter_from_batch_min,
    filter_from_cutoffs,
    with_pending,
    with_week,
)

SESSION_GAP = "30 minutes"
RESTART_TIMEOUT_SECONDS = 60

_STOP_EVENT_KEY = ("run_id", "line_no")


def track_sessions(
    installer_runs: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Track each host's maintenance ``sessions`` and their ``runs``. A late-arriving run may merge two sessions."""
    runs = installer_runs.selectExpr(
        "run_id", "host_id", "started_at", "received_at", f"{IS_FAILED} AS failed"
    )
    return start_incremental_query(runs, store, _merge_sessions, every)


def track_restart_alerts(
    run_lines: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``alerts`` for service stops with no start or uninstall event (``answers``) within the timeout.

    An alert opens when the stop event arrives and clears when a resolving event arrives, however late. Use
    :func:`get_current_alerts` to identify alerts that have not timed out yet.
    """
    service_events = run_lines.where(
        f"line IN ({literals([STOPPED, STARTED, UNINSTALLED])})"
    ).selectExpr(
        *_STOP_EVENT_KEY, "host_id", "logged_at", f"line = '{STOPPED}' AS is_stop"
    )
    return start_incremental_query(service_events, store, _merge_alerts, every)


def get_current_alerts(store: Store) -> DataFrame:
    """Return stored alerts, flagged ``pending`` until any stop, start or uninstall past their deadline is seen."""
    return with_pending(
        store.snapshot(),
        "alerts",
        f"stopped_at + INTERVAL {RESTART_TIMEOUT_SECONDS} SECONDS",
    )


def _merge_sessions(batch: DataFrame, draft: Transaction) -> None:
    new_runs = draft.append("runs", deduplicate_batch(batch, draft, "run_id", ["runs"]))
    # Runs in the same gap-sized time bucket always share a session, so pre-aggregating reduces even the
    # busiest host to 48 spans per day before any window function runs.
    spans = _merge_session_spans(
        new_runs.selectExpr(
            "host_id",
            f"{time_bucket('started_at', SESSION_GAP)} AS number",
            "started_at AS session_start",
            "struct(started_at, run_id, failed) AS last_run",
            "1L AS n_runs",
            "bigint(failed) AS n_failed",
        )
    )
    # Sessions are keyed and laid out by last start time, so the scan skips those that ended before the cutoff.
    cutoffs = new_runs.groupBy("host_id").agg(
        *exprs(f"min(started_at) - INTERVAL '{SESSION_GAP}' AS cut")
    )
    affected_sessions = spans.limit(0)
    if "sessions" in draft.tables:
        affected_sessions = materialize(
            filter_from_cutoffs(
                draft.read("sessions"), "last_start", cutoffs, "host_id"
            ).select(spans.columns)
        )
    host_window = "PARTITION BY host_id ORDER BY session_start, last_run"
    previous_last_start = f"max(last_run.started_at) OVER ({host_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    numbered_spans = (
        spans.unionByName(affected_sessions)
        .selectExpr(
            "*",
            f"session_start > {previous_last_start} + INTERVAL '{SESSION_GAP}' AS after_gap",
        )
        .selectExpr("*", f"count_if(after_gap) OVER ({host_window}) AS number")
    )
    sessions = _merge_session_spans(numbered_spans).selectExpr(
        "*", "NOT last_run.failed AS ended_well"
    )
    keys = ["host_id", "week", "last_start"]
    draft.upsert(
        "sessions",
        build_replacement_changes(affected_sessions, sessions, keys),
        keys,
        filed_by="week",
    )


def _merge_session_spans(spans: DataFrame) -> DataFrame:
    agg_exprs = exprs(
        "min(session_start) AS session_start",
        "max(last_run) AS last_run",
        "sum(n_runs) AS n_runs",
        "sum(n_failed) AS n_failed",
    )
    merged = spans.groupBy("host_id", "number").agg(*agg_exprs)
    return with_week(
        merged.selectExpr("* EXCEPT (number)", "last_run.started_at AS last_start"),
        "last_start",
    )


def _merge_alerts(batch: DataFrame, draft: Transaction) -> None:
    columns_by_table = {
        "stops": [*_STOP_EVENT_KEY, "host_id", "logged_at"],
        "answers": [*_STOP_EVENT_KEY, "logged_at"],
    }
    new_events = draft.route(
        batch.distinct(), "if(is_stop, 'stops', 'answers')", columns_by_table
    )
    new_stops = new_events.where("part = 'stops'").selectExpr(
        *_STOP_EVENT_KEY, "host_id", "logged_at AS stopped_at"
    )
    alerts = draft.read("alerts", like=new_stops)
    open_alerts = filter_from_batch_min(
        alerts,
        "stopped_at",
        new_events,
        f"logged_at - INTERVAL {RESTART_TIMEOUT_SECONDS} SECONDS",
    )
    stops = new_stops.selectExpr("*", "false AS alerted").unionByName(
        open_alerts.selectExpr("*", "true AS alerted")
    )
    resolving_events = filter_from_batch_min(
        draft.read("answers"), "run_id", new_events, "run_id"
    )
    flagged_stops = _with_resolved_flag(
        stops,
        filter_from_batch_min(resolving_events, "logged_at", new_events, "logged_at"),
    )
    changes = flagged_stops.where("answered = alerted").selectExpr(
        *new_stops.columns, "answered AS _deleted"
    )
    draft.upsert("alerts", changes, _STOP_EVENT_KEY)
    advance_event_time(draft, new_events, "logged_at")


def _with_resolved_flag(stops: DataFrame, resolving_events: DataFrame) -> DataFrame:
    """Return one row per stop, flagged if a later log line in the same run resolves it within the timeout.

    To avoid a range join, time is split into timeout-sized buckets. A stop's timeout window covers the end of its
    own bucket and the start of the next, and a running maximum in each direction finds the highest resolving line
    number in each part.
    """
    timeout_us = RESTART_TIMEOUT_SECONDS * 10**6
    events = stops.selectExpr(
        "*",
        f"{time_bucket('stopped_at', '1 microsecond')} AS moment",
        f"moment + {timeout_us} AS deadline",
    )
    events = events.unionByName(
        resolving_events.selectExpr(
            "run_id",
            "line_no AS answer_no",
            f"{time_bucket('logged_at', '1 microsecond')} AS moment",
            "moment AS deadline",
        ),
        allowMissingColumns=True,
    )
    directions_expr = explode_records(
        [
            named_struct(
                backward="true", slot=f"moment DIV {timeout_us}", position="-moment"
            ),
            named_struct(
                backward="false", slot=f"deadline DIV {timeout_us}", position="deadline"
            ),
        ]
    )
    windowed_events = events.selectExpr("*", directions_expr).selectExpr(
        "*",
        "max(answer_no) OVER (PARTITION BY run_id, backward, slot ORDER BY position) AS highest_answer",
    )
    return (
        windowed_events.where("line_no IS NOT NULL")
        .groupBy(*_STOP_EVENT_KEY, "host_id", "stopped_at")
        .agg(
            *exprs(
                "bool_or(alerted) AS alerted",
                "bool_or((highest_answer > line_no) IS TRUE) AS answered",
            )
        )
    )
