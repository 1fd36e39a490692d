"""Incrementally maintained tables built from the version report stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollwright.functions.sql import exprs
from rollwright.functions.versions import supersedes
from rollwright.operators.reports import (
    INSTALLATION_KEY,
    get_latest_reports,
    deduplicate_reports,
    parse_reports,
    build_version_periods,
    filter_valid_reports,
)
from rollwright.scale.parallel import run_concurrently
from rollwright.sources.scratch import materialize
from rollwright.sources.store import Transaction, Store
from rollwright.streaming.runner import (
    deduplicate_batch,
    start_incremental_query,
    start_incremental_query_by_arrival,
    build_replacement_changes,
    filter_from_cutoffs,
    with_week,
)

_REPORT_COLUMNS = (*INSTALLATION_KEY, "reported_at", "report_id", "received_at")
_PERIOD_END_SQL = (
    "coalesce(valid_to, TIMESTAMP_NTZ '9999-12-31 23:59:59.999999') AS until"
)
_PERIOD_COLUMNS = (
    *INSTALLATION_KEY,
    "valid_from",
    "valid_to",
    "version",
    "n_reports",
    _PERIOD_END_SQL,
)


def track_installed_versions(
    version_reports: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain each host's latest reported version in ``installed`` and send unreadable reports to ``quarantine``."""
    parsed = parse_reports(version_reports).selectExpr(
        *_REPORT_COLUMNS,
        "version",
        "state",
        "if(state = 'unreadable', if(flag = 'old', old_output, new_output), NULL) AS output",
    )
    return start_incremental_query_by_arrival(parsed, store, _merge_installed, every)


def track_version_history(
    version_reports: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain each host's version history in ``periods``, along with the ``observations`` needed to rebuild it."""
    parsed = (
        parse_reports(version_reports)
        .where("state != 'unreadable'")
        .selectExpr(*_REPORT_COLUMNS, "version")
    )
    return start_incremental_query_by_arrival(
        parsed, store, _rebuild_affected_periods, every
    )


def track_outdated_hosts(
    version_reports: DataFrame,
    targeted_hosts: DataFrame,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``outdated``: hosts whose target comes from the feed and supersedes their latest reported version.

    Targets are snapshotted when the query starts, and a host is re-evaluated only when it sends a report.
    """
    feed_targets = materialize(
        targeted_hosts.where("target_source = 'feed'").selectExpr(
            *INSTALLATION_KEY, "target_version"
        )
    )

    def upsert_outdated(batch: DataFrame, draft: Transaction) -> None:
        # An inner join may skip reading the batch when there are no feed targets, leaving streaming state uncommitted.
        changes = batch.join(feed_targets, list(INSTALLATION_KEY), "left").selectExpr(
            *INSTALLATION_KEY,
            "version AS reported_version",
            "reported_at",
            "target_version",
            f"version IS NULL OR target_version IS NULL OR NOT {supersedes('target_version', 'version')} AS _deleted",
        )
        draft.upsert("outdated", changes, INSTALLATION_KEY)

    return start_incremental_query(
        get_latest_reports(filter_valid_reports(parse_reports(version_reports))),
        store,
        upsert_outdated,
        every,
        "update",
    )


def _merge_installed(batch: DataFrame, draft: Transaction) -> None:
    unreadable = batch.where("state = 'unreadable'").selectExpr(
        *_REPORT_COLUMNS, "output"
    )
    draft.append(
        "quarantine", deduplicate_batch(unreadable, draft, "report_id", ["quarantine"])
    )
    changes = get_latest_reports(filter_valid_reports(batch)).selectExpr(
        "*", "version IS NULL AS _deleted"
    )
    draft.upsert(
        "installed", changes, INSTALLATION_KEY, newest_by=["reported_at", "report_id"]
    )


def _rebuild_affected_periods(batch: DataFrame, draft: Transaction) -> None:
    """Rebuild each affected history from its earliest new report onward, leaving earlier history unchanged.

    Periods are keyed and laid out by end time, so open periods are stored separately and older ones are skipped.
    """
    keys = [*INSTALLATION_KEY, "week", "until"]
    observations = with_week(deduplicate_reports(batch), "reported_at")
    stored_reports = draft.read("observations", like=observations)
    new_reports = draft.append("observations", observations)
    if "periods" not in draft.tables:
        changes = with_week(
            build_version_periods(new_reports).selectExpr(*_PERIOD_COLUMNS), "until"
        )
    else:
        cutoffs = new_reports.groupBy(*INSTALLATION_KEY).agg(
            *exprs("min(reported_at) AS cut")
        )
        affected_reports, affected_periods = run_concurrently(
            batch.sparkSession,
            lambda: materialize(
                filter_from_cutoffs(
                    stored_reports, "reported_at", cutoffs, *INSTALLATION_KEY
                ).drop("cut")
            ),
            lambda: materialize(
                filter_from_cutoffs(
                    draft.read("periods"), "until", cutoffs, *INSTALLATION_KEY
                )
            ),
        )
        replay_reports = deduplicate_reports(
            affected_reports.unionByName(new_reports)
        ).selectExpr("*", "1L AS weight")
        rebuilt_periods = build_version_periods(
            replay_reports.unionByName(
                _truncate_periods_at_cutoff(affected_periods, affected_reports)
            ),
            "weight",
        ).selectExpr(*_PERIOD_COLUMNS)
        changes = build_replacement_changes(
            affected_periods, with_week(rebuilt_periods, "until"), keys
        )
    draft.upsert("periods", changes, keys, filed_by="week")


def _truncate_periods_at_cutoff(
    affected_periods: DataFrame, affected_reports: DataFrame
) -> DataFrame:
    """For each period spanning a cutoff, collapse the earlier part into one observation weighted by its report count."""
    period_weights = affected_periods.selectExpr(
        *INSTALLATION_KEY,
        "if(valid_from < cut, struct(valid_from, version), NULL) AS stump",
        "n_reports AS weight",
    )
    report_times = affected_reports.selectExpr(
        *INSTALLATION_KEY, "reported_at"
    ).distinct()
    return (
        period_weights.unionByName(
            report_times.selectExpr(*INSTALLATION_KEY, "NULL AS stump", "-1L AS weight")
        )
        .groupBy(*INSTALLATION_KEY)
        .agg(*exprs("max(stump) AS stump", "sum(weight) AS weight"))
        .where("stump IS NOT NULL")
        .selectExpr(
            *INSTALLATION_KEY,
            "stump.valid_from AS reported_at",
            "0L AS report_id",
            "stump.version",
            "weight",
        )
    )
