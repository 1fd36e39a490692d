"""Tables maintained incrementally from the stream of feed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollwright.functions.sql import exprs
from rollwright.operators.feed import validate_responses, with_latest_flag
from rollwright.scale.joins import skew_safe_join
from rollwright.sources.store import Transaction, Store
from rollwright.streaming.runner import (
    deduplicate_batch,
    start_incremental_query,
    start_incremental_query_by_arrival,
    filter_from_batch_min,
)

ALLOWED_LATENESS = "24 hours"
WINDOW_DURATION = "24 hours"
SLIDE_DURATION = "6 hours"

_RESPONSE_COLUMNS = ("response_id", "project", "fetched_at", "received_at")
_HEALTH_METRIC_CONDITIONS = {
    "n_responses": "true",
    "n_accepted": "reject_reason IS NULL",
    "n_fetch_failed": "reject_reason = 'fetch_failed'",
    "n_http_status": "reject_reason = 'http_status'",
    "n_bad_tag": "reject_reason IN ('no_tag', 'ambiguous_tag')",
}


def ingest_releases(
    responses_df: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain ``releases``, routing valid responses to ``accepted`` and rejected ones to ``quarantine``."""
    validated_df = validate_responses(responses_df).selectExpr(
        *_RESPONSE_COLUMNS,
        "release_version",
        "reject_reason",
        "if(reject_reason IS NULL, NULL, raw) AS raw",
    )
    return start_incremental_query_by_arrival(
        validated_df, store, _merge_releases, trigger_interval
    )


def track_latest_release(
    responses_df: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain ``latest`` with each project's latest accepted response and the outcome of its most recent poll."""
    latest_df = (
        validate_responses(responses_df)
        .groupBy("project")
        .agg(
            *exprs(
                "max(if(reject_reason IS NULL, struct(fetched_at, response_id, release_version), NULL)) AS answer",
                "max(struct(fetched_at, response_id, reject_reason)) AS poll",
            )
        )
        .selectExpr(
            "project",
            "answer.release_version",
            "answer.response_id",
            "answer.fetched_at",
            "poll.fetched_at AS last_polled_at",
            "poll.reject_reason AS last_reject_reason",
        )
    )
    return start_incremental_query(
        latest_df,
        store,
        lambda changes_df, draft: draft.upsert("latest", changes_df, ["project"]),
        trigger_interval,
        "update",
    )


def track_feed_health(
    responses_df: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain sliding-window counts per project in ``windows``, routing responses to ``counted`` or ``late``.

    Lateness is computed from each row's own timestamps, so which rows are excluded does not depend on arrival order.
    """
    validated_df = validate_responses(responses_df).selectExpr(
        *_RESPONSE_COLUMNS,
        "reject_reason",
        f"received_at > fetched_at + INTERVAL '{ALLOWED_LATENESS}' AS is_late",
        "if(is_late, raw, NULL) AS raw",
    )
    return start_incremental_query(
        validated_df, store, _merge_health_windows, trigger_interval
    )


def _merge_releases(batch: DataFrame, draft: Transaction) -> None:
    columns_by_table = {
        "accepted": [*_RESPONSE_COLUMNS, "release_version"],
        "quarantine": [*_RESPONSE_COLUMNS, "reject_reason", "raw"],
    }
    deduplicated_df = deduplicate_batch(
        batch, draft, "response_id", list(columns_by_table)
    )
    routed_df = draft.route(
        deduplicated_df,
        "if(reject_reason IS NULL, 'accepted', 'quarantine')",
        columns_by_table,
    )
    increments_df = routed_df.where("part = 'accepted'").selectExpr(
        "project",
        "release_version",
        "fetched_at AS first_seen",
        "struct(fetched_at, response_id) AS newest",
        "1L AS n_responses",
    )
    existing_df = draft.read("releases", like=increments_df).selectExpr(
        *increments_df.columns
    )
    merged_df = (
        skew_safe_join(
            existing_df,
            increments_df.selectExpr("project").distinct(),
            "project",
            how="semi",
        )
        .unionByName(increments_df)
        .groupBy("project", "release_version")
        .agg(
            *exprs(
                "min(first_seen) AS first_seen",
                "max(newest) AS newest",
                "sum(n_responses) AS n_responses",
            )
        )
    )
    releases_df = with_latest_flag(merged_df).selectExpr(
        "*", "newest.fetched_at AS last_seen"
    )
    draft.upsert("releases", releases_df, ["project", "release_version"])


def _merge_health_windows(batch: DataFrame, draft: Transaction) -> None:
    columns_by_table = {
        "counted": [*_RESPONSE_COLUMNS, "reject_reason"],
        "late": [*_RESPONSE_COLUMNS, "reject_reason", "raw"],
    }
    deduplicated_df = deduplicate_batch(
        batch, draft, "response_id", list(columns_by_table)
    )
    on_time_df = draft.route(
        deduplicated_df, "if(is_late, 'late', 'counted')", columns_by_table
    ).where("part = 'counted'")
    keys = ["project", "window_start"]
    increments_df = (
        on_time_df.selectExpr(
            "*",
            f"window(fetched_at, '{WINDOW_DURATION}', '{SLIDE_DURATION}').start AS window_start",
        )
        .groupBy(*keys)
        .agg(
            *exprs(
                *(
                    f"count_if({condition}) AS more_{name}"
                    for name, condition in _HEALTH_METRIC_CONDITIONS.items()
                )
            )
        )
    )
    existing_df = draft.read(
        "windows", like=increments_df.toDF(*keys, *_HEALTH_METRIC_CONDITIONS)
    )
    recent_df = filter_from_batch_min(
        existing_df,
        "window_start",
        on_time_df,
        f"fetched_at - INTERVAL '{WINDOW_DURATION}'",
    )
    totals_df = increments_df.join(recent_df, keys, "left").selectExpr(
        *keys,
        *(
            f"coalesce({name}, 0) + more_{name} AS {name}"
            for name in _HEALTH_METRIC_CONDITIONS
        ),
    )
    draft.upsert("windows", totals_df, keys)
