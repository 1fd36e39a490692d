"""Verify archives against digest files that arrive on a separate stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from rollwright.functions.sql import exprs
from rollwright.operators.downloads import (
    VERIFICATION_RESULT_SQL,
    get_expected_digests,
    with_checksum,
)
from rollwright.sources.scratch import materialize
from rollwright.sources.store import Transaction, Store
from rollwright.streaming.runner import (
    advance_event_time,
    start_incremental_query,
    filter_from_cutoffs,
    with_pending,
    with_week,
)

# Maximum gap between the fetch times of an archive and its digest file for the two to match.
PAIRING_TIMEOUT = "10 minutes"

_PAIR_COLUMNS = (
    "fetched_at",
    "sha256",
    "is_upload",
    "digest_fetched_at",
    "expected",
    "unpublished",
)


def verify_downloads(
    artifacts_df: DataFrame,
    digest_texts_df: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain one ``results`` row per download, buffering unmatched archives and digests in ``waiting``.

    An archive is ``no_digest`` until its digest arrives; :func:`get_current_results` shows whether it is still pending.
    Archives are hashed on read, so their content is never buffered. Uploads have no result and only evict their digest.
    """
    hashed_df = with_checksum(
        artifacts_df.withColumn("content", expr("if(url IS NULL, NULL, content)"))
    )
    archives_df = hashed_df.selectExpr(
        "artifact_id", "fetched_at", "sha256", "url IS NULL AS is_upload"
    )
    events_df = archives_df.unionByName(
        get_expected_digests(digest_texts_df), allowMissingColumns=True
    )
    return start_incremental_query(
        events_df.selectExpr("*", "coalesce(fetched_at, digest_fetched_at) AS since"),
        store,
        _match_archives_to_digests,
        trigger_interval,
    )


def get_current_results(store: Store) -> DataFrame:
    """Return stored results, marking those without a digest ``pending`` until event time passes the pairing timeout."""
    return with_pending(store.snapshot(), "results", "waits_until")


def _match_archives_to_digests(batch: DataFrame, draft: Transaction) -> None:
    """Match new and buffered events. The buffer is partitioned by time, so rows too old to match are skipped."""
    batch_df = materialize(batch)
    events_df = batch_df.selectExpr("*", "false AS was_waiting")
    if "waiting" in draft.tables:
        cutoffs_df = batch_df.groupBy("artifact_id").agg(
            *exprs(f"min(since) - INTERVAL '{PAIRING_TIMEOUT}' AS cut")
        )
        buffered_df = filter_from_cutoffs(
            draft.read("waiting"), "since", cutoffs_df, "artifact_id"
        )
        events_df = events_df.unionByName(
            buffered_df.selectExpr(*batch_df.columns, "true AS was_waiting")
        )
    merge_exprs = [
        *(f"max({name}) AS {name}" for name in _PAIR_COLUMNS),
        "max_by(since, was_waiting) AS since",
    ]
    flag_exprs = [
        "bool_or(was_waiting) AS was_waiting",
        "count(*) > 1 OR bool_or(is_upload) IS TRUE AS _deleted",
    ]
    pairs_df = materialize(
        events_df.groupBy("artifact_id").agg(*exprs(*merge_exprs, *flag_exprs))
    )
    draft.upsert("results", _build_verification_results(pairs_df), ["artifact_id"])
    changes_df = with_week(
        pairs_df.where("was_waiting OR NOT _deleted").drop("was_waiting"), "since"
    )
    draft.upsert("waiting", changes_df, ["artifact_id", "week"], filed_by="week")
    advance_event_time(draft, batch_df, "since")


def _build_verification_results(pairs_df: DataFrame) -> DataFrame:
    archives_df = pairs_df.where("NOT is_upload").selectExpr(
        "artifact_id",
        "sha256",
        "unpublished",
        f"abs(digest_fetched_at - fetched_at) <= INTERVAL '{PAIRING_TIMEOUT}' AS belongs",
        "if(belongs, expected, NULL) AS expected",
        "if(belongs, digest_fetched_at, NULL) AS digest_fetched_at",
        f"if(belongs OR sha256 IS NULL, NULL, fetched_at + INTERVAL '{PAIRING_TIMEOUT}') AS waits_until",
    )
    return archives_df.selectExpr(
        "artifact_id",
        f"{VERIFICATION_RESULT_SQL} AS result",
        "digest_fetched_at",
        "waits_until",
    )
