"""Exactly-once writes of streaming micro-batches to a store."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from rollwright.functions.times import time_bucket, week_start
from rollwright.scale.joins import skew_safe_join
from rollwright.sources.scratch import passing_steps
from rollwright.sources.store import Transaction, Snapshot, Store

BatchHandler = Callable[[DataFrame, Transaction], None]

_ARRIVAL_DAY_SQL = time_bucket("received_at", "1 day")
_MAX_PUSHDOWN_KEYS = 100


def start_incremental_query(
    stream: DataFrame,
    store: Store,
    handler: BatchHandler,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` for each micro-batch and commits its writes in one transaction.

    Without a ``trigger_interval`` (e.g. ``"1 minute"``), the query processes the available data and stops. The store
    records the last committed batch ID, so a batch that Spark replays after a restart is a no-op.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if store.snapshot().position >= [batch_id]:
            # Stateful operators commit their state only if their output is consumed.
            batch.write.format("noop").mode("append").save()
            return
        with passing_steps(store.spark), store.update([batch_id]) as txn:
            handler(batch, txn)

    return _start_query(stream, store, process_batch, trigger_interval, output_mode)


def start_incremental_query_by_arrival(
    stream: DataFrame,
    store: Store,
    handler: BatchHandler,
    trigger_interval: str | None = None,
    n_batches: int = 3,
) -> StreamingQuery:
    """Like :func:`start_incremental_query`, but split a backlog into up to ``n_batches`` ranges of ``received_at``.

    Each range covers whole days and is committed separately. A restart resumes after the last committed day.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        position = store.snapshot().position
        committed_day = position[1] if position[:1] == [batch_id] else -1
        with cached(batch):
            for last_day in _split_arrival_range(
                batch.where(f"{_ARRIVAL_DAY_SQL} > {committed_day}"), n_batches
            ) or [committed_day]:
                with passing_steps(store.spark), store.update(
                    [batch_id, last_day]
                ) as txn:
                    handler(
                        batch.where(
                            f"{_ARRIVAL_DAY_SQL} BETWEEN {committed_day + 1} AND {last_day}"
                        ),
                        txn,
                    )
                committed_day = last_day

    return _start_query(stream, store, process_batch, trigger_interval, "append")


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Persist a DataFrame for reuse within the block. If an executor is lost, Spark recomputes its partitions."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def filter_from_batch_min(
    stored: DataFrame, column: str, batch: DataFrame, batch_expr: str
) -> DataFrame:
    """Return stored rows at or above the batch minimum. File skipping works for numbers but not for timestamps."""
    return stored.where(col(column) >= batch.selectExpr(f"min({batch_expr})").scalar())


def filter_from_cutoffs(
    stored: DataFrame, time_col: str, cutoffs: DataFrame, *keys: str
) -> DataFrame:
    """Return stored rows whose ``time_col`` is at or after their key's ``cut`` in ``cutoffs``, with ``cut`` added.

    Spark does not push TIMESTAMP_NTZ predicates down to Parquet, so rows carry their timestamp's ``week`` as a date.
    Filtering on week and key lets the scan skip irrelevant files and pages. The keys with the earliest cutoffs are
    listed explicitly in the predicate, so a few late rows do not widen the scan for all other keys.
    """
    earliest_cutoffs = (
        cutoffs.orderBy("cut")
        .selectExpr(keys[0], week_start("cut"))
        .take(_MAX_PUSHDOWN_KEYS)
    )
    if not earliest_cutoffs:
        return stored.selectExpr("*", f"{time_col} AS cut").limit(0)
    in_listed_range, in_unlisted_range = (
        col("week") >= earliest_cutoffs[index][1] for index in (0, -1)
    )
    is_listed_key = col(keys[0]).isin([key for key, _ in earliest_cutoffs])
    candidates = stored.where(
        in_listed_range
        & (
            is_listed_key | in_unlisted_range
            if len(earliest_cutoffs) == _MAX_PUSHDOWN_KEYS
            else is_listed_key
        )
    )
    return skew_safe_join(candidates, cutoffs, *keys, how="inner").where(
        f"{time_col} >= cut"
    )


def with_week(rows: DataFrame, time_col: str) -> DataFrame:
    """Add the ``week`` column that :func:`filter_from_cutoffs` uses for data skipping."""
    return rows.selectExpr("*", f"{week_start(time_col)} AS week")


def advance_event_time(txn: Transaction, rows: DataFrame, time_col: str) -> None:
    """Store the maximum event time seen so far in the ``clock`` table, which is used to evaluate timeouts."""
    event_times = rows.selectExpr(f"{time_col} AS now")
    txn.replace(
        "clock",
        event_times.union(txn.read("clock", like=event_times)).selectExpr(
            "max(now) AS now"
        ),
    )


def with_pending(snapshot: Snapshot, table: str, deadline: str) -> DataFrame:
    """Read the table and flag rows as ``pending`` (not yet failed) until event time passes their deadline."""
    is_pending = expr(deadline) >= snapshot.read("clock").scalar()
    return snapshot.read(table).withColumn("pending", is_pending.eqNullSafe(True))


def deduplicate_batch(
    batch: DataFrame, txn: Transaction, key: str, tables: Sequence[str]
) -> DataFrame:
    """Return distinct batch rows not already in any of ``tables``. Duplicates must share the same ``received_at``."""
    distinct_rows = batch.distinct()
    stored = [
        txn.read(table).selectExpr(key, "received_at")
        for table in tables
        if table in txn.tables
    ]
    if not stored:
        return distinct_rows
    existing_keys = filter_from_batch_min(
        reduce(DataFrame.union, stored), "received_at", batch, "received_at"
    )
    return distinct_rows.join(
        filter_from_batch_min(existing_keys, key, batch, key), key, "anti"
    )


def build_replacement_changes(
    old: DataFrame, new: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build a change set that upserts the ``new`` rows and deletes keys found only in ``old``."""
    joined = new.selectExpr("*", "true AS _kept").join(
        old.selectExpr(*keys), list(keys), "full"
    )
    return joined.selectExpr(*new.columns, "_kept IS NULL AS _deleted")


def _split_arrival_range(batch: DataFrame, n_ranges: int) -> list[int]:
    """Split the batch's arrival days evenly into up to ``n_ranges`` ranges and return the last day of each."""
    first_day, last_day = batch.selectExpr(
        f"min({_ARRIVAL_DAY_SQL})", f"max({_ARRIVAL_DAY_SQL})"
    ).first()
    if first_day is None:
        return []
    return sorted(
        {
            first_day + (last_day - first_day) * step // n_ranges
            for step in range(1, n_ranges + 1)
        }
    )


def _start_query(
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
    output_mode: str,
) -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=f"{store.root}/_checkpoint")
