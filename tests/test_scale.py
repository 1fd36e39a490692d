"""Test that the skew-safe primitives match their naive equivalents and spread hot keys across partitions."""

from __future__ import annotations

import random
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql.functions import count, spark_partition_id

from rollwright.cli import JOBS
from rollwright.operators import proxies
from rollwright.scale.blocks import with_range_blocks
from rollwright.scale.joins import skew_safe_join, prefilter_by_keys
from rollwright.scale.running import with_median_flag, materialize_ordered_blocks
from rollwright.scale.timeline import group_consecutive_states, with_adjacent_rows
from tests import brute_force
from tests.brute_force.base import group_by
from tests.support.tables import assert_same_rows, timestamp_at, collect_rows

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Without this, AQE coalesces the blocks of a small table into a single partition.
NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def events():
    """Generate events with one hot key, many rare keys, timestamp ties, and state runs from one row to many blocks."""
    rng, rows = random.Random(1), []
    for event_id in range(4000):
        minute = rng.randrange(600)
        state = (
            rng.choice(["a", "b", None])
            if minute % 200 < 60
            else ["a", None, "b"][minute // 200]
        )
        rows.append(
            (
                rng.choice([0, 0, rng.randrange(300)]),
                timestamp_at(minutes=minute),
                event_id,
                state,
            )
        )
    return rows


@pytest.fixture(params=[3, 40])
def many_blocks(request, configure):
    configure(
        {**NO_PARTITION_COALESCING, "spark.sql.shuffle.partitions": request.param}
    )


def create_events_df(spark, events):
    table = pa.table(dict(zip(["key", "moment", "id", "value"], zip(*events))))
    return spark.createDataFrame(
        table, "key long, moment timestamp_ntz, id long, value string"
    )


def test_blocks_are_balanced_when_all_rows_share_key_and_timestamp(spark, many_blocks):
    skewed_df = spark.range(20_000).selectExpr(
        "id DIV 20000 AS key", "id DIV 20000 AS moment", "id"
    )
    sizes = [
        size
        for _, size in collect_rows(
            with_range_blocks(skewed_df, ["key"], ["moment", "id"])
            .groupBy("_block")
            .count()
        )
    ]
    assert max(sizes) < 2 * 20_000 / int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_adjacent_rows_match_lag_and_lead_across_blocks(spark, events, many_blocks):
    window = "OVER (PARTITION BY key ORDER BY moment, id)"
    expected = create_events_df(spark, events).selectExpr(
        "id", f"lag(id) {window} AS before", f"lead(id) {window} AS after"
    )
    result = with_adjacent_rows(
        create_events_df(spark, events), ["key"], ["moment", "id"], ["id"]
    )
    assert_same_rows(
        result.selectExpr("id", "previous.id AS before", "next.id AS after"),
        collect_rows(expected),
    )


def test_groups_consecutive_states_across_blocks(spark, events, many_blocks):
    expected, null_run = [], [(None,) * 4]
    for key, history in group_by(sorted(events), lambda row: row[0]).items():
        state_runs = [list(rows) for _, rows in groupby(history, lambda row: row[3])]
        for prev_rows, rows, next_rows in zip(
            [null_run, *state_runs], state_runs, [*state_runs[1:], null_run]
        ):
            expected.append(
                (
                    *rows[0],
                    rows[-1][1],
                    len(rows),
                    prev_rows[0][3],
                    next_rows[0][3],
                    next_rows[0][1],
                )
            )
    result = group_consecutive_states(
        create_events_df(spark, events), ["key"], "moment", "id", "value", {"n": "1L"}
    )
    columns = [
        "key",
        "first_at",
        "first_id",
        "state",
        "last_at",
        "n",
        "previous_state",
        "next_state",
        "next_at",
    ]
    assert_same_rows(result.select(columns), expected)


def test_running_aggregates_spread_hot_key_across_balanced_blocks(
    spark, events, configure
):
    configure(NO_PARTITION_COALESCING)
    ordered = materialize_ordered_blocks(
        create_events_df(spark, events), ["key"], ["moment DESC", "id"]
    )
    assert (
        max(size for _, size in collect_rows(ordered.rows.groupBy("_block").count()))
        < len(events) / 4
    )
    window = "OVER (PARTITION BY key ORDER BY moment DESC, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    expected = create_events_df(spark, events).selectExpr(
        "id",
        f"count(*) {window}",
        "count(*) OVER (PARTITION BY key)",
        f"min(id) {window}",
        f"max(value) {window}",
    )
    result = ordered.running(
        n=("sum", "1"), low=("min", "id"), high=("max", "value")
    ).rows
    assert_same_rows(
        result.select("id", "n_before", "n_overall", "low_before", "high_before"),
        collect_rows(expected),
    )


def test_median_is_lower_middle_value(spark, configure):
    configure(NO_PARTITION_COALESCING)
    rows = "(1, 10, 2), (1, 20, 2), (1, NULL, 9), (2, 10, 2), (2, 20, 3), (3, NULL, 1), (4, -5, 1)"
    counts = spark.sql(f"SELECT * FROM VALUES {rows} AS counts(key, value, n)")
    medians = with_median_flag(counts, ["key"], "value", "n").where("is_median")
    assert_same_rows(medians.select("key", "value"), [(1, 10), (2, 20), (4, -5)])


@pytest.mark.parametrize(
    "name", ["releases_behind", "installs_against_feed", "release_uptake_and_rollbacks"]
)
def test_jobs_match_brute_force_across_block_boundaries(spark, odd, configure, name):
    configure(NO_PARTITION_COALESCING)
    assert_same_rows(JOBS[name](spark, odd.data_dir), brute_force.JOBS[name](odd))


def test_skew_safe_join_splits_hot_key_when_plain_join_cannot(spark, configure):
    configure(
        {
            **NO_BROADCAST,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
        }
    )
    skewed_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha2(string(id), 256) AS payload"
    )
    lookup_df = (
        spark.range(400_000).selectExpr("id DIV 2 AS key").groupBy("key").count()
    )

    def uses_skew_join(joined):
        totals = (
            joined.groupBy("key")
            .agg({"payload": "max", "count": "sum"})
            .where("`sum(count)` > 2")
        )
        assert [row["sum(count)"] for row in totals.collect()] == [2 * 66_667]
        return "skew=true" in totals._jdf.queryExecution().executedPlan().toString()

    assert uses_skew_join(skew_safe_join(skewed_df, lookup_df, "key"))
    assert not uses_skew_join(skewed_df.join(lookup_df, "key", "left"))


def test_null_join_keys_are_spread_evenly_across_partitions(spark, configure):
    configure(
        {
            **NO_BROADCAST,
            **NO_PARTITION_COALESCING,
            "spark.sql.adaptive.skewJoin.enabled": "false",
        }
    )
    df = spark.range(40_000).selectExpr("id", "if(id % 10 = 0, id, NULL) AS key")
    joined = skew_safe_join(
        df,
        spark.range(40_000).selectExpr("id AS key", "1 AS found"),
        "key",
        spread_by="id",
    )
    partition_counts = collect_rows(
        joined.groupBy(spark_partition_id()).agg(count("*"), count("found"))
    )
    assert (
        sum(n_rows for _, n_rows, _ in partition_counts) == 40_000
        and sum(n_matched for *_, n_matched in partition_counts) == 4_000
    )
    assert max(n_rows for _, n_rows, _ in partition_counts) < 1.1 * 40_000 / 8


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    retained_keys = {
        key
        for (key,) in collect_rows(
            prefilter_by_keys(spark.range(500_000), spark.range(0, 500_000, 10), "id")
        )
    }
    assert retained_keys >= set(range(0, 500_000, 10))
    assert len(retained_keys) < 50_100


def test_proxy_operators_handle_long_chains_and_cycles(spark, configure):
    """Hosts 0 to 1024 form a chain; the rest form a 700-host cycle with a 275-host tail."""
    configure(NO_BROADCAST)
    proxy_expr = "CASE id WHEN 0 THEN NULL WHEN 1025 THEN 1724 ELSE id - 1 END"
    hosts = spark.range(2000).selectExpr(
        "id AS host_id",
        f"{proxy_expr} AS proxy_host_id",
        "if(id = 500, '', '1') AS pids",
    )
    chained = [(host, "chained", 0, host, host <= 500) for host in range(1, 1025)]
    looping = [(host, "loop", None, None, None) for host in range(1025, 2000)]
    assert_same_rows(
        proxies.resolve_proxy_chains(hosts),
        [(0, "direct", 0, 0, None), *chained, *looping],
    )
    chain = [(host, 1024 - host, False, 1025 - host) for host in range(1025)]
    cycle = [(host, 974, True, None) for host in range(1025, 1725)]
    tail = [(host, 1999 - host, False, 2000 - host) for host in range(1725, 2000)]
    assert_same_rows(proxies.assign_restart_waves(hosts), [*chain, *cycle, *tail])
