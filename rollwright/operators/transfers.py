"""Retry, reliability and latency metrics for feed, archive and digest downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollwright.functions.sql import exprs, explode_records, named_struct
from rollwright.functions.text import default_if_empty
from rollwright.functions.times import day, elapsed
from rollwright.functions.urls import ARCHIVE_SUFFIX, DIGEST_SUFFIX

# The installer's retry policy.
MAX_RETRIES = 5
RETRY_DELAY_SECONDS = 10
RETRY_BUDGET_SECONDS = 60

ROUTE_SQL = default_if_empty("proxy", "direct")

_IS_SUCCESS = "(http_status BETWEEN 200 AND 299) IS TRUE"
_IS_PROXY_FAILURE = (
    "http_status IS NULL OR http_status IN (408, 429) OR http_status >= 500"
)
_ATTEMPT_KEY = ("run_id", "url", "attempt_no")


def audit_retries(transfers: DataFrame) -> DataFrame:
    """Report download success and retry policy violations per run and URL.

    Each attempt is also emitted under the next attempt number, so grouping pairs consecutive attempts without a sort.
    """
    attempt_keys = explode_records(
        [
            named_struct(number="bigint(attempt_no)", own="true"),
            named_struct(number="attempt_no + 1L", own="false"),
        ]
    )
    attempts = (
        transfers.selectExpr("*", attempt_keys)
        .groupBy("run_id", "url", "number")
        .agg(
            *exprs(
                "max(if(own, started_at, NULL)) AS started_at",
                f"bool_or(own AND {_IS_SUCCESS}) AS succeeded",
                "max(if(own, NULL, started_at)) AS previous_start",
                "max(if(own, NULL, duration_ms)) AS previous_ms",
            )
        )
        .where("started_at IS NOT NULL")
    )
    retry_delay_us = f"{elapsed('previous_start', 'started_at', '1 microsecond')} - CAST(previous_ms AS DECIMAL(20)) * 1000"
    return attempts.groupBy("run_id", "url").agg(
        *exprs(
            "count(*) AS n_attempts",
            "max_by(succeeded, number) AS succeeded",
            f"max(number) > {1 + MAX_RETRIES} AS too_many",
            f"bool_or(({retry_delay_us} < {RETRY_DELAY_SECONDS * 10**6}) IS TRUE) AS too_soon",
            f"max(started_at) - min(started_at) > INTERVAL {RETRY_BUDGET_SECONDS} SECONDS AS too_late",
        )
    )


def compute_proxy_reliability(transfers: DataFrame, min_failures: int = 5) -> DataFrame:
    """Compare each proxy's daily failure rate with the previous seven days; a spike is more than twice that rate."""
    attempts = transfers.selectExpr(
        *_ATTEMPT_KEY,
        f"{ROUTE_SQL} AS proxy",
        f"{day('started_at')} AS day",
        f"{_IS_PROXY_FAILURE} AS failed",
    ).distinct()
    daily = attempts.groupBy("proxy", "day").agg(
        *exprs("count(*) AS n_attempts", "count_if(failed) AS n_failed")
    )
    prior_week_window = "OVER (PARTITION BY proxy ORDER BY unix_date(day) RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING)"
    with_baseline = daily.selectExpr(
        "*",
        f"sum(n_attempts) {prior_week_window} AS prior_attempts",
        f"sum(n_failed) {prior_week_window} AS prior_failed",
    )
    exceeds_threshold = "CAST(n_failed AS DECIMAL(18)) * prior_attempts > CAST(2 * prior_failed AS DECIMAL(18)) * n_attempts"
    return with_baseline.selectExpr(
        *daily.columns,
        "n_failed / n_attempts AS failure_rate",
        "prior_failed / prior_attempts AS prior_rate",
        f"(n_failed >= {min_failures} AND {exceeds_threshold}) IS TRUE AS spike",
    )


def estimate_duration_quantiles(
    transfers: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate p50, p95 and p99 durations of successful attempts per proxy and kind, with rank error 1/``accuracy``."""
    attempts = transfers.where(f"{_IS_SUCCESS} AND duration_ms IS NOT NULL")
    classified = (
        attempts.selectExpr(*_ATTEMPT_KEY, f"{ROUTE_SQL} AS proxy", "duration_ms")
        .distinct()
        .selectExpr(
            "*",
            f"""CASE
                WHEN endswith(url, '{ARCHIVE_SUFFIX}') THEN 'archive'
                WHEN endswith(url, '{DIGEST_SUFFIX}') THEN 'digest'
                ELSE 'feed'
            END AS kind""",
        )
    )
    quantiles = classified.groupBy("proxy", "kind").agg(
        *exprs(
            "count(*) AS n_attempts",
            f"approx_percentile(duration_ms, array(0.5, 0.95, 0.99), {accuracy}) AS ms",
        )
    )
    return quantiles.selectExpr(
        "* EXCEPT (ms)", "ms[0] AS p50_ms", "ms[1] AS p95_ms", "ms[2] AS p99_ms"
    )
