"""Analysis of installer runs: requested actions, failure patterns and installed versions."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame

from rollwright.functions.sql import (
    compute_once,
    exprs,
    literals,
    explode_records,
    named_struct,
    map_lookup,
)
from rollwright.functions.text import is_set
from rollwright.operators import feed
from rollwright.operators.rollout import SITE_SQL
from rollwright.scale.joins import skew_safe_join
from rollwright.scale.running import materialize_ordered_blocks
from rollwright.scale.timeline import group_consecutive_states
from rollwright.sources.scratch import materialize

# Installer command-line options that set a proxy or select an action.
PROXY_OPTIONS = ("-p", "--proxy")
ACTIONS_BY_OPTION = {
    "--remove": "remove",
    "--version": "pinned",
    "-c": "check",
    "--check": "check",
    "-f": "force",
    "--force": "force",
    "-h": "help",
    "--help": "help",
    "-l": "local",
    "--local": "local",
}
ACTIONS_WITH_VALUE = ("pinned", "local")

# SQL predicate for failed runs. A killed run has a null exit code and counts as failed.
IS_FAILED = "exit_code IS DISTINCT FROM 0"


def with_action(runs: DataFrame) -> DataFrame:
    """Parse each run's command line into ``action``, ``value``, ``proxy`` and ``problem`` columns.

    A command line consists of zero or more proxy options with values, followed by the option that selects the action.
    """
    is_proxy_option = f"word IN ({literals(PROXY_OPTIONS)}) AND get(args, i + 1) != ''"
    candidate_indexes = f"transform(args, (word, i) -> if(i % 2 = 0 AND ({is_proxy_option}) IS NOT TRUE, i, NULL))"
    indexed = compute_once(
        runs,
        _n_words="coalesce(array_size(args), 0)",
        _at=f"coalesce(array_min({candidate_indexes}), array_size(args), 0)",
    )
    takes_value = f"_asked IN ({literals(ACTIONS_WITH_VALUE)})"
    parsed = indexed.selectExpr(
        "*",
        f"if(_at = _n_words, 'update', {map_lookup('get(args, _at)', ACTIONS_BY_OPTION)}) AS _asked",
        f"""CASE
            WHEN get(args, _at) IN ({literals(PROXY_OPTIONS)}) THEN 'missing_value'
            WHEN _asked IS NULL THEN 'unknown_option'
            WHEN {takes_value} AND NOT {is_set("get(args, _at + 1)")} THEN 'missing_value'
            WHEN _asked = 'remove' AND _at + 1 < _n_words THEN 'extra_words'
        END AS problem""",
        "if(problem IS NULL, _asked, 'error') AS action",
        f"if(problem IS NULL AND {takes_value}, get(args, _at + 1), NULL) AS value",
        "get(args, _at - 1) AS proxy",
    )
    return parsed.drop("_n_words", "_at", "_asked")


def find_failure_streaks(runs: DataFrame, min_length: int = 3) -> DataFrame:
    """Find streaks of at least ``min_length`` consecutive failed runs per host and project."""
    results = runs.selectExpr(
        "run_id", "host_id", "project", "started_at", f"{IS_FAILED} AS failed"
    ).distinct()
    streaks = group_consecutive_states(
        results,
        ["host_id", "project"],
        "started_at",
        "run_id",
        "failed",
        {"n_runs": "1L"},
    )
    return streaks.where(f"state AND n_runs >= {min_length}").selectExpr(
        "host_id",
        "project",
        "first_id AS first_run_id",
        "n_runs",
        "first_at AS first_failed_at",
        "last_at AS last_failed_at",
        "next_at AS recovered_at",
    )


def compute_trait_lift(
    runs: DataFrame, host_eligibility: DataFrame, min_runs: int = 30
) -> DataFrame:
    """Compute the failure rate lift of each trait and pair of traits, for runs on supported hosts."""
    traits = ("machine", "manager", "project", "proxied", "site")
    supported = host_eligibility.where("gate_reason IS NULL").selectExpr(
        "host_id",
        "build AS machine",
        "manager",
        "if(proxy_host_id IS NULL, 'no', 'yes') AS proxied",
        f"{SITE_SQL} AS site",
    )
    results = runs.selectExpr(
        "run_id", "host_id", "project", f"{IS_FAILED} AS failed"
    ).distinct()
    per_host = results.groupBy("host_id", "project").agg(
        *exprs("count(*) AS n_runs", "count_if(failed) AS n_failed")
    )
    totals = exprs("sum(n_runs) AS n_runs", "sum(n_failed) AS n_failed")
    profiles = (
        skew_safe_join(per_host, supported, "host_id", how="inner")
        .groupBy(*traits)
        .agg(*totals)
    )
    labels = [f"'{trait}=' || {trait}" for trait in traits]
    grouping_sets = [
        ("''", "''"),
        *((label, "''") for label in labels),
        *combinations(labels, 2),
    ]
    counts = materialize(
        profiles.selectExpr(
            "n_runs",
            "n_failed",
            explode_records(
                named_struct(trait_a=a, trait_b=b) for a, b in grouping_sets
            ),
        )
        .groupBy("trait_a", "trait_b")
        .agg(*totals)
        .where(f"n_runs >= {min_runs}")
    )
    overall_rate = counts.where("trait_a = ''").selectExpr("n_failed / n_runs").scalar()
    with_baseline = counts.where("trait_a != ''").withColumn(
        "overall_rate", overall_rate
    )
    return with_baseline.selectExpr(
        *counts.columns, "try_divide(n_failed / n_runs, overall_rate) AS lift"
    )


def installs_against_feed(
    runs: DataFrame, installed_versions: DataFrame, validated_responses: DataFrame
) -> DataFrame:
    """Compare the version installed by each update with the feed version as of the update's start time.

    Updates and feed responses are unioned into one timeline per project to match each update to the preceding response.
    """
    updates = (
        with_action(runs)
        .where("action IN ('update', 'force')")
        .selectExpr("run_id", "project", "started_at")
    )
    installs = (
        updates.distinct()
        .join(installed_versions, "run_id")
        .withColumnRenamed("started_at", "moment")
    )
    responses = feed.filter_accepted_responses(validated_responses).withColumnsRenamed(
        {"fetched_at": "moment", "release_version": "version"}
    )
    events = installs.unionByName(responses.distinct(), allowMissingColumns=True)
    timeline = materialize_ordered_blocks(
        events, ["project"], ["moment", "run_id", "response_id"]
    )
    first_seen = (
        timeline.rows.where("run_id IS NULL")
        .groupBy("project", "version")
        .agg(*exprs("min(moment) AS debut"))
    )
    with_last_response = timeline.running(
        answer=("max", "if(run_id IS NULL, struct(moment, response_id, version), NULL)")
    )
    return skew_safe_join(
        with_last_response.rows.where("run_id IS NOT NULL"),
        first_seen,
        "project",
        "version",
    ).selectExpr(
        "run_id",
        "version AS installed_version",
        "answer_before.version AS feed_version",
        "answer_before.moment AS feed_fetched_at",
        """CASE
            WHEN answer_before IS NULL THEN 'no_feed'
            WHEN version = feed_version THEN 'same'
            WHEN debut <= moment THEN 'stale'
            ELSE 'unseen'
        END AS finding""",
    )
