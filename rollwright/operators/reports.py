"""Parse host version reports and derive version history and adoption metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from rollwright.functions.sql import compute_once, exprs, explode_records, named_struct
from rollwright.functions.text import field, first_line
from rollwright.functions.times import day, elapsed
from rollwright.functions.versions import installed_parts, with_v_prefix
from rollwright.scale.joins import skew_safe_join
from rollwright.scale.running import with_median_flag
from rollwright.scale.timeline import group_consecutive_states
from rollwright.sources.scratch import materialize

INSTALLATION_KEY = ("host_id", "project")

# A sketch of 2**14 buckets has a standard error of 0.8 percent and takes at most 16 KiB.
HLL_LG_CONFIG_K = 14


def parse_reports(version_reports: DataFrame) -> DataFrame:
    """Add the version ``flag`` that produced output, the parsed ``version`` and the report's ``state``.

    Non-empty output from the old flag takes precedence, even if it has no version. Supports streaming input.
    """
    output_sql = "if(old_output != '', old_output, new_output)"
    return compute_once(
        version_reports, _word=field(first_line(output_sql), 2)
    ).selectExpr(
        "* EXCEPT (_word)",
        "CASE WHEN old_output != '' THEN 'old' WHEN new_output != '' THEN 'new' END AS flag",
        f"{with_v_prefix('_word')} AS version",
        "CASE WHEN flag IS NULL THEN 'absent' WHEN version IS NULL THEN 'unreadable' ELSE 'installed' END AS state",
    )


def filter_valid_reports(parsed_reports: DataFrame) -> DataFrame:
    """Drop unparseable reports and the raw output columns. A null ``version`` means the program is not installed."""
    return parsed_reports.where("state != 'unreadable'").selectExpr(
        *INSTALLATION_KEY, "reported_at", "report_id", "version"
    )


def get_latest_reports(reports: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest report per host, project and ``extra_keys``.

    ``reports`` comes from :func:`filter_valid_reports`. Supports streaming input.
    """
    keys = [*INSTALLATION_KEY, *extra_keys]
    value_cols = [
        name for name in ("reported_at", "report_id", "version") if name not in keys
    ]
    latest = reports.groupBy(*keys).agg(
        *exprs(f"max(struct({', '.join(value_cols)})) AS newest")
    )
    return latest.selectExpr(*keys, "newest.*")


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate :func:`filter_valid_reports` output by host, project and timestamp, keeping the highest id."""
    return get_latest_reports(reports, "reported_at")


def build_version_periods(observations: DataFrame, weight: str = "1L") -> DataFrame:
    """Build contiguous, non-overlapping periods in which a host ran one version of a project, or none.

    ``observations`` comes from :func:`deduplicate_reports`, and ``weight`` is SQL for the number of reports each
    row represents. Each period also includes the previous and next versions.
    """
    return group_consecutive_states(
        observations,
        INSTALLATION_KEY,
        "reported_at",
        "report_id",
        "version",
        {"n_reports": weight},
    ).selectExpr(
        *INSTALLATION_KEY,
        "first_at AS valid_from",
        "next_at AS valid_to",
        "state AS version",
        "n_reports",
        "previous_state AS previous_version",
        "next_state AS next_version",
    )


def find_version_transitions(observations: DataFrame) -> DataFrame:
    """Return the transitions between consecutive periods, as defined by :func:`build_version_periods`.

    ``unchanged_at`` is the time of the last report before the transition.
    """
    closed_periods = group_consecutive_states(
        observations, INSTALLATION_KEY, "reported_at", "report_id", "version", {}
    ).where("next_at IS NOT NULL")
    return closed_periods.selectExpr(
        *INSTALLATION_KEY,
        "last_at AS unchanged_at",
        "next_at AS changed_at",
        "state AS previous_version",
        "next_state AS version",
    )


def compute_daily_adoption(history: DataFrame, version_reports: DataFrame) -> DataFrame:
    """Count the hosts running each version at the end of each day, through the day of the last report.

    Each period contributes +1 on its start day and -1 on its end day. Only the running totals of these deltas
    are expanded to daily rows, so the cost does not scale with hosts times days.
    """
    deltas_sql = explode_records(
        [
            named_struct(day=day("valid_from"), change="1"),
            named_struct(day=day("valid_to"), change="-1"),
        ]
    )
    daily_deltas = (
        history.where("version IS NOT NULL")
        .selectExpr("project", "version", deltas_sql)
        .where("day IS NOT NULL")
        .groupBy("project", "version", "day")
        .agg(*exprs("sum(change) AS change"))
    )
    version_window = "OVER (PARTITION BY project, version ORDER BY day)"
    running_totals = daily_deltas.selectExpr(
        "*",
        f"sum(change) {version_window} AS n_hosts",
        f"lead(day) {version_window} AS next_change",
    )
    last_day = version_reports.selectExpr(day("max(reported_at)")).scalar()
    daily_counts = materialize(
        running_totals.where("n_hosts > 0")
        .withColumn("last_day", last_day)
        .selectExpr(
            "project",
            "version",
            "n_hosts",
            "explode(sequence(unix_date(day), coalesce(unix_date(next_change) - 1, unix_date(last_day)))) AS day_no",
        )
    )
    project_totals = daily_counts.groupBy("project", "day_no").agg(
        *exprs("sum(n_hosts) AS n_project")
    )
    # Force a sort-merge join: daily rows compress so well that Spark would otherwise broadcast millions of them.
    return skew_safe_join(
        daily_counts, project_totals.hint("merge"), "project", "day_no"
    ).selectExpr(
        "date_from_unix_date(day_no) AS day",
        "project",
        "version",
        "n_hosts",
        "n_hosts / n_project AS share",
    )


def compute_release_uptake(history: DataFrame, releases: DataFrame) -> DataFrame:
    """Compute adopter count, median adoption lag and rollbacks per release, excluding fresh installs."""
    release_keys = ["project", "release_version"]
    known_releases = materialize(releases.selectExpr(*release_keys, "first_seen"))
    is_rollback = f"next_version IS NOT NULL AND {installed_parts('next_version')} < {installed_parts('version')}"
    adoptions = (
        history.where("version IS NOT NULL AND previous_version IS NOT NULL")
        .selectExpr(
            *INSTALLATION_KEY,
            "version AS release_version",
            "valid_from",
            f"{is_rollback} AS went_back",
        )
        .groupBy("host_id", *release_keys)
        .agg(
            *exprs(
                "min(valid_from) AS adopted_at",
                "min_by(went_back, valid_from) AS went_back",
            )
        )
    )
    lag_counts = (
        skew_safe_join(adoptions, known_releases, *release_keys, how="inner")
        .selectExpr("*", f"{elapsed('first_seen', 'adopted_at', '1 second')} AS lag_s")
        .groupBy(*release_keys, "lag_s")
        .agg(*exprs("count(*) AS n", "count_if(went_back) AS n_back"))
    )
    release_stats = (
        with_median_flag(lag_counts, release_keys, "lag_s", "n")
        .groupBy(*release_keys)
        .agg(
            *exprs(
                "sum(n) AS n",
                "sum(n_back) AS n_back",
                "max(if(is_median, lag_s, NULL)) AS median_lag_s",
            )
        )
    )
    return known_releases.join(release_stats, release_keys, "left").selectExpr(
        *release_keys,
        "coalesce(n, 0) AS n_adopters",
        "median_lag_s",
        "coalesce(n_back, 0) AS n_rollbacks",
        "n_back / n AS rollback_rate",
    )


def build_daily_host_sketches(parsed_reports: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` per project and day of the hosts that reported the project as installed."""
    active_hosts = parsed_reports.where("state = 'installed'").selectExpr(
        "project", "host_id", f"{day('reported_at')} AS day"
    )
    return active_hosts.groupBy("project", "day").agg(
        *exprs(f"hll_sketch_agg(host_id, {HLL_LG_CONFIG_K}) AS sketch")
    )


def estimate_active_hosts(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day active hosts from the output of :func:`build_daily_host_sketches`."""
    week_window = "OVER (PARTITION BY project ORDER BY unix_date(day) RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)"
    return sketches.selectExpr(
        "project",
        "day",
        "hll_sketch_estimate(sketch) AS hosts_day",
        f"hll_sketch_estimate(hll_union_agg(sketch) {week_window}) AS hosts_week",
    )


def estimate_active_hosts_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate active hosts per project over an inclusive date range, from :func:`build_daily_host_sketches`."""
    in_range = sketches.where(
        f"day BETWEEN DATE '{start_date.isoformat()}' AND DATE '{end_date.isoformat()}'"
    )
    return in_range.groupBy("project").agg(
        *exprs("hll_sketch_estimate(hll_union_agg(sketch)) AS n_hosts")
    )
