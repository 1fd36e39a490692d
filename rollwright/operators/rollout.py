"""Rollout planning: the install or update outcome for each host, and operational views of the plan."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollwright.functions.sql import exprs, literal
from rollwright.functions.text import default_if_empty
from rollwright.functions.versions import NOTHING_NEWER, installed_parts, release_parts
from rollwright.operators import layout
from rollwright.operators.archives import (
    REQUIRED_ROLES,
    SHIPPED_FILES,
    with_layout,
    with_shipped_files,
)
from rollwright.operators.platform import (
    build_manager_attribute_sql,
    find_missing_requirements,
)
from rollwright.scale.running import materialize_ordered_blocks

SITE_SQL = default_if_empty("site", "unknown")


def plan(
    hosts: DataFrame,
    artifacts: DataFrame,
    digest_texts: DataFrame,
    *extra_cols: str,
    hashed: bool = False,
) -> DataFrame:
    """Return each host's ``outcome``, ``reason``, ``target_version`` and the ``artifact_id`` to install.

    ``hosts`` must include the eligibility, target and download columns; ``extra_cols`` are passed through. Archives
    are verified and opened only for hosts that are due an install. Local archives must be extractable but skip
    checksum verification. Set ``hashed`` to include the hashes of the shipped files.
    """
    decisions = hosts.selectExpr(
        "host_id",
        "project",
        "local_install IS TRUE AS is_local",
        "if(is_local, NULL, target_version) AS planned_version",
        "coalesce(gate_reason, if(NOT is_local AND target_version IS NULL, 'no_target', NULL)) AS refusal",
        f"refusal IS NULL AND (is_local OR force IS TRUE OR verdict != {NOTHING_NEWER}) AS is_due",
        "CASE WHEN NOT is_due THEN NULL WHEN is_local THEN local_artifact_id ELSE artifact_id END AS artifact_id",
        *extra_cols,
    )
    return with_shipped_files(decisions, artifacts, digest_texts, hashed).selectExpr(
        "host_id",
        "project",
        "is_local",
        """CASE
            WHEN NOT is_due THEN refusal
            WHEN NOT is_local AND result IS DISTINCT FROM 'ok' THEN coalesce(result, 'no_download')
            WHEN shipped IS NULL THEN 'bad_archive'
        END AS reason""",
        "coalesce('error:' || reason, if(is_due, 'install', 'up_to_date')) AS outcome",
        "planned_version AS target_version",
        "if(reason IS NULL, artifact_id, NULL) AS artifact_id",
        "shipped",
        "download",
        *extra_cols,
    )


def filter_planned_installs(rollout_plan: DataFrame) -> DataFrame:
    """Filter the output of :func:`plan` to hosts whose outcome is ``install``."""
    return rollout_plan.where("outcome = 'install'")


def check_local_installs(gated_hosts: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Return each local install's outcome, whether the host needs unzip, and any missing archive members."""
    local_hosts = gated_hosts.where("local_install").selectExpr(
        "host_id",
        "project",
        "gate_reason",
        "has_unzip",
        "local_artifact_id AS artifact_id",
    )
    return with_layout(with_shipped_files(local_hosts, artifacts)).selectExpr(
        "host_id",
        "coalesce('error:' || gate_reason, if(shipped IS NULL, 'error:bad_archive', 'install')) AS outcome",
        "NOT has_unzip AS needs_unzip",
        "missing_members",
        "has_helper",
    )


def classify_pin_changes(rollout_plan: DataFrame) -> DataFrame:
    """Classify each host's pinned version as a fresh install, upgrade, downgrade or reinstall.

    The plan must include ``installed_version`` and ``feed_version``.
    """
    parsed_versions = rollout_plan.selectExpr(
        "*",
        f"{release_parts('target_version')} AS pin",
        f"{installed_parts('installed_version')} AS installed",
    )
    return parsed_versions.selectExpr(
        "host_id",
        "target_version",
        "outcome",
        """CASE
            WHEN installed_version IS NULL THEN 'fresh'
            WHEN pin > installed THEN 'upgrade'
            WHEN pin < installed THEN 'downgrade'
            ELSE 'reinstall'
        END AS direction""",
        f"if(feed_version IS NULL, NULL, {release_parts('feed_version')} > pin) AS behind_feed",
    )


def summarize_rollout(rollout_plan: DataFrame) -> DataFrame:
    """Return outcome counts and the most common error per project and site, per project and overall.

    The plan must include ``site``.
    """
    grouped = rollout_plan.selectExpr(
        "project", f"{SITE_SQL} AS site", "outcome", "reason"
    ).groupBy("project", "site", "outcome", "reason")
    grouping_sets = grouped.count().groupingSets(
        [
            ("project", "site", "outcome", "reason"),
            ("project", "outcome", "reason"),
            ("outcome", "reason"),
        ],
        "project",
        "site",
        "outcome",
        "reason",
    )
    zero_count_row = rollout_plan.sparkSession.sql("SELECT 0L AS n")
    totals = (
        grouping_sets.agg(*exprs("sum(count) AS n"))
        .unionByName(zero_count_row, allowMissingColumns=True)
        .groupBy("project", "site")
        .agg(
            *exprs(
                "sum(n) AS n_hosts",
                "sum(if(outcome = 'install', n, 0)) AS n_install",
                "sum(if(outcome = 'up_to_date', n, 0)) AS n_up_to_date",
                "sum(if(reason IS NULL, 0, n)) AS n_error",
                "min_by(reason, if(reason IS NULL, NULL, struct(-n, reason))) AS top_reason",
            )
        )
    )
    level_sql = "CASE WHEN project IS NULL THEN 'fleet' WHEN site IS NULL THEN 'project' ELSE 'site' END"
    return totals.selectExpr(f"{level_sql} AS level", "*")


def compute_download_demand(rollout_plan: DataFrame) -> DataFrame:
    """Rank each site's downloads by the bytes saved by caching one copy. The plan must include ``site``."""
    downloads = (
        filter_planned_installs(rollout_plan)
        .where("NOT is_local")
        .selectExpr(f"{SITE_SQL} AS site", "artifact_id", "download.*")
    )
    demand = downloads.groupBy(*downloads.columns).agg(*exprs("count(*) AS n_hosts"))
    savings = demand.selectExpr(
        "site",
        "artifact_id",
        "url",
        "n_hosts",
        "n_hosts * size_bytes AS total_bytes",
        "(n_hosts - 1) * size_bytes AS saved_bytes",
    )
    ranked = materialize_ordered_blocks(
        savings, ["site"], ["saved_bytes DESC", "artifact_id"]
    ).running(n=("sum", "1"))
    return ranked.rows.selectExpr(*savings.columns, "int(n_before + 1) AS cache_order")


def sample_canaries(
    rollout_plan: DataFrame, hosts_per_canary: int = 20, seed: int = 0
) -> DataFrame:
    """Sample one in every ``hosts_per_canary`` installs, rounded up, stratified by project and build.

    The plan must include ``build``. Hosts are ordered by a seeded hash of their id, so the sample is uniform
    and reproducible.
    """
    candidates = filter_planned_installs(rollout_plan).selectExpr(
        "host_id", "project", "build", f"xxhash64(host_id, {seed}L) AS ticket"
    )
    ranked = materialize_ordered_blocks(
        candidates, ["project", "build"], ["ticket", "host_id"]
    ).running(n=("sum", "1"))
    sampled = ranked.rows.where(f"n_before * {hosts_per_canary} < n_overall")
    return sampled.selectExpr(
        "host_id", "project", "build AS machine", "n_overall AS n_group"
    )


def plan_prerequisite_installs(rollout_plan: DataFrame) -> DataFrame:
    """Return the package installs a plan triggers. Requires ``gate_reason``, ``manager`` and the command flags.

    Tools are installed on demand, even on hosts that fail at a later step: tput after the eligibility check,
    curl before the release feed is queried, and unzip once there is an archive to extract.
    """
    eligible_hosts = rollout_plan.where("gate_reason IS NULL").selectExpr(
        "*",
        """CASE
            WHEN is_local THEN 'local'
            WHEN outcome IN ('install', 'error:bad_archive') THEN 'install'
            ELSE 'up_to_date'
        END AS route""",
    )
    missing_commands = find_missing_requirements(
        eligible_hosts, "route", "manager"
    ).where("action = route")
    return missing_commands.selectExpr(
        "host_id",
        "command",
        "package",
        f"{build_manager_attribute_sql('install_command')} || ' ' || package AS command_line",
    )


def run_preflight_checks(
    planned_installs: DataFrame, stop_checks: DataFrame, observed_files: DataFrame
) -> DataFrame:
    """Return a ``verdict`` per host from :func:`filter_planned_installs`. Requires the three folder settings.

    A failed service stop aborts the install before anything is copied. The installer then copies archive members
    without checking that they exist, so a missing member leaves the old file, if any, in place. If it has to create
    the config folder, it restarts a running service with an empty config.
    """
    required_rules = {
        path_id: rule
        for path_id, rule in layout.PATH_RULES.items()
        if rule.member in REQUIRED_ROLES
    }
    missing_predicates = {
        path_id: f"shipped.{rule.member} IS NULL AND NOT {layout.is_present(literal(rule.unless))}"
        for path_id, rule in required_rules.items()
    }
    missing_names_sql = ", ".join(
        f"if({missing_predicates[path_id]}, {SHIPPED_FILES[rule.member]}, NULL)"
        for path_id, rule in required_rules.items()
    )
    leaves_file_missing = " OR ".join(
        f"{missing_predicates[path_id]} AND NOT {layout.is_present(path_id)}"
        for path_id in required_rules
    )
    has_config = layout.is_present(
        f"if({layout.USES_FRAGMENTS}, {layout.FRAGMENT_DIR}, {layout.CONFIG_DIR})"
    )
    path_ids = [
        *required_rules,
        layout.DATA_MARKER,
        layout.CONFIG_DIR,
        layout.FRAGMENT_DIR,
    ]
    stop_findings = stop_checks.selectExpr(
        "host_id", "finding AS stop_finding", "aborts"
    )
    hosts = layout.with_presence_bitmask(
        planned_installs, observed_files, path_ids
    ).join(stop_findings, "host_id", "left")
    return hosts.selectExpr(
        "host_id",
        "artifact_id",
        f"array_compact(array({missing_names_sql})) AS missing_members",
        "stop_finding",
        f"""CASE
            WHEN aborts THEN 'stop_fails'
            WHEN {leaves_file_missing} THEN 'broken'
            WHEN size(missing_members) > 0 THEN 'partial'
            WHEN stop_finding = 'other_unit' THEN 'wrong_service'
            WHEN stop_finding = 'ok' AND NOT {has_config} THEN 'blank_config'
            ELSE 'ready'
        END AS verdict""",
    )
