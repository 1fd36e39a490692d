"""Audit the files observed on hosts against the state the installer is expected to produce."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollwright.functions.documents import parse_strict_object, with_parseable_json
from rollwright.functions.paths import is_within, resolve_symlink_target, parent
from rollwright.functions.sql import compute_once, exprs, explode_records, named_struct
from rollwright.functions.text import is_set
from rollwright.functions.urls import DEFAULT_BASE_URL, archive_url
from rollwright.functions.versions import with_v_prefix
from rollwright.operators import layout
from rollwright.operators.archives import with_members, with_shipped_files
from rollwright.operators.downloads import get_expected_digests, with_checksum
from rollwright.operators.layout import expand_managed_paths, build_path_sql
from rollwright.operators.removal import ACTIVE_CONFIG_FOLDER
from rollwright.scale.chains import traverse_chains
from rollwright.scale.joins import skew_safe_join, prefilter_by_keys
from rollwright.sources.scratch import materialize

# Maximum number of symlinks Linux follows when resolving a path.
MAX_SYMLINK_HOPS = 40

_EMPTY_JSON_PATTERN = r"^[ \t\r\n]*+\{[ \t\r\n]*+\}[ \t\r\n]*+\z"


def find_permission_drift(hosts: DataFrame, observed_files: DataFrame) -> DataFrame:
    """Find modes, owners and groups that differ from what an install sets. ``hosts`` needs a ``has_nogroup`` column."""
    path_ids_with_mode = [
        path_id for path_id, rule in layout.PATH_RULES.items() if rule.wanted_mode
    ]
    managed_files = layout.match_managed_files(
        hosts, observed_files.where("kind != 'link'"), path_ids_with_mode, "has_nogroup"
    )
    files_with_rules = managed_files.selectExpr(
        "*", layout.build_explode_rules_sql(path_ids_with_mode)
    ).where(layout.is_present("path_id"))
    attributes_sql = explode_records(
        [
            named_struct(attribute="'mode'", expected="wanted_mode", actual="mode"),
            named_struct(
                attribute="'owner'",
                expected=f"if(stem = 'logs', '{layout.LOG_OWNER}', NULL)",
                actual="owner_name",
            ),
            named_struct(
                attribute="'group'",
                expected=f"if(stem = 'logs', {layout.LOG_GROUP}, NULL)",
                actual="group_name",
            ),
        ]
    )
    mismatches = files_with_rules.selectExpr("*", attributes_sql).where(
        "expected != actual"
    )
    return mismatches.selectExpr(
        "host_id", "path_id", "attribute", "path", "expected", "actual"
    ).distinct()


def classify_configs(hosts: DataFrame, observed_files: DataFrame) -> DataFrame:
    """Classify the JSON files in each host's active config folder and count the hosts sharing each custom config.

    Configs are classified in the scan stage and compared by hash, so their content is never shuffled.
    """
    candidates = observed_files.where(
        "kind = 'file' AND endswith(path, '.json') AND contains(path, '/')"
    )
    classified_files = compute_once(
        with_parseable_json(candidates, "content", "parseable"),
        state=f"""CASE
            WHEN content IS NULL THEN 'unread'
            WHEN content RLIKE r'{_EMPTY_JSON_PATTERN}' THEN 'placeholder'
            WHEN {parse_strict_object("parseable")} IS NULL THEN 'invalid'
            ELSE 'custom'
        END""",
    ).selectExpr(
        "host_id",
        "path",
        f"{parent('path')} AS folder",
        "state",
        "if(state = 'custom', unhex(sha2(content, 256)), NULL) AS content_hash",
    )
    active_folders = hosts.selectExpr("host_id", f"{ACTIVE_CONFIG_FOLDER} AS folder")
    configs = materialize(
        skew_safe_join(
            classified_files, active_folders, "host_id", "folder", how="semi"
        )
        .drop("folder")
        .distinct()
    )
    host_counts = configs.groupBy("content_hash").agg(
        *exprs("count(DISTINCT host_id) AS n_hosts_same")
    )
    return skew_safe_join(
        configs, host_counts, "content_hash", spread_by="host_id, path"
    ).drop("content_hash")


def summarize_orphaned_files(hosts: DataFrame, observed_files: DataFrame) -> DataFrame:
    """Summarize the config and log files remaining on each host where the program is not installed."""
    hosts_with_presence = layout.with_presence_bitmask(
        hosts, observed_files, [layout.PROGRAM]
    )
    folders = hosts_with_presence.where(
        f"NOT {layout.is_present(layout.PROGRAM)}"
    ).selectExpr(
        "host_id",
        f"{build_path_sql(layout.CONFIG_DIR)} AS config",
        f"{build_path_sql(layout.FRAGMENT_DIR)} AS fragments",
        f"{build_path_sql(layout.LOG_DIR)} AS logs",
    )
    orphaned_files = (
        skew_safe_join(observed_files, folders, "host_id", how="inner")
        .where(is_within("path", "config", "fragments", "logs"))
        .selectExpr(
            "host_id",
            "path",
            "kind",
            "startswith(path, logs || '/') AS is_log",
            "size_bytes",
            "modified_at",
        )
        .distinct()
    )
    return orphaned_files.groupBy("host_id").agg(
        *exprs(
            "count_if(kind = 'file') AS n_files",
            "coalesce(sum(size_bytes) FILTER (WHERE kind = 'file'), 0) AS total_bytes",
            "coalesce(sum(size_bytes) FILTER (WHERE kind = 'file' AND is_log), 0) AS log_bytes",
            "max(modified_at) AS last_modified",
        )
    )


def get_verified_files(artifacts: DataFrame, digest_texts: DataFrame) -> DataFrame:
    """Return the ``url``, ``name`` and ``sha256`` of every file in a download that passes verification.

    Archives are prefiltered against the expected digests during the scan, before they are opened.
    """
    expected_digests = get_expected_digests(digest_texts).selectExpr(
        "artifact_id", "expected AS sha256"
    )
    candidates = prefilter_by_keys(
        with_checksum(artifacts.where("url IS NOT NULL")),
        expected_digests,
        *expected_digests.columns,
    )
    verified_files = (
        with_members(candidates, hashed=True)
        .join(expected_digests, expected_digests.columns)
        .selectExpr("url", "inline(members)")
    )
    return verified_files.selectExpr("url", "name", "sha256")


def trace_binary_provenance(
    hosts: DataFrame,
    observed_files: DataFrame,
    verified_files: DataFrame,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """Match the binary of each host with a build to the output of :func:`get_verified_files` by name and checksum."""
    candidates = verified_files.selectExpr("name AS project", "sha256", "url")
    sources = materialize(prefilter_by_keys(candidates, hosts, "project").distinct())
    expected_binaries = hosts.selectExpr(
        "host_id",
        "project",
        f"{build_path_sql(layout.PROGRAM)} AS path",
        f"{archive_url(base_url, 'project', with_v_prefix('current_version'), 'build')} AS url",
    )
    observed_binaries = observed_files.where(
        layout.build_path_prefilter_sql([layout.PROGRAM])
    ).selectExpr("host_id", "path", "sha256")
    installed_binaries = expected_binaries.join(
        observed_binaries.distinct(), ["host_id", "path"]
    )
    first_sources = sources.groupBy("project", "sha256").agg(
        *exprs("min(url) AS first_url")
    )
    provenance = skew_safe_join(
        installed_binaries,
        sources.selectExpr("*", "true AS from_own_url"),
        "project",
        "sha256",
        "url",
    )
    return skew_safe_join(provenance, first_sources, "project", "sha256").selectExpr(
        "host_id",
        """CASE
            WHEN sha256 IS NULL THEN 'unhashed'
            WHEN from_own_url THEN 'expected'
            WHEN first_url IS NOT NULL THEN 'other_build'
            ELSE 'unknown'
        END AS verdict""",
        "if(from_own_url, url, first_url) AS source_url",
    )


def classify_data_files(
    hosts: DataFrame,
    observed_files: DataFrame,
    artifacts: DataFrame,
    digest_texts: DataFrame,
) -> DataFrame:
    """Compare the two data files of each installed host with those in its verified target archive.

    ``hosts`` must include the download's ``artifact_id`` and the presence bit for the data file freeze marker.
    """
    installed_hosts = hosts.where(is_set("current_version")).selectExpr(
        "host_id",
        "project",
        "dat_path",
        "artifact_id",
        f"{layout.is_present(layout.DATA_MARKER)} AS is_frozen",
    )
    data_path_ids = [layout.GEOIP, layout.GEOSITE]
    expected_files = expand_managed_paths(
        with_shipped_files(installed_hosts, artifacts, digest_texts, hashed=True),
        data_path_ids,
    ).selectExpr(
        "host_id",
        "path",
        "is_frozen",
        "substring(suffix, 2) AS file_name",
        f"if(result = 'ok', if(path_id = {layout.GEOIP}, shipped.geoip, shipped.geosite), NULL) AS wanted_sha256",
    )
    candidates = observed_files.where(layout.build_path_prefilter_sql(data_path_ids))
    actual_files = candidates.selectExpr(
        "host_id", "path", "kind", "sha256", "modified_at"
    ).distinct()
    return expected_files.join(actual_files, ["host_id", "path"], "left").selectExpr(
        "host_id",
        "file_name",
        "wanted_sha256",
        """CASE
            WHEN kind IS NULL THEN 'missing'
            WHEN sha256 IS NULL OR wanted_sha256 IS NULL THEN 'unknown'
            WHEN sha256 = wanted_sha256 THEN 'current'
            WHEN is_frozen THEN 'frozen'
            ELSE 'stale'
        END AS state""",
        "modified_at",
    )


def resolve_links(
    observed_files: DataFrame, max_links: int = MAX_SYMLINK_HOPS
) -> DataFrame:
    """Resolve each symlink on its host. Only full paths are matched; symlinked parent folders are not resolved."""
    links = (
        observed_files.where("kind = 'link'")
        .selectExpr("host_id", "path AS node", "link_target")
        .distinct()
    )
    target_sql = f"if({is_set('link_target')}, {resolve_symlink_target('node', 'link_target')}, NULL)"
    edges = materialize(links.selectExpr("host_id", "node", f"{target_sql} AS ahead"))
    files = observed_files.selectExpr("host_id", "path AS ahead", "kind", "sha256")
    target_files = prefilter_by_keys(files, edges, "host_id", "ahead").distinct()
    # A symlink with no target counts toward max_links but is excluded from the hop count.
    outcome_sql = named_struct(
        status="if(kind IS NULL, 'dangling', 'resolved')",
        final_path="coalesce(ahead, node)",
        sha256="sha256",
        idle_steps="int(ahead IS NULL)",
    )
    steps = skew_safe_join(edges, target_files, "host_id", "ahead").selectExpr(
        "*", f"if(kind = 'link', NULL, {outcome_sql}) AS outcome"
    )
    traversals = traverse_chains(steps, scope=["host_id"], max_steps=max_links)
    return traversals.selectExpr(
        "*", f"if(n_steps <= {max_links}, outcome, NULL) AS reached"
    ).selectExpr(
        "host_id",
        "node AS path",
        "coalesce(reached.status, 'loop') AS status",
        "reached.final_path",
        "int(n_steps - reached.idle_steps) AS hops",
        "reached.sha256",
    )
