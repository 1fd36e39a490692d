"""Service units on each host and their start commands."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollwright.functions.paths import parent
from rollwright.functions.sql import exprs, explode_records, named_struct
from rollwright.functions.text import field, has_word, is_set, starts_with
from rollwright.functions.versions import launch_mode
from rollwright.operators import layout
from rollwright.operators.layout import USES_FRAGMENTS, build_path_sql
from rollwright.scale.joins import skew_safe_join, prefilter_by_keys
from rollwright.sources.scratch import materialize

# SQL predicate on with_units output: the installer detects a running service and therefore stops it first.
IS_RUNNING = f"(known AND {is_set('pids')})"

_INSTANCE_LINE_PATTERN = r"^[ \t●]*+([^ \t]+@[^ \t]+\.service)(?![^ \t])"
_INSTANCE_NAME_SQL = "substring(unit, length(project) + 2, length(unit) - length(project || '@.service'))"
_LISTED_UNIT_PATTERN = r"^[ \t]*+(?:●[ \t]++)?+([^ \t]++)"
_CONFIG_OPTION_PATTERN = r"(?s) -(config|confdir) (.*)"
_EXEC_START_PATTERN = r"(?dm)^[ \t\r]*+ExecStart=(.*+)"


def with_units(hosts: DataFrame, unit_lines: DataFrame) -> DataFrame:
    """Add the host's running instances as sorted ``units``, or the default unit with ``used_default`` set.

    Also adds ``known``: whether the service manager has any unit file for the project. Multiple instances stay
    separate array elements here, whereas a host would pass them to the service manager as a single name.
    """
    host_units = _match_project_unit_lines(hosts, unit_lines).groupBy("host_id")
    host_units = host_units.agg(
        *exprs(
            "collect_set(instance) AS _instances", "bool_or(instance IS NULL) AS _known"
        )
    )
    return hosts.join(host_units, "host_id", "left").selectExpr(
        "* EXCEPT (_instances, _known)",
        "_known IS TRUE AS known",
        "(size(_instances) > 0) IS NOT TRUE AS used_default",
        "if(used_default, array(project || '.service'), sort_array(_instances)) AS units",
    )


def plan_restarts(hosts: DataFrame, unit_lines: DataFrame) -> DataFrame:
    """List the units that an install restarts or that need a manual start, with one row per host and unit."""
    matched_lines = materialize(_match_project_unit_lines(hosts, unit_lines).distinct())
    with_unit_file = matched_lines.where("instance IS NULL").selectExpr(
        "host_id", "true AS known"
    )
    host_status = hosts.join(with_unit_file, "host_id", "left").selectExpr(
        "host_id", "project", f"{IS_RUNNING} IS TRUE AS stops"
    )
    instances = matched_lines.where("instance IS NOT NULL")
    instance_units = skew_safe_join(
        instances, host_status.where("stops"), "host_id", how="semi"
    )
    default_units = host_status.join(
        instances.selectExpr("host_id", "true AS stops").distinct(),
        ["host_id", "stops"],
        "anti",
    )
    units = instance_units.selectExpr(
        "host_id", "instance AS start_unit", "instance AS stop_unit"
    )
    units = units.union(
        default_units.selectExpr(
            "host_id", "project", "if(stops, project || '.service', NULL)"
        )
    )
    return units.selectExpr(
        "*", "if(stop_unit IS NULL, 'start_by_hand', 'restart') AS action"
    )


def check_service_stops(hosts: DataFrame, unit_lines: DataFrame) -> DataFrame:
    """Return ``stop_argument``, ``finding`` and ``aborts`` for each host whose service the installer would stop.

    The installer passes all units from :func:`with_units` to the service manager as a single name. That name is
    invalid if it holds multiple units or a failed unit's status marker, and a similarly named unit stops an unrelated
    service. The unit list is only collected if the caller selects ``stop_argument``.
    """
    with_process = hosts.where(is_set("pids")).selectExpr("host_id", "project")
    host_units = _match_project_unit_lines(with_process, unit_lines).groupBy("host_id")
    host_units = host_units.agg(
        *exprs(
            "bool_or(instance IS NULL) AS known",
            "min(instance) AS first_unit",
            "max(instance) AS last_unit",
            "sort_array(collect_set(instance)) AS units",
        )
    )
    return with_process.join(host_units.where("known"), "host_id").selectExpr(
        "host_id",
        r"if(first_unit IS NULL, project || '.service', array_join(units, '\n')) AS stop_argument",
        """CASE
            WHEN first_unit != last_unit THEN 'several_units'
            WHEN NOT contains(first_unit, '.') THEN 'not_a_unit'
            WHEN NOT startswith(first_unit, project || '@') THEN 'other_unit'
            ELSE 'ok'
        END AS finding""",
        "finding IN ('several_units', 'not_a_unit') AS aborts",
    )


def check_instance_configs(
    hosts: DataFrame, unit_lines: DataFrame, observed_files: DataFrame
) -> DataFrame:
    """Return each loaded instance's ``config_path`` (from its template's effective start command) and a ``finding``.

    ``-config`` requires a file or link at that path; ``-confdir`` requires a ``.json`` file or link directly under it.
    """
    option, remaining_args = (
        f"regexp_extract(only_command, r'{_CONFIG_OPTION_PATTERN}', {group})"
        for group in (1, 2)
    )
    templates = resolve_start_commands(hosts, observed_files).where("unit = 'template'")
    templates = templates.selectExpr(
        "host_id",
        "n_commands",
        f"{option} AS option",
        f"if(option != '', trim(TRAILING '/' FROM substring_index({remaining_args}, ' -', 1)), NULL) AS pattern",
    )
    required_configs = skew_safe_join(
        _get_loaded_instances(hosts, unit_lines), templates, "host_id"
    )
    required_configs = materialize(
        required_configs.selectExpr(
            "* EXCEPT (pattern)", "replace(pattern, '%i', instance) AS config_path"
        )
    )
    option_paths = [
        named_struct(option="'config'", config_path="path"),
        named_struct(
            option="'confdir'",
            config_path=f"if(path LIKE '%/%.json', {parent('path')}, NULL)",
        ),
    ]
    join_keys = ["host_id", "option", "config_path"]
    configs = observed_files.where("kind != 'dir'").selectExpr(
        "host_id", explode_records(option_paths), "true AS is_there"
    )
    configs = prefilter_by_keys(
        configs.where("config_path IS NOT NULL"), required_configs, *join_keys
    ).distinct()
    return skew_safe_join(required_configs, configs, *join_keys).selectExpr(
        "host_id",
        "instance",
        "config_path",
        """CASE
            WHEN n_commands IS NULL THEN 'no_template'
            WHEN n_commands != 1 THEN 'bad_command'
            WHEN config_path IS NULL THEN 'unknown'
            ELSE if(is_there, 'ok', 'missing')
        END AS finding""",
    )


def find_unconfigured_instances(
    hosts: DataFrame, unit_lines: DataFrame, observed_files: DataFrame
) -> DataFrame:
    """Find loaded instances that cannot restart because ``<name>.json`` is missing from the config directory.

    Hosts with a config fragment directory are excluded, since all of their instances read that directory.
    """
    single_config_hosts = hosts.where(f"NOT {USES_FRAGMENTS}")
    config_dirs = single_config_hosts.selectExpr(
        "host_id", "project", f"{build_path_sql(layout.CONFIG_DIR)} AS dir"
    )
    loaded = unit_lines.where("listing = 'running' AND contains(line, '@')")
    units = loaded.selectExpr(
        "host_id", f"regexp_extract(line, r'{_INSTANCE_LINE_PATTERN}') AS unit"
    ).distinct()
    project_units = skew_safe_join(units, config_dirs, "host_id", how="inner").where(
        "startswith(unit, project || '@')"
    )
    configs = observed_files.where("kind != 'dir' AND endswith(path, '.json')")
    return project_units.selectExpr(
        "host_id", f"dir || '/' || {_INSTANCE_NAME_SQL} || '.json' AS path", "unit"
    ).join(configs, ["host_id", "path"], "anti")


def render_dropin_commands(hosts: DataFrame) -> DataFrame:
    """Return the path and start command of the two drop-ins that an install writes on each host with a target."""
    dropins = explode_records(
        named_struct(
            unit=f"'{unit}'",
            path=f"if({USES_FRAGMENTS}, {build_path_sql(multi_path_id)}, {build_path_sql(single_path_id)})",
            start_form="form",
            exec_start=_build_exec_start_sql("form", config_name),
        )
        for unit, single_path_id, multi_path_id, config_name in (
            ("main", layout.UNIT_SINGLE, layout.UNIT_MULTI, "config"),
            ("template", layout.TEMPLATE_SINGLE, layout.TEMPLATE_MULTI, "%i"),
        )
    )
    return hosts.selectExpr("*", f"{layout.TARGET_START_FORM_SQL} AS form").selectExpr(
        "host_id", dropins
    )


def resolve_start_commands(hosts: DataFrame, observed_files: DataFrame) -> DataFrame:
    """Return one row per host and existing unit file, with the effective ``commands`` after applying drop-ins.

    Keeps the host's columns and adds ``unit``, ``commands``, ``last_path``, ``n_dropins`` and ``both_dropins``.
    An empty ``ExecStart=`` resets the list, so only commands after the last reset are collected. The list is not
    collected at all if the caller only needs ``n_commands`` and ``only_command``.
    """
    directives = _parse_start_directives(observed_files)
    managed_dropins = f"(unit_path || '.d/{layout.SINGLE_DROPIN}', unit_path || '.d/{layout.MULTI_DROPIN}')"
    unit_summaries = directives.groupBy("host_id", "unit_path").agg(
        *exprs(
            "bool_or(path = unit_path) AS has_unit_file",
            "int(count_if(path != unit_path AND position = 0)) AS n_dropins",
            f"count_if(path IN {managed_dropins} AND position = 0) = 2 AS both_dropins",
            "max(if(command IS NULL, NULL, path)) AS last_path",
            "max(if(command = '', struct(path, position), NULL)) AS last_reset",
        )
    )
    is_effective = (
        "command != '' AND (last_reset IS NULL OR struct(path, position) > last_reset)"
    )
    resolved = (
        skew_safe_join(
            directives,
            unit_summaries.where("has_unit_file"),
            "host_id",
            "unit_path",
            how="inner",
        )
        .groupBy("host_id", "unit_path", "last_path", "n_dropins", "both_dropins")
        .agg(
            *exprs(
                f"sort_array(collect_list(if({is_effective}, struct(path, position, command), NULL))) AS kept",
                f"count_if({is_effective}) AS n_commands",
                f"if(count_if({is_effective}) = 1, max(if({is_effective}, command, NULL)), NULL) AS only_command",
            )
        )
    )
    units = explode_records(
        named_struct(unit=f"'{unit}'", unit_path=build_path_sql(path_id))
        for unit, path_id in (("main", layout.UNIT), ("template", layout.TEMPLATE))
    )
    project_units = hosts.selectExpr("*", units).join(
        resolved, ["host_id", "unit_path"]
    )
    return project_units.selectExpr(
        "* EXCEPT (kept, unit_path)", "kept.command AS commands"
    )


def find_start_command_drift(start_commands: DataFrame) -> DataFrame:
    """Compare the main unit's :func:`resolve_start_commands` result with the command the installed version needs."""
    managed_paths = ", ".join(
        build_path_sql(path_id)
        for path_id in (layout.UNIT, layout.UNIT_SINGLE, layout.UNIT_MULTI)
    )
    return start_commands.where(
        f"unit = 'main' AND {is_set('current_version')}"
    ).selectExpr(
        "host_id",
        f"{_build_exec_start_sql(launch_mode('current_version'), 'config')} AS expected",
        "only_command AS actual",
        f"""CASE
            WHEN n_commands = 0 THEN 'no_command'
            WHEN n_commands > 1 THEN 'several_commands'
            WHEN actual = expected THEN 'ok'
            WHEN last_path NOT IN ({managed_paths}) THEN 'overridden'
            ELSE 'outdated'
        END AS finding""",
        "both_dropins",
    )


def _build_exec_start_sql(launch_mode_sql: str, config_name: str) -> str:
    subcommand = (
        f"CASE {launch_mode_sql} WHEN 'run' THEN ' run' WHEN 'bare' THEN '' END"
    )
    confdir_arg = f"' -confdir ' || {build_path_sql(layout.FRAGMENT_DIR)}"
    config_arg = (
        f"' -config ' || {build_path_sql(layout.CONFIG_DIR)} || '/{config_name}.json'"
    )
    return f"concat({build_path_sql(layout.PROGRAM)}, {subcommand}, coalesce({confdir_arg}, {config_arg}))"


def _parse_start_directives(observed_files: DataFrame) -> DataFrame:
    """Return one row per ``ExecStart=`` line in each unit file and drop-in, or one null command if it has none."""
    unit_path = r"if(endswith(path, '.service'), path, regexp_extract(path, r'(?s)^(.*)\.d/[^/]*\.conf\z', 1))"
    files = observed_files.where(
        starts_with("path", layout.FIXED_FOLDERS["unit"])
    ).where("endswith(path, '.service') OR endswith(path, '.conf')")
    lines = files.selectExpr("*", f"{unit_path} AS unit_path").selectExpr(
        "*",
        f"posexplode_outer(regexp_extract_all(content, r'{_EXEC_START_PATTERN}', 1)) AS (position, command)",
    )
    return lines.selectExpr(
        "host_id",
        "unit_path",
        "path",
        "coalesce(position, 0) AS position",
        r"trim(TRAILING ' \t\r' FROM command) AS command",
    ).distinct()


def _get_loaded_instances(hosts: DataFrame, unit_lines: DataFrame) -> DataFrame:
    """Return the name of each loaded ``instance`` of the host's project, including failed instances."""
    loaded = unit_lines.where("listing = 'running' AND contains(line, '@')")
    units = loaded.selectExpr(
        "host_id", f"regexp_extract(line, r'{_LISTED_UNIT_PATTERN}') AS unit"
    ).distinct()
    project_units = skew_safe_join(
        units, hosts.selectExpr("host_id", "project"), "host_id", how="inner"
    )
    project_units = project_units.where(
        "startswith(unit, project || '@') AND endswith(unit, '.service')"
    )
    return project_units.selectExpr(
        "host_id", f"{_INSTANCE_NAME_SQL} AS instance"
    ).where("instance != ''")


def _match_project_unit_lines(hosts: DataFrame, unit_lines: DataFrame) -> DataFrame:
    """Return one row per line matching the host's project. ``instance`` is the first field, or null for a unit file."""
    candidates = unit_lines.where(
        "listing = 'files' OR (listing = 'running' AND contains(line, '@'))"
    )
    lines = skew_safe_join(
        candidates, hosts.selectExpr("host_id", "project"), "host_id", how="inner"
    )
    matched_lines = lines.where(
        f"if(listing = 'files', {has_word('line', 'project')}, contains(line, project || '@'))"
    )
    return matched_lines.selectExpr(
        "host_id", f"if(listing = 'running', {field('line', 1)}, NULL) AS instance"
    )
