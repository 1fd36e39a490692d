"""Definitions of the thirty paths the installer manages on a host, and the install action for each."""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame

from rollwright.functions.paths import normalize_folder
from rollwright.functions.sql import (
    compute_once,
    exprs,
    literal,
    explode_records,
    named_struct,
    map_lookup,
)
from rollwright.functions.text import is_set
from rollwright.functions.versions import launch_mode
from rollwright.scale.joins import skew_safe_join

# Folders that host settings cannot override.
FIXED_FOLDERS = {
    "program": "/usr/local/bin/",
    "logs": "/var/log/",
    "unit": "/etc/systemd/system/",
}
LOG_OWNER = "nobody"

# SQL expressions on a host row: whether it uses a config fragment folder, the group that owns its logs, and the
# launch mode of its target version. A local archive's version is unknown, so its launch mode is null.
USES_FRAGMENTS = is_set("jsons_path")
LOG_GROUP = f"if(has_nogroup, 'nogroup', '{LOG_OWNER}')"
TARGET_START_FORM_SQL = (
    f"if(target_source IN ('pinned', 'feed'), {launch_mode('target_version')}, NULL)"
)

# Prefixes of the managed paths, as SQL expressions on a host row.
BASE_PATHS = {
    **{
        base_key: f"'{folder}' || project" for base_key, folder in FIXED_FOLDERS.items()
    },
    "data": f"coalesce({normalize_folder('dat_path')}, '/usr/local/share/' || project)",
    "config": f"coalesce({normalize_folder('json_path')}, '/usr/local/etc/' || project)",
    "fragments": normalize_folder("jsons_path"),
}


class PathRule(NamedTuple):
    """Install rule for a managed path.

    The path is written if ``written_for`` applies to the host and the path with id ``unless`` does not exist.
    ``otherwise`` is the fallback action, and ``member`` is the file's role in the archive.
    """

    stem: str
    suffix: str = ""
    wanted_mode: str | None = None
    member: str | None = None
    written_for: str = "all"
    unless: int | None = None
    otherwise: str = "keep"


(
    PROGRAM,
    HELPER,
    DATA_DIR,
    GEOIP,
    GEOSITE,
    DATA_MARKER,
    CONFIG_DIR,
    CONFIG,
    FRAGMENT_DIR,
) = range(1, 10)
LOG_DIR, ACCESS_LOG, ERROR_LOG, UNIT, TEMPLATE, UNIT_DROPINS, TEMPLATE_DROPINS = range(
    20, 27
)
UNIT_SINGLE, TEMPLATE_SINGLE, UNIT_MULTI, TEMPLATE_MULTI = range(27, 31)

# File names of the config fragments and the two systemd drop-in variants.
FRAGMENTS = (
    "00_log",
    "01_api",
    "02_dns",
    "03_routing",
    "04_policy",
    "05_inbounds",
    "06_outbounds",
    "07_transport",
    "08_stats",
    "09_reverse",
)
SINGLE_DROPIN = "10-donot_touch_single_conf.conf"
MULTI_DROPIN = "10-donot_touch_multi_conf.conf"

# Managed path rules, keyed by path_id.
PATH_RULES = {
    PROGRAM: PathRule("program", "", "755", member="program"),
    HELPER: PathRule(
        "program",
        "ctl",
        "755",
        member="helper",
        written_for="helper",
        otherwise="remove",
    ),
    DATA_DIR: PathRule("data", unless=DATA_DIR),
    GEOIP: PathRule(
        "data",
        "/geoip.dat",
        "644",
        member="geoip",
        unless=DATA_MARKER,
        otherwise="skip_pinned",
    ),
    GEOSITE: PathRule(
        "data",
        "/geosite.dat",
        "644",
        member="geosite",
        unless=DATA_MARKER,
        otherwise="skip_pinned",
    ),
    DATA_MARKER: PathRule("data", "/.undat", written_for="none"),
    CONFIG_DIR: PathRule("config", written_for="single", unless=CONFIG_DIR),
    CONFIG: PathRule("config", "/config.json", written_for="single", unless=CONFIG_DIR),
    FRAGMENT_DIR: PathRule("fragments", written_for="fragments", unless=FRAGMENT_DIR),
    **{
        path_id: PathRule(
            "fragments", f"/{name}.json", written_for="fragments", unless=FRAGMENT_DIR
        )
        for path_id, name in enumerate(FRAGMENTS, start=FRAGMENT_DIR + 1)
    },
    LOG_DIR: PathRule("logs", "", "700", unless=LOG_DIR),
    ACCESS_LOG: PathRule("logs", "/access.log", "600", unless=LOG_DIR),
    ERROR_LOG: PathRule("logs", "/error.log", "600", unless=LOG_DIR),
    UNIT: PathRule("unit", ".service", "644", member="unit"),
    TEMPLATE: PathRule("unit", "@.service", "644", member="template"),
    UNIT_DROPINS: PathRule("unit", ".service.d", unless=UNIT_DROPINS),
    TEMPLATE_DROPINS: PathRule("unit", "@.service.d", unless=TEMPLATE_DROPINS),
    UNIT_SINGLE: PathRule(
        "unit", f".service.d/{SINGLE_DROPIN}", written_for="single", otherwise="remove"
    ),
    TEMPLATE_SINGLE: PathRule(
        "unit", f"@.service.d/{SINGLE_DROPIN}", written_for="single", otherwise="remove"
    ),
    UNIT_MULTI: PathRule(
        "unit",
        f".service.d/{MULTI_DROPIN}",
        written_for="fragments",
        otherwise="remove",
    ),
    TEMPLATE_MULTI: PathRule(
        "unit",
        f"@.service.d/{MULTI_DROPIN}",
        written_for="fragments",
        otherwise="remove",
    ),
}


def build_path_sql(path_id: int) -> str:
    """Return SQL for one of a host's managed paths. Fragment paths are null on hosts that do not use fragments."""
    rule = PATH_RULES[path_id]
    return f"concat({BASE_PATHS[rule.stem]}, {literal(rule.suffix)})"


def build_path_prefilter_sql(path_ids: Collection[int]) -> str:
    """Return a cheap SQL predicate that prefilters a scan to rows whose ``path`` could match these ids on any host."""
    affixes = dict.fromkeys(
        (FIXED_FOLDERS.get(PATH_RULES[path_id].stem, ""), PATH_RULES[path_id].suffix)
        for path_id in path_ids
    )
    if ("", "") in affixes:
        return "true"
    return " OR ".join(
        f"startswith(path, {literal(prefix)}) AND endswith(path, {literal(suffix)})"
        for prefix, suffix in affixes
    )


def build_explode_rules_sql(path_ids: Collection[int]) -> str:
    """Return SQL that explodes each row into one row per path id, with ``path_id`` and its rule's fields."""
    return explode_records(
        named_struct(
            path_id=literal(path_id),
            **{
                name: literal(value)
                for name, value in PATH_RULES[path_id]._asdict().items()
            },
        )
        for path_id in path_ids
    )


def expand_managed_paths(
    hosts: DataFrame, path_ids: Collection[int] = PATH_RULES
) -> DataFrame:
    """Return one row per host and path id, with the host columns, the rule fields and the resolved ``path``."""
    base_keys = _get_base_path_keys(path_ids)
    base_path_cases = " ".join(
        f"WHEN '{base_key}' THEN _{base_key}" for base_key in base_keys
    )
    with_base_paths = hosts.selectExpr(
        "*", *(f"{BASE_PATHS[base_key]} AS _{base_key}" for base_key in base_keys)
    )
    with_rules = with_base_paths.selectExpr("*", build_explode_rules_sql(path_ids))
    return with_rules.selectExpr(
        "*", f"CASE stem {base_path_cases} END || suffix AS path"
    ).drop(*(f"_{base_key}" for base_key in base_keys))


def match_managed_files(
    hosts: DataFrame,
    observed_files: DataFrame,
    path_ids: Collection[int],
    *extra_cols: str,
) -> DataFrame:
    """Return the observed files that match one of their host's given paths, with the host's ``extra_cols``.

    ``present_paths`` is a bitmask of the path ids that the file matches. Rows are not deduplicated.
    """
    base_keys = _get_base_path_keys(path_ids)
    bit_exprs = []
    for base_key in base_keys:
        bit_by_suffix = {
            PATH_RULES[path_id].suffix: 2**path_id
            for path_id in path_ids
            if PATH_RULES[path_id].stem == base_key
        }
        bit_sql = map_lookup(f"substring(path, length(_{base_key}) + 1)", bit_by_suffix)
        bit_exprs.append(
            f"if(startswith(path, _{base_key}), coalesce({bit_sql}, 0), 0)"
        )
    host_base_paths = hosts.selectExpr(
        "host_id",
        *extra_cols,
        *(f"{BASE_PATHS[base_key]} AS _{base_key}" for base_key in base_keys),
    )
    files = skew_safe_join(
        observed_files.where(build_path_prefilter_sql(path_ids)),
        host_base_paths,
        "host_id",
        how="inner",
    )
    return compute_once(files, present_paths=" | ".join(bit_exprs)).where(
        "present_paths != 0"
    )


def with_presence_bitmask(
    hosts: DataFrame, observed_files: DataFrame, path_ids: Collection[int] = PATH_RULES
) -> DataFrame:
    """Add ``present_paths``, a bitmask of the given paths that exist on the host. Test it with :func:`is_present`."""
    matched_files = match_managed_files(hosts, observed_files, path_ids)
    bitmasks = matched_files.groupBy("host_id").agg(
        *exprs("bit_or(present_paths) AS present_paths")
    )
    return hosts.join(bitmasks, "host_id", "left")


def is_present(path_id: int | str) -> str:
    """Return a SQL predicate, never null, for whether a host from :func:`with_presence_bitmask` has the path."""
    return f"(bit_get(present_paths, {path_id}) <=> 1)"


def plan_install_actions(hosts: DataFrame) -> DataFrame:
    """Return the rows of :func:`expand_managed_paths` with ``present`` and the install ``action`` for each path.

    ``hosts`` must include the presence bitmask and the archive's ``shipped`` column.
    """
    rule_applies = f"""CASE written_for
        WHEN 'all' THEN true
        WHEN 'helper' THEN shipped.helper IS NOT NULL
        WHEN 'single' THEN NOT {USES_FRAGMENTS}
        WHEN 'fragments' THEN {USES_FRAGMENTS}
        ELSE false
    END"""
    return expand_managed_paths(hosts).selectExpr(
        "*",
        f"{is_present('path_id')} AS present",
        f"""CASE
            WHEN {rule_applies} AND NOT {is_present("unless")} THEN 'write'
            WHEN present OR otherwise = 'skip_pinned' THEN otherwise
            ELSE 'none'
        END AS action""",
    )


def reconcile(hosts: DataFrame) -> DataFrame:
    """Return the actions from :func:`plan_install_actions` with file mode, owning group and launch mode.

    ``hosts`` must also include ``has_nogroup`` and the target version columns.
    """
    return plan_install_actions(
        hosts.selectExpr("*", f"{TARGET_START_FORM_SQL} AS target_form")
    ).selectExpr(
        "host_id",
        "path_id",
        "present",
        "action",
        "wanted_mode AS mode",
        f"if(stem = 'logs', {LOG_GROUP}, NULL) AS owner_class",
        f"if(action = 'write' AND path_id >= {UNIT_SINGLE}, target_form, NULL) AS start_form",
    )


def _get_base_path_keys(path_ids: Collection[int]) -> list[str]:
    return list(dict.fromkeys(PATH_RULES[path_id].stem for path_id in path_ids))
