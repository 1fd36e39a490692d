"""Platform detection: each host's architecture, available commands and install eligibility."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from rollwright.functions.sql import (
    exprs,
    literal,
    literals,
    explode_records,
    named_struct,
    map_lookup,
)
from rollwright.functions.text import has_word

# Maps the architecture that a host reports to the matching release build.
BUILDS = {
    "i386": "32",
    "i686": "32",
    "amd64": "64",
    "x86_64": "64",
    "armv5tel": "arm32-v5",
    "armv6l": "arm32-v6",
    "armv7": "arm32-v7a",
    "armv7l": "arm32-v7a",
    "armv8": "arm64-v8a",
    "aarch64": "arm64-v8a",
    "mips": "mips32",
    "mipsle": "mips32le",
    "mips64": "mips64",
    "mips64le": "mips64le",
    "ppc64": "ppc64",
    "ppc64le": "ppc64le",
    "riscv64": "riscv64",
    "s390x": "s390x",
}
# Architectures whose build requires a floating-point unit, and the fallback build for hosts without one.
FPU_REQUIRED_ARCHS = ("armv6l", "armv7", "armv7l")
SOFT_FLOAT_BUILD = "arm32-v5"


class PackageManager(NamedTuple):
    """A package manager, its install and remove commands, and the package that provides ``tput``."""

    name: str
    install_command: str
    remove_command: str
    tput_package: str


# Supported package managers, in order of preference.
PACKAGE_MANAGERS = (
    PackageManager(
        "apt", "apt -y --no-install-recommends install", "apt purge", "ncurses-bin"
    ),
    PackageManager("dnf", "dnf -y install", "dnf remove", "ncurses"),
    PackageManager("yum", "yum -y install", "yum remove", "ncurses"),
    PackageManager(
        "zypper", "zypper install -y --no-recommends", "zypper remove", "ncurses-utils"
    ),
    PackageManager("pacman", "pacman -Syu --noconfirm", "pacman -Rsn", "ncurses"),
)

# Commands required by each installer action.
REQUIRED_COMMANDS = {
    "help": ("tput",),
    "check": ("tput",),
    "remove": ("tput",),
    "local": ("tput", "unzip"),
    "up_to_date": ("tput", "curl"),
    "install": ("tput", "curl", "unzip"),
}
INSTALL_TOOLS = REQUIRED_COMMANDS["install"]

# Maps each fact to its source and a SQL predicate that at least one line from that source must match.
FACT_CHECKS = {
    "has_vfp": (
        "cpuinfo",
        f"contains(line, 'Features') AND {has_word('line', literal('vfp'))}",
    ),
    "in_container": ("cgroup", "contains(line, 'docker') OR contains(line, 'lxc')"),
    "init_is_systemd": ("init", "contains(line, 'systemd')"),
    "has_nogroup": ("id", has_word("line", literal("nogroup"))),
}


def with_facts(hosts: DataFrame, fact_lines: DataFrame, *fact_names: str) -> DataFrame:
    """Add a boolean column for each of the named ``FACT_CHECKS``."""
    checks = {name: FACT_CHECKS[name] for name in fact_names}
    lines = fact_lines.where(
        f"source IN ({literals(source for source, _ in checks.values())})"
    )
    predicates = {
        name: f"source = '{source}' AND ({predicate})"
        for name, (source, predicate) in checks.items()
    }
    return _with_flags(hosts, lines, predicates)


def with_commands(hosts: DataFrame, host_commands: DataFrame) -> DataFrame:
    """Add ``has_<command>`` for each command that the installer looks for, and the host's package ``manager``."""
    manager_names = [manager.name for manager in PACKAGE_MANAGERS]
    predicates = {
        f"has_{command}": f"command = '{command}'"
        for command in (*manager_names, "systemctl", *INSTALL_TOOLS)
    }
    manager_cases = " ".join(f"WHEN has_{name} THEN '{name}'" for name in manager_names)
    return _with_flags(hosts, host_commands, predicates).selectExpr(
        "*", f"CASE {manager_cases} END AS manager"
    )


def build_manager_attribute_sql(attribute: str) -> str:
    """Return SQL that looks up a :class:`PackageManager` attribute by the ``manager`` column."""
    return map_lookup(
        "manager",
        {manager.name: getattr(manager, attribute) for manager in PACKAGE_MANAGERS},
    )


def with_build(hosts: DataFrame, fact_lines: DataFrame, *extra_facts: str) -> DataFrame:
    """Add the host's compatible ``build`` (null if unsupported), computing any ``extra_facts`` in the same scan."""
    needs_soft_float = f"machine IN ({literals(FPU_REQUIRED_ARCHS)}) AND NOT has_vfp"
    build_sql = (
        f"if({needs_soft_float}, '{SOFT_FLOAT_BUILD}', {map_lookup('machine', BUILDS)})"
    )
    return with_facts(hosts, fact_lines, "has_vfp", *extra_facts).selectExpr(
        "*", f"{build_sql} AS build"
    )


def with_eligibility(
    hosts: DataFrame, fact_lines: DataFrame, host_commands: DataFrame, *extra_facts: str
) -> DataFrame:
    """Add the host's build, command flags and ``gate_reason``: the first failed eligibility check, or null."""
    hosts_with_build = with_build(
        hosts, fact_lines, "in_container", "init_is_systemd", *extra_facts
    )
    runs_systemd = "((dockerenv OR in_container) AND has_systemctl) OR run_systemd_dir OR init_is_systemd"
    return with_commands(hosts_with_build, host_commands).selectExpr(
        "*",
        f"""CASE
            WHEN kernel IS DISTINCT FROM 'Linux' THEN 'unsupported_os'
            WHEN build IS NULL THEN 'unsupported_arch'
            WHEN has_os_release IS NOT TRUE THEN 'outdated_distribution'
            WHEN ({runs_systemd}) IS NOT TRUE THEN 'no_systemd'
            WHEN manager IS NULL THEN 'no_package_manager'
        END AS gate_reason""",
    )


def find_missing_requirements(hosts: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per host, action and missing required command. ``hosts`` comes from :func:`with_commands`."""
    requirements_sql = explode_records(
        named_struct(
            action=literal(action), command=literal(command), found=f"has_{command}"
        )
        for action, commands in REQUIRED_COMMANDS.items()
        for command in commands
    )
    package_sql = (
        f"if(command = 'tput', {build_manager_attribute_sql('tput_package')}, command)"
    )
    missing_commands = hosts.selectExpr("*", requirements_sql).where("NOT found")
    return missing_commands.selectExpr(
        "host_id", "action", "command", f"{package_sql} AS package", *extra_cols
    )


def _with_flags(
    hosts: DataFrame, host_rows: DataFrame, predicates: dict[str, str]
) -> DataFrame:
    """Add a flag per predicate, true if any of the host's rows match. Non-matching rows are filtered at the scan."""
    matching_rows = host_rows.where(
        " OR ".join(f"({predicate})" for predicate in predicates.values())
    )
    flags = matching_rows.groupBy("host_id").agg(
        *exprs(
            *(
                f"bool_or({predicate}) AS {name}"
                for name, predicate in predicates.items()
            )
        )
    )
    return hosts.join(flags, "host_id", "left").selectExpr(
        f"* EXCEPT ({', '.join(predicates)})",
        *(f"{name} IS TRUE AS {name}" for name in predicates),
    )
