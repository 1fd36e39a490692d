"""Brute-force reference implementations of the host fact, required tool, systemd unit and proxy jobs."""

from __future__ import annotations

from collections import Counter, defaultdict

from tests.brute_force.base import fields, first, has_word, job, keyed, get_host_rows

ARCHS_BY_BUILD = {
    "32": "i386 i686",
    "64": "amd64 x86_64",
    "arm32-v5": "armv5tel",
    "arm32-v6": "armv6l",
    "arm32-v7a": "armv7 armv7l",
    "arm64-v8a": "armv8 aarch64",
    "mips32": "mips",
    "mips32le": "mipsle",
}
BUILD_BY_ARCH = {
    arch: build for build, archs in ARCHS_BY_BUILD.items() for arch in archs.split()
}
BUILD_BY_ARCH |= {
    arch: arch for arch in "mips64 mips64le ppc64 ppc64le riscv64 s390x".split()
}
PACKAGE_MANAGERS = [
    ("apt", "apt -y --no-install-recommends install", "apt purge", "ncurses-bin"),
    ("dnf", "dnf -y install", "dnf remove", "ncurses"),
    ("yum", "yum -y install", "yum remove", "ncurses"),
    ("zypper", "zypper install -y --no-recommends", "zypper remove", "ncurses-utils"),
    ("pacman", "pacman -Syu --noconfirm", "pacman -Rsn", "ncurses"),
]


def get_fact_lines(t, host, source):
    return [
        row.line
        for row in get_host_rows(t, "fact_lines", host)
        if row.source == source and row.line
    ]


def commands(t, host):
    return {row.command for row in get_host_rows(t, "host_commands", host)}


@job("host_id raw_machine machine")
def normalize_arch(t):
    for host in t.hosts:
        has_vfp = any(
            "Features" in line and has_word(line, "vfp")
            for line in get_fact_lines(t, host, "cpuinfo")
        )
        is_soft_float = host.machine in ("armv6l", "armv7", "armv7l") and not has_vfp
        yield host.host_id, host.machine, (
            "arm32-v5" if is_soft_float else BUILD_BY_ARCH.get(host.machine)
        )


def get_host_build(t, host):
    return keyed(normalize_arch, t)[host.host_id].machine


@job("host_id manager install_command remove_command tput_package")
def pick_package_manager(t):
    for host in t.hosts:
        yield host.host_id, *next(
            (row for row in PACKAGE_MANAGERS if row[0] in commands(t, host)), [None] * 4
        )


def get_package_manager(t, host):
    return keyed(pick_package_manager, t)[host.host_id]


@job("host_id eligible reason")
def host_gate(t):
    for host in t.hosts:
        is_container = host.dockerenv or any(
            "docker" in line or "lxc" in line
            for line in get_fact_lines(t, host, "cgroup")
        )
        init_is_systemd = any(
            "systemd" in line for line in get_fact_lines(t, host, "init")
        )
        reason = first(
            ("unsupported_os", host.kernel != "Linux"),
            ("unsupported_arch", not get_host_build(t, host)),
            ("outdated_distribution", not host.has_os_release),
            (
                "no_systemd",
                not (
                    (is_container and "systemctl" in commands(t, host))
                    or host.run_systemd_dir
                    or init_is_systemd
                ),
            ),
            ("no_package_manager", not get_package_manager(t, host).manager),
        )
        yield host.host_id, reason is None, reason


def get_rejection_reason(t, host):
    return keyed(host_gate, t)[host.host_id].reason


@job("host_id action command package")
def missing_requirements(t):
    extras_by_action = {
        "help": "",
        "check": "",
        "remove": "",
        "local": "unzip",
        "up_to_date": "curl",
        "install": "curl unzip",
    }
    for host in t.hosts:
        for action, extra_commands in extras_by_action.items():
            for command in {"tput", *extra_commands.split()} - commands(t, host):
                yield host.host_id, action, command, (
                    get_package_manager(t, host).tput_package
                    if command == "tput"
                    else command
                )


@job("host_id units known used_default")
def select_units(t):
    for host in t.hosts:
        lines = [row for row in get_host_rows(t, "unit_lines", host) if row.line]
        units = {
            fields(row.line)[0]
            for row in lines
            if row.listing == "running" and f"{host.project}@" in row.line
        }
        has_unit_file = any(
            row.listing == "files" and has_word(row.line, host.project) for row in lines
        )
        yield host.host_id, sorted(units) or [
            f"{host.project}.service"
        ], has_unit_file, not units


@job("host_id stop_argument finding aborts")
def service_stop_check(t):
    for host, selection in zip(t.hosts, select_units(t)):
        if selection.known and host.pids:
            finding = first(
                ("ok", selection.used_default),
                ("several_units", len(selection.units) > 1),
                ("not_a_unit", "." not in selection.units[0]),
                ("other_unit", not selection.units[0].startswith(f"{host.project}@")),
                otherwise="ok",
            )
            yield host.host_id, "\n".join(selection.units), finding, finding in (
                "several_units",
                "not_a_unit",
            )


@job("table_name verdict n_rows n_hosts")
def host_snapshot_load(t):
    known_host_ids = {host.host_id for host in t.hosts}
    value_columns = {
        "fact_lines": "line",
        "host_commands": "command",
        "unit_lines": "line",
        "observed_files": "path",
    }
    for table, column in value_columns.items():
        seen, hosts_by_verdict = set(), defaultdict(list)
        for row in t.raw(table):
            verdict = first(
                ("repeat", repr(row) in seen),
                ("unknown_host", row.host_id not in known_host_ids),
                ("no_value", not getattr(row, column)),
                otherwise="loaded",
            )
            seen.add(repr(row))
            hosts_by_verdict[verdict].append(row.host_id)
        for verdict in ("repeat", "unknown_host", "no_value", "loaded"):
            yield table, verdict, len(hosts_by_verdict[verdict]), len(
                set(hosts_by_verdict[verdict])
            )


def _traverse_proxy_chains(t):
    """Yield each host's ID, its proxy chain (starting with the host itself) and the ID where traversal stopped."""
    hosts_by_id = {host.host_id: host for host in t.hosts}
    for start_id in hosts_by_id:
        visited, current_id = {}, start_id
        while current_id in hosts_by_id and current_id not in visited:
            visited[current_id] = hosts_by_id[current_id]
            current_id = hosts_by_id[current_id].proxy_host_id
        yield start_id, list(visited.values()), current_id


@job("host_id status exit_host_id hops all_running")
def proxy_chains(t):
    for start_id, chain, stop_id in _traverse_proxy_chains(t):
        if stop_id is not None:
            yield start_id, (
                "loop" if stop_id in {host.host_id for host in chain} else "broken"
            ), None, None, None
        elif len(chain) == 1:
            yield start_id, "direct", start_id, 0, None
        else:
            yield start_id, "chained", chain[-1].host_id, len(chain) - 1, all(
                host.pids for host in chain[1:]
            )


@job("host_id n_dependents on_ring wave")
def proxy_safe_waves(t):
    dependent_counts = Counter()
    wave_by_host = Counter()
    in_cycle_by_host = {}
    for start_id, chain, stop_id in _traverse_proxy_chains(t):
        in_cycle_by_host[start_id] = stop_id == start_id
        for distance, host in enumerate(chain):
            dependent_counts[host.host_id] += distance > 0
            wave_by_host[host.host_id] = max(wave_by_host[host.host_id], distance + 1)
    for host_id, in_cycle in in_cycle_by_host.items():
        yield host_id, dependent_counts[host_id], in_cycle, (
            None if in_cycle else wave_by_host[host_id]
        )
