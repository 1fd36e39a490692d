"""Brute-force reference implementations of the managed path, start command and file audit jobs."""

from __future__ import annotations

from collections import defaultdict

from tests.brute_force.artifacts import (
    get_host_artifact_id,
    entries_of,
    get_archive_files,
    get_installed_archive_url,
    get_verification_result,
)
from tests.brute_force.base import (
    fields,
    first,
    has_word,
    job,
    parse_json_object,
    get_host_rows,
    parts,
)
from tests.brute_force.hosts import get_fact_lines
from tests.brute_force.versions import get_host_target
from tests.support.tables import sha256

FRAGMENTS = (
    "log api dns routing policy inbounds outbounds transport stats reverse".split()
)
MODES = {
    1: "755",
    2: "755",
    4: "644",
    5: "644",
    20: "700",
    21: "600",
    22: "600",
    23: "644",
    24: "644",
}


def get_managed_paths(host):
    name = host.project
    data_dir = (host.dat_path or f"/usr/local/share/{name}").rstrip("/")
    config_dir = (host.json_path or f"/usr/local/etc/{name}").rstrip("/")
    confdir_suffixes = [
        "",
        *(f"/{index:02d}_{fragment}.json" for index, fragment in enumerate(FRAGMENTS)),
    ]
    units = [
        f"/etc/systemd/system/{name}.service",
        f"/etc/systemd/system/{name}@.service",
    ]
    unit_suffixes = [
        "",
        ".d",
        ".d/10-donot_touch_single_conf.conf",
        ".d/10-donot_touch_multi_conf.conf",
    ]
    paths = [
        *(f"/usr/local/bin/{name}{suffix}" for suffix in ("", "ctl")),
        *(
            data_dir + suffix
            for suffix in ("", "/geoip.dat", "/geosite.dat", "/.undat")
        ),
        *(config_dir + suffix for suffix in ("", "/config.json")),
        *(
            host.jsons_path.rstrip("/") + suffix if host.jsons_path else None
            for suffix in confdir_suffixes
        ),
        *(f"/var/log/{name}{suffix}" for suffix in ("", "/access.log", "/error.log")),
        *(unit + suffix for suffix in unit_suffixes for unit in units),
    ]
    return dict(enumerate(paths, start=1))


def get_observed_files(t, host):
    return {row.path: row for row in get_host_rows(t, "observed_files", host)}


def get_present_path_ids(t, host):
    observed = get_observed_files(t, host)
    return {
        path_id for path_id, path in get_managed_paths(host).items() if path in observed
    }


def config_folder(host):
    return get_managed_paths(host)[9 if host.jsons_path else 7]


def is_within(path, roots):
    return any(path == root or path.startswith(f"{root}/") for root in roots)


def _is_direct_child(path, directory):
    return path.rpartition("/")[:2] == (directory, "/")


def _get_log_group(t, host):
    return (
        "nogroup"
        if any(has_word(line, "nogroup") for line in get_fact_lines(t, host, "id"))
        else "nobody"
    )


def _get_target_start_form(t, host):
    version, source = get_host_target(t, host)
    return first(
        (None, source in ("local", "none")),
        ("run", parts(version)[0] > 4),
        otherwise="bare",
    )


def _build_start_command(host, launch_mode, config_name):
    argument = (
        f"-confdir {config_folder(host)}"
        if host.jsons_path
        else f"-config {config_folder(host)}/{config_name}"
    )
    return (
        launch_mode
        and f"/usr/local/bin/{host.project}{' run' * (launch_mode == 'run')} {argument}"
    )


@job("host_id path_id path")
def managed_paths(t):
    for host in t.hosts:
        for path_id, path in get_managed_paths(host).items():
            yield host.host_id, path_id, path


@job("host_id path_id present action mode owner_class start_form")
def reconcile_files(t):
    for host in t.hosts:
        present_ids = get_present_path_ids(t, host)
        members = get_archive_files(
            t,
            (
                host.local_artifact_id
                if host.local_install
                else get_host_artifact_id(t, host)
            ),
        )
        ids_to_write = {1, 23, 24} | (
            {3, 20, 25, 26, 9 if host.jsons_path else 7} - present_ids
        )
        ids_to_write |= {29, 30} if host.jsons_path else {27, 28}
        ids_to_write |= {2} if f"{host.project}ctl" in (members or {}) else set()
        ids_to_write |= set() if 6 in present_ids else {4, 5}
        for dir_id, child_ids in {7: [8], 9: range(10, 20), 20: [21, 22]}.items():
            ids_to_write |= set(child_ids) if dir_id in ids_to_write else set()
        for path_id in range(1, 31):
            action = first(
                ("write", path_id in ids_to_write),
                ("skip_pinned", path_id in (4, 5)),
                ("none", path_id not in present_ids),
                ("remove", path_id in (2, 27, 28, 29, 30)),
                otherwise="keep",
            )
            owner = _get_log_group(t, host) if 20 <= path_id <= 22 else None
            launch_mode = (
                _get_target_start_form(t, host)
                if path_id >= 27 and action == "write"
                else None
            )
            yield host.host_id, path_id, path_id in present_ids, action, MODES.get(
                path_id
            ), owner, launch_mode


@job("host_id unit path start_form exec_start")
def render_start_commands(t):
    for host in t.hosts:
        launch_mode = _get_target_start_form(t, host)
        main_path_id = 29 if host.jsons_path else 27
        yield host.host_id, "main", get_managed_paths(host)[
            main_path_id
        ], launch_mode, _build_start_command(host, launch_mode, "config.json")
        yield host.host_id, "template", get_managed_paths(host)[
            main_path_id + 1
        ], launch_mode, _build_start_command(host, launch_mode, "%i.json")


@job("host_id unit commands last_path n_dropins")
def effective_start_commands(t):
    for host in t.hosts:
        observed = get_observed_files(t, host)
        for unit, unit_path in (
            ("main", get_managed_paths(host)[23]),
            ("template", get_managed_paths(host)[24]),
        ):
            if unit_path not in observed:
                continue
            dropins = sorted(
                path
                for path in observed
                if _is_direct_child(path, f"{unit_path}.d") and path.endswith(".conf")
            )
            commands, last_path = [], None
            for path in (unit_path, *dropins):
                for line in (observed[path].content or "").split("\n"):
                    key, separator, command = line.strip(" \t\r").partition("=")
                    if key + separator == "ExecStart=":
                        commands = [*commands, command] if command else []
                        last_path = path
            yield host.host_id, unit, commands, last_path, len(dropins)


@job("host_id expected actual finding both_dropins")
def start_command_drift(t):
    main_units = {
        row.host_id: row for row in effective_start_commands(t) if row.unit == "main"
    }
    for host in t.hosts:
        if host.current_version and (main_unit := main_units.get(host.host_id)):
            expected = _build_start_command(
                host,
                "run" if parts(host.current_version)[0] > 4 else "bare",
                "config.json",
            )
            actual = main_unit.commands[0] if len(main_unit.commands) == 1 else None
            finding = first(
                ("no_command", not main_unit.commands),
                ("several_commands", len(main_unit.commands) > 1),
                ("ok", actual == expected),
                (
                    "overridden",
                    main_unit.last_path
                    not in [
                        get_managed_paths(host)[path_id] for path_id in (23, 27, 29)
                    ],
                ),
                otherwise="outdated",
            )
            yield host.host_id, expected, actual, finding, {
                27,
                29,
            } <= get_present_path_ids(t, host)


@job("host_id path_id attribute path expected actual")
def permission_drift(t):
    for host in t.hosts:
        observed = get_observed_files(t, host)
        paths = get_managed_paths(host)
        for path_id, mode in MODES.items():
            if (file := observed.get(paths[path_id])) and file.kind != "link":
                checks = [("mode", mode, file.mode)]
                if 20 <= path_id <= 22:
                    checks += [
                        ("owner", "nobody", file.owner_name),
                        ("group", _get_log_group(t, host), file.group_name),
                    ]
                for attribute, expected, actual in checks:
                    if actual not in (None, expected):
                        yield host.host_id, path_id, attribute, file.path, expected, actual


@job("host_id path state n_hosts_same")
def config_audit(t):
    configs, hosts_by_content = [], defaultdict(set)
    for host in t.hosts:
        for path, file in get_observed_files(t, host).items():
            if (
                file.kind == "file"
                and path.endswith(".json")
                and _is_direct_child(path, config_folder(host))
            ):
                configs.append(file)
                hosts_by_content[file.content].add(host.host_id)
    for file in configs:
        state = first(
            ("unread", file.content is None),
            (
                "placeholder",
                "".join(char for char in file.content or "" if char not in " \t\r\n")
                == "{}",
            ),
            ("invalid", parse_json_object(file.content or "") is None),
            otherwise="custom",
        )
        yield file.host_id, file.path, state, (
            len(hosts_by_content[file.content]) if state == "custom" else None
        )


@job("host_id n_files total_bytes log_bytes last_modified")
def orphaned_leftovers(t):
    for host in t.hosts:
        observed, paths = get_observed_files(t, host), get_managed_paths(host)
        roots = [paths[path_id] for path_id in (7, 9, 20) if paths[path_id] is not None]
        leftovers = [row for path, row in observed.items() if is_within(path, roots)]
        if leftovers and paths[1] not in observed:
            sizes = {
                row.path: row.size_bytes or 0 for row in leftovers if row.kind == "file"
            }
            log_bytes = sum(
                size for path, size in sizes.items() if path.startswith(f"{paths[20]}/")
            )
            last_modified = max(
                (row.modified_at for row in leftovers if row.modified_at), default=None
            )
            yield host.host_id, len(sizes), sum(
                sizes.values()
            ), log_bytes, last_modified


@job("host_id verdict source_url")
def binary_provenance(t):
    source_urls = defaultdict(set)
    for row in t.artifacts:
        if row.url is not None and get_verification_result(t, row.artifact_id) == "ok":
            for name, data in entries_of(t, row.artifact_id) or []:
                source_urls[name, sha256(data)].add(row.url)
    for host in t.hosts:
        if binary := get_observed_files(t, host).get(get_managed_paths(host)[1]):
            urls = source_urls[host.project, binary.sha256]
            if get_installed_archive_url(t, host) in urls:
                yield host.host_id, "expected", get_installed_archive_url(t, host)
            elif urls:
                yield host.host_id, "other_build", min(urls)
            else:
                yield host.host_id, (
                    "unhashed" if binary.sha256 is None else "unknown"
                ), None


@job("host_id file_name wanted_sha256 state modified_at")
def stale_data_files(t):
    for host in t.hosts:
        if not host.current_version:
            continue
        observed = get_observed_files(t, host)
        paths = get_managed_paths(host)
        artifact_id = get_host_artifact_id(t, host)
        verified = (
            artifact_id is not None and get_verification_result(t, artifact_id) == "ok"
        )
        members = (verified and get_archive_files(t, artifact_id)) or {}
        for path_id, name in ((4, "geoip.dat"), (5, "geosite.dat")):
            file = observed.get(paths[path_id])
            expected_sha256 = sha256(members[name]) if name in members else None
            state = first(
                ("missing", not file),
                ("unknown", file and None in (file.sha256, expected_sha256)),
                ("current", file and file.sha256 == expected_sha256),
                ("frozen", paths[6] in observed),
                otherwise="stale",
            )
            yield host.host_id, name, expected_sha256, state, file and file.modified_at


def _resolve_link_target(link):
    target = link.link_target
    segments = []
    for segment in (
        target if target.startswith("/") else f"{link.path.rpartition('/')[0]}/{target}"
    ).split("/"):
        if segment not in ("", "."):
            segments = segments[:-1] if segment == ".." else [*segments, segment]
    return "/" + "/".join(segments)


@job("host_id path status final_path hops sha256")
def resolve_symlinks(t):
    files = {(row.host_id, row.path): row for row in t.observed_files}
    for link in (row for row in t.observed_files if row.kind == "link"):
        row, path, hops = link, link.path, 0
        while row and row.kind == "link" and row.link_target and hops < 40:
            path, hops = _resolve_link_target(row), hops + 1
            row = files.get((link.host_id, path))
        if row and row.kind != "link":
            yield link.host_id, link.path, "resolved", path, hops, row.sha256
        elif row and hops == 40:
            yield link.host_id, link.path, "loop", None, None, None
        else:
            yield link.host_id, link.path, "dangling", path, hops, None


@job("host_id path unit")
def unconfigured_instances(t):
    for host in (host for host in t.hosts if not host.jsons_path):
        observed_paths = {
            row.path
            for row in get_host_rows(t, "observed_files", host)
            if row.kind != "dir"
        }
        lines = [
            row.line
            for row in get_host_rows(t, "unit_lines", host)
            if row.listing == "running" and row.line
        ]
        for unit in {
            token for line in lines for token in fields(line.lstrip(" \t●"))[:1]
        }:
            instance = unit.removeprefix(f"{host.project}@").removesuffix(".service")
            path = f"{get_managed_paths(host)[7]}/{instance}.json"
            if (
                instance
                and unit == f"{host.project}@{instance}.service"
                and path not in observed_paths
            ):
                yield host.host_id, path, unit


def _get_loaded_instances(t, host):
    for row in get_host_rows(t, "unit_lines", host):
        tokens = [*fields(row.line or ""), "", ""]
        unit = tokens[tokens[0] == "●"]
        instance = unit.removeprefix(f"{host.project}@").removesuffix(".service")
        if (
            row.listing == "running"
            and instance
            and unit == f"{host.project}@{instance}.service"
        ):
            yield instance


@job("host_id instance config_path finding")
def instance_config_check(t):
    template_commands = {
        row.host_id: row.commands
        for row in effective_start_commands(t)
        if row.unit == "template"
    }
    for host in t.hosts:
        commands = template_commands.get(host.host_id)
        paths = {
            row.path
            for row in get_host_rows(t, "observed_files", host)
            if row.kind != "dir"
        }
        for instance in set(_get_loaded_instances(t, host)):
            if commands is None or len(commands) != 1:
                yield host.host_id, instance, None, (
                    "no_template" if commands is None else "bad_command"
                )
            elif options := [
                option
                for option in (" -config ", " -confdir ")
                if option in commands[0]
            ]:
                option = min(options, key=commands[0].index)
                config_path = (
                    commands[0]
                    .partition(option)[2]
                    .partition(" -")[0]
                    .rstrip("/")
                    .replace("%i", instance)
                )
                has_fragments = any(
                    _is_direct_child(path, config_path) and path.endswith(".json")
                    for path in paths
                )
                config_exists = (
                    config_path in paths if option == " -config " else has_fragments
                )
                yield host.host_id, instance, config_path, (
                    "ok" if config_exists else "missing"
                )
            else:
                yield host.host_id, instance, None, "unknown"
