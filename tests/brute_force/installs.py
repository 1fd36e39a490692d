"""Brute-force reference implementations of the rollout, removal and inventory update jobs."""

from __future__ import annotations

from collections import Counter, defaultdict

from tests.brute_force.artifacts import (
    get_host_artifact_id,
    get_archive_files,
    get_archive_layout,
    get_verification_result,
)
from tests.brute_force.base import (
    first,
    group_by,
    indexed,
    parse_installed_version,
    job,
    keyed,
    most_frequent,
    parts,
)
from tests.brute_force.feeds import feed_version
from tests.brute_force.files import (
    config_folder,
    get_managed_paths,
    get_present_path_ids,
    reconcile_files,
    is_within,
)
from tests.brute_force.hosts import (
    commands,
    get_package_manager,
    missing_requirements,
    get_rejection_reason,
    select_units,
    service_stop_check,
)
from tests.brute_force.versions import get_host_target, update_check
from tests.support.tables import sha256

REQUIRED_PATH_IDS = {1, 3, 23, 24, 25, 26}


def _get_install_outcome(t, host):
    if get_rejection_reason(t, host):
        return f"error:{get_rejection_reason(t, host)}", None
    artifact_id = (
        host.local_artifact_id if host.local_install else get_host_artifact_id(t, host)
    )
    if not host.local_install:
        if not get_host_target(t, host)[0]:
            return "error:no_target", None
        if keyed(update_check, t)[host.host_id].verdict == 1 and not host.force:
            return "up_to_date", None
        if artifact_id is None:
            return "error:no_download", None
        if get_verification_result(t, artifact_id) != "ok":
            return f"error:{get_verification_result(t, artifact_id)}", None
    return (
        ("error:bad_archive", None)
        if get_archive_files(t, artifact_id) is None
        else ("install", artifact_id)
    )


@job("host_id outcome reason target_version artifact_id")
def rollout_plan(t):
    for host in t.hosts:
        outcome, artifact_id = _get_install_outcome(t, host)
        version = None if host.local_install else get_host_target(t, host)[0]
        yield host.host_id, outcome, outcome.partition(":")[
            2
        ] or None, version, artifact_id


def installs(t):
    """Return a (host, artifact ID) pair for each host whose rollout outcome is ``install``."""
    return [
        (host, plan.artifact_id)
        for host, plan in zip(t.hosts, rollout_plan(t))
        if plan.outcome == "install"
    ]


@job("host_id outcome needs_unzip missing_members has_helper")
def local_archive_install(t):
    for host, plan in zip(t.hosts, rollout_plan(t)):
        if host.local_install:
            layout = get_archive_layout(t, host.local_artifact_id, host.project)
            yield host.host_id, plan.outcome, "unzip" not in commands(t, host), *layout


@job("host_id target_version outcome direction behind_feed")
def pinned_version_install(t):
    for host, plan in zip(t.hosts, rollout_plan(t)):
        if host.pinned_version and not host.local_install:
            pinned = parts(plan.target_version)
            installed = parse_installed_version(host.current_version)
            directions = (
                ("fresh", not host.current_version),
                ("upgrade", pinned > installed),
                ("downgrade", pinned < installed),
            )
            latest = feed_version(t, host.project)
            behind_feed = latest and parts(latest) > pinned
            yield host.host_id, plan.target_version, plan.outcome, first(
                *directions, otherwise="reinstall"
            ), behind_feed


@job("level project site n_hosts n_install n_up_to_date n_error top_reason")
def rollout_summary(t):
    groups = defaultdict(list, {("fleet", None, None): []})
    for host, plan in zip(t.hosts, rollout_plan(t)):
        groups["site", host.project, host.site or "unknown"].append(plan)
        groups["project", host.project, None].append(plan)
        groups["fleet", None, None].append(plan)
    for key, plans in groups.items():
        outcomes = Counter(plan.outcome for plan in plans)
        reasons = [plan.reason for plan in plans if plan.reason]
        yield *key, len(plans), outcomes["install"], outcomes["up_to_date"], len(
            reasons
        ), most_frequent(reasons)


@job("site artifact_id url n_hosts total_bytes saved_bytes cache_order")
def site_download_demand(t):
    demand = Counter(
        (host.site or "unknown", artifact_id)
        for host, artifact_id in installs(t)
        if not host.local_install
    )
    rows = []
    for (site, artifact_id), n_hosts in demand.items():
        (artifact,) = indexed(t, "artifacts", "artifact_id")[artifact_id]
        rows.append(
            (
                site,
                artifact_id,
                artifact.url,
                n_hosts,
                n_hosts * len(artifact.content),
                (n_hosts - 1) * len(artifact.content),
            )
        )
    for site_rows in group_by(
        sorted(rows, key=lambda row: (-row[5], row[1])), lambda row: row[0]
    ).values():
        for rank, row in enumerate(site_rows, start=1):
            yield *row, rank


@job("host_id start_unit stop_unit action")
def service_restart_plan(t):
    for host, _ in installs(t):
        selection = keyed(select_units, t)[host.host_id]
        if selection.known and host.pids:
            for unit in selection.units:
                yield host.host_id, (
                    host.project if selection.used_default else unit
                ), unit, "restart"
        else:
            yield host.host_id, host.project, None, "start_by_hand"


@job("host_id command package command_line")
def rollout_prerequisites(t):
    packages = {
        (row.host_id, row.command): row.package for row in missing_requirements(t)
    }
    for host, plan in zip(t.hosts, rollout_plan(t)):
        extracts_archive = plan.outcome in ("install", "error:bad_archive")
        for command, required in {
            "tput": True,
            "curl": not host.local_install,
            "unzip": extracts_archive,
        }.items():
            if (
                required
                and not get_rejection_reason(t, host)
                and (package := packages.get((host.host_id, command)))
            ):
                yield host.host_id, command, package, f"{get_package_manager(t, host).install_command} {package}"


@job("host_id artifact_id missing_members stop_finding verdict")
def rollout_preflight(t):
    blank_config_hosts = {
        row.host_id
        for row in reconcile_files(t)
        if row.path_id in (7, 9) and row.action == "write"
    }
    for host, artifact_id in installs(t):
        present_ids = get_present_path_ids(t, host)
        stop_check = keyed(service_stop_check, t).get(host.host_id)
        unit_prefix = f"systemd/system/{host.project}"
        finding = stop_check and stop_check.finding
        data_files = {} if 6 in present_ids else {4: "geoip.dat", 5: "geosite.dat"}
        files_to_copy = {
            1: host.project,
            **data_files,
            23: f"{unit_prefix}.service",
            24: f"{unit_prefix}@.service",
        }
        missing = {
            path_id: name
            for path_id, name in files_to_copy.items()
            if name not in get_archive_files(t, artifact_id)
        }
        verdict = first(
            ("stop_fails", stop_check and stop_check.aborts),
            ("broken", missing.keys() - present_ids),
            ("partial", missing),
            ("wrong_service", finding == "other_unit"),
            ("blank_config", finding == "ok" and host.host_id in blank_config_hosts),
            otherwise="ready",
        )
        yield host.host_id, artifact_id, list(missing.values()), finding, verdict


@job("host_id path mode sha256 change")
def install_inventory_merge(t):
    inventory = {
        (row.host_id, row.path): (row.mode, row.sha256, "unchanged")
        for row in t.observed_files
    }
    steps_by_host = group_by(reconcile_files(t), lambda row: row.host_id)
    archive_dirs = {
        1: "",
        2: "",
        4: "",
        5: "",
        23: "systemd/system/",
        24: "systemd/system/",
    }
    for host, artifact_id in installs(t):
        members = get_archive_files(t, artifact_id)
        paths = get_managed_paths(host)
        processed_keys = set()
        for step in steps_by_host[host.host_id]:
            key = host.host_id, paths[step.path_id]
            if step.action not in ("write", "remove") or key in processed_keys:
                continue
            name = (
                archive_dirs[step.path_id] + key[1].rpartition("/")[2]
                if step.path_id in archive_dirs
                else None
            )
            if step.action == "remove":
                del inventory[key]
            elif name is None or name in members:
                change = "updated" if key in inventory else "inserted"
                inventory[key] = step.mode, name and sha256(members[name]), change
            processed_keys.add(key)
    for key, values in inventory.items():
        yield *key, *values


@job("host_id gate n_required_present complete n_optional n_leftover")
def removal_audit(t):
    for host, selection in zip(t.hosts, select_units(t)):
        present_ids = get_present_path_ids(t, host)
        rejection_reason = None if selection.known else "not_installed"
        n_leftover = len(present_ids & set(range(7, 23)))
        yield host.host_id, rejection_reason, len(
            present_ids & REQUIRED_PATH_IDS
        ), REQUIRED_PATH_IDS <= present_ids, int(2 in present_ids), n_leftover


@job("host_id outcome stop_units helper_removed config_folder cleanup_command")
def fleet_removal(t):
    for host, selection, audit in zip(t.hosts, select_units(t), removal_audit(t)):
        stop_units = selection.units if host.pids else []
        if reason := get_rejection_reason(t, host) or audit.gate:
            yield host.host_id, f"error:{reason}", [], None, None, None
        elif not audit.complete:
            yield host.host_id, "error:incomplete", stop_units, None, None, None
        else:
            cleanup_command = (
                f"{get_package_manager(t, host).remove_command} curl unzip"
            )
            yield host.host_id, "removed", stop_units, bool(
                audit.n_optional
            ), config_folder(host), cleanup_command


@job("host_id path kind size_bytes")
def removal_inventory_delete(t):
    plans = {
        host.host_id: (get_managed_paths(host), plan.outcome)
        for host, plan in zip(t.hosts, fleet_removal(t))
    }
    for row in t.observed_files:
        paths, outcome = plans.get(row.host_id, (None, None))
        if outcome in ("removed", "error:incomplete") and is_within(
            row.path, [paths[path_id] for path_id in REQUIRED_PATH_IDS]
        ):
            continue
        if not (outcome == "removed" and row.path == paths[2]):
            yield row.host_id, row.path, row.kind, row.size_bytes
