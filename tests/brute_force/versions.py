"""Brute-force reference implementations of the target version, update check and version report jobs."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, time, timedelta
from functools import cache
from itertools import groupby

from tests.brute_force.base import (
    first,
    group_by,
    parse_installed_version,
    is_newer,
    job,
    keyed,
    lower_median,
    get_host_rows,
    parts,
    second_field_of_first_line,
    add_v_prefix,
)
from tests.brute_force.feeds import feed_version, release_feed_ingest, releases_of
from tests.brute_force.hosts import get_rejection_reason


@job("host_id project target_version target_source")
def resolve_target(t):
    for host in t.hosts:
        candidates = [
            (add_v_prefix(host.pinned_version), "pinned"),
            (host.local_install and add_v_prefix(host.current_version), "local"),
            (feed_version(t, host.project), "feed"),
        ]
        yield host.host_id, host.project, *next(
            (candidate for candidate in candidates if candidate[0]), (None, "none")
        )


def get_host_target(t, host):
    return keyed(resolve_target, t)[host.host_id][2:]


@job("host_id installed verdict message")
def update_check(t):
    for host in t.hosts:
        target, source = get_host_target(t, host)
        has_update = target and is_newer(target, host.current_version)
        verdict = first(
            (None, not target), (2, source == "pinned"), (0, has_update), otherwise=1
        )
        paths = {row.path for row in get_host_rows(t, "observed_files", host)}
        message = {None: "no_target", 0: "found", 1: "no_new_version", 2: None}[verdict]
        if f"/etc/systemd/system/{host.project}.service" not in paths:
            message = "not_installed"
        yield host.host_id, bool(host.current_version), verdict, message


@job("host_id project outcome exit_code current_version offered_version")
def fleet_update_report(t):
    for host in t.hosts:
        message = keyed(update_check, t)[host.host_id].message
        error = get_rejection_reason(t, host) or (
            message in ("not_installed", "no_target") and message
        )
        outcome = f"error:{error}" if error else message or "pinned"
        offered_version = get_host_target(t, host)[0] if outcome == "found" else None
        yield host.host_id, host.project, outcome, 1 if error else 0, add_v_prefix(
            host.current_version
        ), offered_version


@job("host_id project installed_version target_version cause")
def stranded_hosts(t):
    for host in t.hosts:
        (target, source), installed = get_host_target(t, host), add_v_prefix(
            host.current_version
        )
        if (
            source == "feed"
            and keyed(update_check, t)[host.host_id].verdict == 1
            and installed not in (None, target)
        ):
            causes = ("ahead", parse_installed_version(installed) > parts(target)), (
                "prerelease",
                "-" in installed,
            )
            yield host.host_id, host.project, installed, target, first(
                *causes, otherwise="same_parts"
            )


@job("project version n_hosts n_pinned n_running share popularity")
def version_census(t):
    for project, hosts in group_by(t.hosts, lambda host: host.project).items():
        hosts_by_version = group_by(
            hosts, lambda host: add_v_prefix(host.current_version) or "none"
        )
        for version, version_hosts in hosts_by_version.items():
            n_pinned = sum(bool(host.pinned_version) for host in version_hosts)
            n_running = sum(bool(host.pids) for host in version_hosts)
            rank = 1 + sum(
                len(other_hosts) > len(version_hosts)
                for other_hosts in hosts_by_version.values()
            )
            yield project, version, len(version_hosts), n_pinned, n_running, len(
                version_hosts
            ) / len(hosts), rank


@job("host_id n_newer behind_since gap")
def releases_behind(t):
    for host in t.hosts:
        if host.current_version:
            newer_releases = [
                row
                for row in releases_of(t, host.project)
                if is_newer(row.release_version, host.current_version)
            ]
            installed = parse_installed_version(host.current_version)
            gap = first(
                (
                    "major",
                    any(
                        parts(row.release_version)[0] > installed[0]
                        for row in newer_releases
                    ),
                ),
                (
                    "minor",
                    any(
                        parts(row.release_version)[1] > installed[1]
                        for row in newer_releases
                    ),
                ),
                ("patch", newer_releases),
            )
            yield host.host_id, len(newer_releases), min(
                (row.first_seen for row in newer_releases), default=None
            ), gap


@job("report_id host_id project reported_at flag version state")
def parse_version_reports(t):
    for row in t.version_reports:
        flag = first(("old", row.old_output), ("new", row.new_output))
        version = add_v_prefix(
            second_field_of_first_line(row.old_output or row.new_output or "")
        )
        state = first(
            ("absent", not flag), ("unreadable", not version), otherwise="installed"
        )
        yield row.report_id, row.host_id, row.project, row.reported_at, flag, version, state


@cache
def _group_valid_reports(t):
    reports = [row for row in parse_version_reports(t) if row.state != "unreadable"]
    reports.sort(key=lambda row: (row.reported_at, row.report_id))
    return group_by(reports, lambda row: (row.host_id, row.project))


@job("host_id project version reported_at report_id")
def installed_version_upsert(t):
    for key, (*_, latest) in _group_valid_reports(t).items():
        if latest.version:
            yield *key, latest.version, latest.reported_at, latest.report_id


@job("host_id reported_version reported_at target_version")
def stream_outdated_hosts(t):
    installed = {row[:2]: row for row in installed_version_upsert(t)}
    for host in t.hosts:
        (target, source), row = get_host_target(t, host), installed.get(
            (host.host_id, host.project)
        )
        if row and source == "feed" and is_newer(target, row.version):
            yield host.host_id, row.version, row.reported_at, target


@job("host_id project valid_from valid_to version n_reports")
def host_version_history(t):
    for key, reports in _group_valid_reports(t).items():
        deduplicated = {row.reported_at: row for row in reports}.values()
        runs = [
            list(group) for _, group in groupby(deduplicated, lambda row: row.version)
        ]
        for run, next_run in zip(runs, [*runs[1:], None]):
            yield *key, run[0].reported_at, next_run and next_run[0].reported_at, run[
                0
            ].version, len(run)


@job("day project version n_hosts share")
def daily_version_adoption(t):
    days = [row.reported_at.date() for row in t.version_reports]
    for offset in range((max(days) - min(days)).days + 1 if days else 0):
        day = min(days) + timedelta(offset)
        day_end = datetime.combine(day + timedelta(1), time())
        active_periods = [
            p
            for p in host_version_history(t)
            if p.version and p.valid_from < day_end <= (p.valid_to or day_end)
        ]
        totals = Counter(period.project for period in active_periods)
        for (project, version), n_hosts in Counter(
            (period.project, period.version) for period in active_periods
        ).items():
            yield day, project, version, n_hosts, n_hosts / totals[project]


@job("project release_version n_adopters median_lag_s n_rollbacks rollback_rate")
def release_uptake_and_rollbacks(t):
    adopters = defaultdict(dict)
    for (host_id, project), periods in group_by(
        host_version_history(t), lambda row: row[:2]
    ).items():
        for prev_period, period, next_period in zip(
            periods, periods[1:], [*periods[2:], None]
        ):
            if prev_period.version and period.version:
                next_version = next_period and next_period.version
                rolled_back = bool(
                    next_version
                    and parse_installed_version(next_version)
                    < parse_installed_version(period.version)
                )
                adopters[project, period.version].setdefault(
                    host_id, (period.valid_from, rolled_back)
                )
    for release in release_feed_ingest(t):
        adoptions = adopters[release[:2]].values()
        lags = [
            int((adopted_at - release.first_seen).total_seconds())
            for adopted_at, _ in adoptions
        ]
        n_rollbacks = sum(rolled_back for _, rolled_back in adoptions)
        yield *release[:2], len(adoptions), lower_median(lags), n_rollbacks, (
            n_rollbacks / len(adoptions) if adoptions else None
        )
