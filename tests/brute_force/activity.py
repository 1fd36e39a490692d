"""Reference implementations of the installer run, console log and transfer jobs."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, groupby, pairwise

from tests.brute_force.base import first, group_by, indexed, job, lower_median
from tests.brute_force.feeds import accepted
from tests.brute_force.hosts import (
    get_host_build,
    get_package_manager,
    get_rejection_reason,
)
from tests.brute_force.versions import host_version_history, parse_version_reports

STOPPED = "info: service stopped"
STARTED = "info: service started"
UNINSTALLED = "info: uninstalled"
SWITCHES = {
    "-c": "check",
    "--check": "check",
    "-f": "force",
    "--force": "force",
    "-h": "help",
    "--help": "help",
}
OPTIONS_WITH_VALUE = {
    "--version": "pinned",
    "-l": "local",
    "--local": "local",
    "-p": "proxy",
    "--proxy": "proxy",
}


def get_run_lines(t, run_id):
    return sorted(
        indexed(t, "run_lines", "run_id").get(run_id, []), key=lambda row: row.line_no
    )


def _extract_after_prefix(lines, prefix):
    return [
        row.line[len(prefix) :] for row in lines if (row.line or "").startswith(prefix)
    ]


def _get_sorted_runs(t):
    return sorted(t.installer_runs, key=lambda run: (run.started_at, run.run_id))


def _parse_arguments(args, proxy=None):
    if not args:
        return "update", None, proxy, None
    option, *rest = args
    if option in SWITCHES:
        return SWITCHES[option], None, proxy, None
    if option == "--remove":
        return (
            ("error", None, proxy, "extra_words")
            if rest
            else ("remove", None, proxy, None)
        )
    if option not in OPTIONS_WITH_VALUE:
        return "error", None, proxy, "unknown_option"
    if not rest or not rest[0]:
        return "error", None, proxy, "missing_value"
    if OPTIONS_WITH_VALUE[option] == "proxy":
        return _parse_arguments(rest[1:], rest[0])
    return OPTIONS_WITH_VALUE[option], rest[0], proxy, None


@job("run_id action value proxy problem")
def dispatch_invocations(t):
    for run in t.installer_runs:
        yield run.run_id, *_parse_arguments(run.args)


@job("run_id host_id project outcome first_error version n_lines n_installed")
def run_outcomes(t):
    for run in t.installer_runs:
        lines = get_run_lines(t, run.run_id)
        error = [*_extract_after_prefix(lines, "error: "), None][0]
        version = [None, *_extract_after_prefix(lines, "info: now at ")][-1]
        outcome = first(
            ("killed", run.exit_code is None),
            ("failed", run.exit_code != 0),
            ("installed", version is not None),
            ("removed", any(row.line == UNINSTALLED for row in lines)),
            otherwise="no_change",
        )
        n_installed = len(_extract_after_prefix(lines, "installed: "))
        yield run.run_id, run.host_id, run.project, outcome, error, version, len(
            lines
        ), n_installed


@job("project week n_targeted n_fetching n_unpacked n_installed n_succeeded")
def install_funnel(t):
    stages = [
        "info: target ",
        "info: fetching ",
        "info: unpacked into ",
        "info: now at ",
    ]
    progress = defaultdict(list)
    for run in t.installer_runs:
        stages_reached = 0
        for row in get_run_lines(t, run.run_id):
            stages_reached += stages_reached < 4 and (row.line or "").startswith(
                stages[stages_reached]
            )
        if stages_reached:
            week_start = run.started_at.date() - timedelta(run.started_at.weekday())
            progress[run.project, week_start].append(
                stages_reached + (stages_reached == 4 and run.exit_code == 0)
            )
    for key, stages_reached in progress.items():
        yield *key, *(sum(n >= stage for n in stages_reached) for stage in range(1, 6))


@job("project day n_stops n_not_restarted total_ms median_ms max_ms")
def service_downtime(t):
    downtimes = defaultdict(list)
    for run in t.installer_runs:
        lines = get_run_lines(t, run.run_id)
        stop = next((row for row in lines if row.line == STOPPED), None)
        if stop and all(row.line != UNINSTALLED for row in lines):
            start = next(
                (
                    row
                    for row in lines
                    if row.line == STARTED and row.line_no > stop.line_no
                ),
                None,
            )
            ms = start and int(
                (start.logged_at - stop.logged_at) / timedelta(milliseconds=1)
            )
            downtimes[run.project, stop.logged_at.date()].append(ms)
    for key, durations in downtimes.items():
        known_durations = [ms for ms in durations if ms is not None]
        total = sum(known_durations) if known_durations else None
        yield *key, len(durations), durations.count(None), total, lower_median(
            known_durations
        ), max(known_durations, default=None)


@job("project uid n_calls n_declined n_failed n_succeeded")
def unprivileged_calls(t):
    for key, runs in group_by(
        [run for run in t.installer_runs if run.uid], lambda run: (run.project, run.uid)
    ).items():
        continued_runs = [
            run
            for run in runs
            if all(
                row.line != "declined, leaving" for row in get_run_lines(t, run.run_id)
            )
        ]
        n_succeeded = sum(run.exit_code == 0 for run in continued_runs)
        yield *key, len(runs), len(runs) - len(continued_runs), len(
            continued_runs
        ) - n_succeeded, n_succeeded


@job("run_id folder host_id unpacked_at")
def abandoned_work_folders(t):
    for run_id in indexed(t, "run_lines", "run_id"):
        remaining_folders = {}
        for row in get_run_lines(t, run_id):
            for folder in _extract_after_prefix([row], "info: unpacked into "):
                remaining_folders[folder] = run_id, folder, row.host_id, row.logged_at
            for folder in _extract_after_prefix([row], "removed: "):
                remaining_folders.pop(folder, None)
            if (row.line or "").startswith("info: now at "):
                remaining_folders.clear()
        yield from remaining_folders.values()


@job("run_id line_no host_id stopped_at")
def stream_unfinished_restarts(t):
    for stop in (row for row in t.run_lines if row.line == STOPPED):
        later_lines = [
            row for row in get_run_lines(t, stop.run_id) if row.line_no > stop.line_no
        ]
        delays = [
            row.logged_at - stop.logged_at
            for row in later_lines
            if row.line in (STARTED, UNINSTALLED)
        ]
        if not any(timedelta(0) <= delay <= timedelta(seconds=60) for delay in delays):
            yield stop.run_id, stop.line_no, stop.host_id, stop.logged_at


@job("host_id session_start last_start n_runs n_failed ended_well")
def stream_run_sessions(t):
    for host_id, runs in group_by(_get_sorted_runs(t), lambda run: run.host_id).items():
        sessions = []
        for run in runs:
            if not sessions or run.started_at - sessions[-1][-1].started_at > timedelta(
                minutes=30
            ):
                sessions.append([])
            sessions[-1].append(run)
        for session in sessions:
            n_failed = sum(run.exit_code != 0 for run in session)
            yield host_id, session[0].started_at, session[-1].started_at, len(
                session
            ), n_failed, session[-1].exit_code == 0


@job("host_id project first_run_id n_runs first_failed_at last_failed_at recovered_at")
def failure_streaks(t):
    for key, runs in group_by(
        _get_sorted_runs(t), lambda run: (run.host_id, run.project)
    ).items():
        streaks = [
            list(group) for _, group in groupby(runs, lambda run: run.exit_code == 0)
        ]
        for streak, next_streak in zip(streaks, [*streaks[1:], None]):
            if streak[0].exit_code != 0 and len(streak) >= 3:
                recovered_at = next_streak and next_streak[0].started_at
                yield *key, streak[0].run_id, len(streak), streak[0].started_at, streak[
                    -1
                ].started_at, recovered_at


@job("trait_a trait_b n_runs n_failed lift")
def failure_trait_lift(t):
    hosts = {
        host.host_id: host for host in t.hosts if not get_rejection_reason(t, host)
    }
    all_failure_flags = []
    flags_by_traits = defaultdict(list)
    for run in t.installer_runs:
        if host := hosts.get(run.host_id):
            traits = [
                f"machine={get_host_build(t, host)}",
                f"manager={get_package_manager(t, host).manager}",
                f"project={run.project}",
                f"proxied={'no' if host.proxy_host_id is None else 'yes'}",
                f"site={host.site or 'unknown'}",
            ]
            all_failure_flags.append(run.exit_code != 0)
            for key in [*((trait, "") for trait in traits), *combinations(traits, 2)]:
                flags_by_traits[key].append(run.exit_code != 0)
    baseline_rate = (
        sum(all_failure_flags) / len(all_failure_flags) if all_failure_flags else 0
    )
    for key, flags in flags_by_traits.items():
        if len(flags) >= 30:
            yield *key, len(flags), sum(flags), (
                sum(flags) / len(flags) / baseline_rate if baseline_rate else None
            )


@job("run_id installed_version feed_version feed_fetched_at finding")
def installs_against_feed(t):
    for run, invocation, outcome in zip(
        t.installer_runs, dispatch_invocations(t), run_outcomes(t)
    ):
        if invocation.action not in ("update", "force") or outcome.version is None:
            continue
        prior_fetches = [
            row for row in accepted(t, run.project) if row.fetched_at <= run.started_at
        ]
        feed_versions = [row.release_version for row in prior_fetches]
        if prior_fetches:
            finding = first(
                ("same", outcome.version == feed_versions[-1]),
                ("stale", outcome.version in feed_versions),
                otherwise="unseen",
            )
            yield run.run_id, outcome.version, feed_versions[-1], prior_fetches[
                -1
            ].fetched_at, finding
        else:
            yield run.run_id, outcome.version, None, None, "no_feed"


@job("run_id url n_attempts succeeded too_many too_soon too_late")
def retry_policy_audit(t):
    for key, rows in group_by(t.transfers, lambda row: (row.run_id, row.url)).items():
        attempts = {row.attempt_no: row for row in rows}
        retry_delays = [
            attempts[row.attempt_no + 1].started_at
            - row.started_at
            - timedelta(milliseconds=row.duration_ms)
            for row in rows
            if row.duration_ms is not None and row.attempt_no + 1 in attempts
        ]
        start_times = [row.started_at for row in rows]
        last_attempt = attempts[max(attempts)]
        too_soon = any(delay < timedelta(seconds=10) for delay in retry_delays)
        too_late = max(start_times) - min(start_times) > timedelta(seconds=60)
        yield *key, len(rows), 200 <= (
            last_attempt.http_status or 0
        ) <= 299, last_attempt.attempt_no > 6, too_soon, too_late


@job("proxy day n_attempts n_failed failure_rate prior_rate spike")
def proxy_reliability(t):
    daily_failure_flags = defaultdict(list)
    for row in t.transfers:
        failed = row.http_status in (None, 408, 429) or row.http_status >= 500
        daily_failure_flags[row.proxy or "direct", row.started_at.date()].append(failed)
    for (proxy, day), flags in daily_failure_flags.items():
        prior_flags = [
            failed
            for lag in range(1, 8)
            for failed in daily_failure_flags.get((proxy, day - timedelta(lag)), [])
        ]
        rate = Fraction(sum(flags), len(flags))
        prior_rate = Fraction(sum(prior_flags), len(prior_flags) or 1)
        is_spike = bool(prior_flags) and sum(flags) >= 5 and rate > 2 * prior_rate
        yield proxy, day, len(flags), sum(flags), float(rate), (
            float(prior_rate) if prior_flags else None
        ), is_spike


@job("host_id path n_installs run_id installed_at removed_at finding")
def installed_file_ledger(t):
    for host_id, lines in indexed(t, "run_lines", "host_id").items():
        installs, removed_at = defaultdict(list), {}
        for row in sorted(
            lines, key=lambda row: (row.logged_at, row.run_id, row.line_no)
        ):
            prefix, slash, rest = (row.line or "").partition("/")
            path = (slash + rest).rstrip("/")
            if prefix + slash == "installed: /":
                installs[path].append(row)
                removed_at.pop(path, None)
            elif prefix + slash == "removed: /":
                for installed_path in installs:
                    if installed_path == path or installed_path.startswith(f"{path}/"):
                        removed_at.setdefault(installed_path, row.logged_at)
        observed_paths = {
            row.path for row in indexed(t, "observed_files", "host_id").get(host_id, [])
        }
        for path, rows in installs.items():
            findings = (
                ("removed", "reappeared")
                if path in removed_at
                else ("vanished", "present")
            )
            finding = (
                findings[path in observed_paths] if observed_paths else "unscanned"
            )
            yield host_id, path, len(rows), rows[-1].run_id, rows[
                -1
            ].logged_at, removed_at.get(path), finding


@job("host_id project changed_at previous_version version n_runs cause run_id")
def version_change_attribution(t):
    def get_installation_key(row):
        return row.host_id, row.project

    version_by_run = {
        r.run_id: r.version
        for r in run_outcomes(t)
        if r.version is not None or r.outcome == "removed"
    }
    reports = group_by(
        (row for row in parse_version_reports(t) if row.state != "unreadable"),
        get_installation_key,
    )
    runs = group_by(
        sorted(t.installer_runs, key=lambda run: (run.started_at, run.run_id)),
        get_installation_key,
    )
    for key, periods in group_by(host_version_history(t), get_installation_key).items():
        for old, new in pairwise(periods):
            last_reported_at = max(
                row.reported_at
                for row in reports[key]
                if row.reported_at < new.valid_from
            )
            started_runs = [
                run for run in runs[key] if run.started_at <= new.valid_from
            ]
            candidate_ids = [
                run.run_id
                for run in started_runs
                if (run.ended_at or run.started_at) >= last_reported_at
            ]
            matching_ids = [
                run_id
                for run_id in candidate_ids
                if run_id in version_by_run and version_by_run[run_id] == new.version
            ]
            cause = first(
                ("installer", matching_ids),
                ("unconfirmed", candidate_ids),
                otherwise="outside",
            )
            yield *key, new.valid_from, old.version, new.version, len(
                candidate_ids
            ), cause, [None, *matching_ids][-1]
