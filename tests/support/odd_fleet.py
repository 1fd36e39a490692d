"""Generate a small fleet of edge cases: ties, duplicates, nulls, near-matches, cycles and corrupt data.

All data is synthetic test data, including the deliberately corrupted responses and archives.
"""

from __future__ import annotations

import json
import random
import zipfile
from datetime import timedelta

from tests.support.tables import timestamp_at, sha256, build_zip

PROJECTS = ["agent", "agent", "agent", "agent-edge", "a.gent", "ägent\\E(", "silent"]
VERSIONS = [
    "v5.1.0",
    "5.1.0",
    "v5.1.0-rc.2",
    "v5.1.1",
    "v5.1.2",
    "5.1.0-rc1",
    "v5.4",
    "5",
    "v5-rc.2",
    "v4.45.2",
    "v5.1.3.0",
    "08.09.010",
    "vv6",
    "V7.0.0",
    "v99999999999999999999.1.1",
]
FEED_VERSIONS = {
    "agent": VERSIONS[:7],
    "agent-edge": VERSIONS[7:],
    "a.gent": ["v5-rc.2", "v5.1.0-rc.2", "v4.45.2"],
    "ägent\\E(": ["v5.1.1"],
    "silent": [],
}
MACHINES = ["x86_64"] * 12 + [
    "aarch64",
    "armv7l",
    "armv7l",
    "armv6l",
    "i686",
    "X86_64",
    "x86_64 ",
    "",
    None,
]
BUILDS = ["64", "64", "arm64-v8a", "arm32-v7a", "arm32-v5"]
CONFIGS = [
    "{}",
    " { }\r\n",
    '{"a": 1}',
    '{"a": 1}',
    '{"a": 1}\n',
    '{"a": 1, "a": "ü"}',
    '{"a": 1} x',
    '{"a": 1}]',
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": 1,}',
    "// note\n{}",
    "[]",
    "null",
    '{"a": 1},{"b": 2}',
    "",
    None,
]
UNIT_TEXTS = [
    "[Service]\nExecStart=/bin/one\n",
    "ExecStart=\nExecStart={program} run -config /usr/local/etc/{name}/config.json",
    "ExecStart=\r\nExecStart={program} -config /usr/local/etc/{name}/config.json\r\n",
    "ExecStart=a\nExecStart= \t",
    " \tExecStart= two \r\nExecStart=a\rb\n",
    "#ExecStart=no\nexecstart=no\nExecStartPre=no",
    "",
    None,
]
CONSOLE_LINES = [
    "info: target v5 on x86_64",
    "info: fetching http://example.test/x",
    "info: unpacked into /tmp/w",
    "info: service stopped",
    "installed: /usr/local/bin/agent",
    "info: now at {version}",
    "info: service started",
]
NOISE_LINES = [
    "info: uninstalled",
    "error: feed answered 503",
    "error: feed answered 4",
    "error: ",
    "Error: no",
    "info: now at ",
    "info: service stopped ",
    "\x1b[31minfo: service started",
    "removed: /tmp/w",
    "declined, leaving",
    "",
    None,
]
CLI_ARGS = [
    "-p",
    "-p",
    "--proxy",
    "p:1",
    "-c",
    "--force",
    "-h",
    "--version",
    "-l",
    "--remove",
    "v5",
    "--Check",
    "",
    None,
]


def generate_edge_case_fleet(seed: int, n_hosts: int = 240) -> dict[str, list[dict]]:
    """Generate all fleet tables, duplicating about 10% of the rows in tables that allow duplicates."""
    rng = random.Random(seed)
    artifacts, digest_texts = _make_downloads(rng)
    hosts = [_make_host(rng, host_id, n_hosts, artifacts) for host_id in range(n_hosts)]
    reporting_hosts = [*hosts[:-5], {**hosts[0], "host_id": 9999}]
    runs = [_make_run(rng, run_id, reporting_hosts) for run_id in range(700)]
    tables_with_duplicates = {
        "fact_lines": [
            line for host in reporting_hosts for line in _make_fact_lines(rng, host)
        ],
        "host_commands": [
            row for host in reporting_hosts for row in _make_commands(rng, host)
        ],
        "unit_lines": [
            line for host in reporting_hosts for line in _make_unit_lines(rng, host)
        ],
        "observed_files": [
            row for host in reporting_hosts for row in _files(rng, host)
        ],
        "responses": [_make_response(rng, response_id) for response_id in range(400)],
        "installer_runs": runs[:-20],
        "run_lines": [line for run in runs for line in _make_console_lines(rng, run)],
        "transfers": [attempt for run in runs for attempt in _make_transfers(rng, run)],
        "version_reports": [
            _make_report(rng, report_id, reporting_hosts) for report_id in range(1200)
        ],
    }
    for rows in tables_with_duplicates.values():
        rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
    return {
        "hosts": hosts,
        "artifacts": artifacts,
        "digest_texts": digest_texts,
        **tables_with_duplicates,
    }


def _make_event_time(rng):
    """Return a random timestamp, clustered to produce ties and hit day, window and gap boundaries."""
    day = rng.choice([0, 1, 2, 8, 8, 9, 15, 23, 29])
    minutes = rng.choice([0, 0, 1, 2, 3, 9, 10, 11, 30, 40, 70, 101, 150, 360, 1439])
    return timestamp_at(
        days=day, minutes=minutes, microseconds=rng.choice([0, 0, 0, 1, 500_500])
    )


def _make_arrival_time(rng, event_time):
    delays = [
        timedelta(days=1),
        timedelta(days=1, microseconds=1),
        timedelta(days=40),
        timedelta(days=-3),
    ]
    return event_time + rng.choice([timedelta(0)] * 6 + delays)


def _make_nullable_flag(rng, true_probability):
    return True if rng.random() < true_probability else rng.choice([False, None])


def _make_host(rng, host_id, n_hosts, artifacts):
    project = rng.choice(PROJECTS)
    if 1 <= host_id < 70 or 71 <= host_id < 90:
        proxy_host_id = host_id - 1
    elif host_id in (0, 70):
        proxy_host_id = {0: None, 70: 82}[host_id]
    else:
        proxy_host_id = rng.choice(
            [
                None,
                None,
                host_id,
                host_id + 1,
                host_id - 1,
                rng.randrange(n_hosts),
                0,
                7777,
            ]
        )
    return {
        "host_id": host_id,
        "project": project,
        "site": rng.choice(["north", "north", "süd", "unknown", "", None]),
        "kernel": rng.choice(["Linux"] * 25 + ["linux", None]),
        "machine": rng.choice(MACHINES),
        "has_os_release": _make_nullable_flag(rng, 0.95),
        "dockerenv": _make_nullable_flag(rng, 0.3),
        "run_systemd_dir": _make_nullable_flag(rng, 0.7),
        "current_version": rng.choice([*VERSIONS, "", None]),
        "pinned_version": rng.choice(
            [None] * 14 + ["", "5.1.1", "v5.1.0", "v4.45.2", "v5.1.0-rc.2"]
        ),
        "local_install": _make_nullable_flag(rng, 0.15),
        "local_artifact_id": rng.choice(
            [None, 8888] + [rng.choice(artifacts)["artifact_id"]] * 6
        ),
        "force": _make_nullable_flag(rng, 0.4),
        "dat_path": rng.choice(
            [None] * 6 + ["", "/srv/my data//", "/", f"/usr/local/etc/{project}"]
        ),
        "json_path": rng.choice([None] * 4 + ["", "/etc/conf/"]),
        "jsons_path": rng.choice([None] * 4 + ["", "/etc/conf", "/etc/conf.d/", "/"]),
        "pids": rng.choice(["12", "12", "12", "12 13", " ", "", None]),
        "proxy_host_id": proxy_host_id,
    }


def _make_fact_lines(rng, host):
    lines_by_source = {
        "cpuinfo": [
            "Features\t: half vfp edsp",
            "Features: vfpv3 VFP _vfp",
            "flags: vfp",
            "Features:évfpé",
            None,
        ],
        "cgroup": ["0::/docker/ab", "0::/lxc.payload", "0::/Docker", "systemd", ""],
        "init": ["/sbin/init -> ../lib/systemd/systemd", "/sbin/init -> docker", None],
        "id": ["gid=65534(nogroup)", "gid=99(nogroups)", "gid=99(nobody)"],
    }
    for source, lines in lines_by_source.items():
        for line_no in range(1, 1 + rng.randrange(3)):
            yield {
                "host_id": host["host_id"],
                "source": source,
                "line_no": line_no,
                "line": rng.choice(lines),
            }


def _make_commands(rng, host):
    for command in [
        *"apt dnf yum zypper pacman systemctl curl unzip tput".split(),
        "APT",
        "unzip ",
        "",
        None,
    ]:
        for directory in ("/bin", None):
            if rng.random() < 0.3:
                yield {
                    "host_id": host["host_id"],
                    "command": command,
                    "path": directory,
                }


def _make_unit_lines(rng, host):
    project = host["project"]
    lines = [
        f"{project}.service enabled",
        f"{project}-exporter.service",
        f"{project}_old.service",
        f"x{project}.service",
        "aXgent.service",
        f" \t{project}@b.service\tloaded",
        f"{project}@É.service",
        f"● {project}@a.service failed",
        f"x.service wants {project}@",
        "",
        None,
    ]
    for listing in ("files", "running"):
        for line in rng.sample(lines, rng.randrange(5)):
            yield {"host_id": host["host_id"], "listing": listing, "line": line}


def _files(rng, host):
    project = host["project"]
    unit_dir = "/etc/systemd/system"
    dat_dir = (host["dat_path"] or f"/usr/local/share/{project}").rstrip("/")
    binary_path = f"/usr/local/bin/{project}"
    common_paths = [
        binary_path,
        dat_dir,
        *(
            f"{unit_dir}/{project}{suffix}"
            for suffix in (".service", "@.service", ".service.d", "@.service.d")
        ),
    ]
    optional_paths = [
        f"{binary_path}ctl",
        f"{binary_path}.bak",
        f"{dat_dir}/geoip.dat",
        f"{dat_dir}/geosite.dat",
        f"{dat_dir}/.undat",
    ]
    optional_paths += [
        f"/var/log/{project}{suffix}"
        for suffix in ("", "/access.log", "/error.log", "/old/a.gz", "-other/a.log")
    ]
    for config_dir in (f"/usr/local/etc/{project}", "/etc/conf", "/etc/conf.d", ""):
        optional_paths += [
            config_dir + suffix
            for suffix in (
                "",
                "/config.json",
                "/00_log.json",
                "/09_reverse.json",
                "/sub/x.json",
            )
        ]
    dropins = ["10-donot_touch_single_conf.conf", "10-donot_touch_multi_conf.conf"]
    dropins += ["Z.conf", "é.conf", "a/b.conf", "x.txt"]
    optional_paths += [
        f"{unit_dir}/{project}{unit_suffix}.service.d/{dropin}"
        for unit_suffix in ("", "@")
        for dropin in dropins
    ]
    paths = [path for path in common_paths if rng.random() < 0.88] + [
        path for path in optional_paths if rng.random() < 0.35
    ]
    for path in dict.fromkeys(paths):
        text = rng.choice(CONFIGS) if path.endswith(".json") else rng.choice(UNIT_TEXTS)
        yield {
            "host_id": host["host_id"],
            "path": path,
            "kind": rng.choice(["file"] * 8 + ["dir", "link"]),
            "link_target": rng.choice(
                [
                    *paths,
                    "../../../../../x",
                    f"./sub/..//{project}",
                    "geoip.dat/",
                    "/",
                    "",
                    None,
                ]
            ),
            "mode": rng.choice(["755", "644", "700", "600", "0644", None]),
            "owner_name": rng.choice(["nobody", "root", None]),
            "group_name": rng.choice(["nobody", "nogroup", None]),
            "size_bytes": rng.choice([0, 7, 2**40, None]),
            "modified_at": rng.choice([_make_event_time(rng), None]),
            "sha256": rng.choice([sha256(_make_payload(rng))] * 4 + ["ff", None]),
            "content": text
            and text.replace("{program}", binary_path).replace("{name}", project),
        }
    if host["host_id"] < 4:
        for hop in range(45):
            yield {
                "host_id": host["host_id"],
                "path": f"/opt/{hop}",
                "kind": "link",
                "link_target": str(hop + 1),
            }
        final_entries = [
            {"kind": "file", "sha256": "aa"},
            {"kind": "link"},
            {"kind": "link", "link_target": "/opt/43"},
        ]
        for entry in final_entries[host["host_id"] :][:1]:
            yield {"host_id": host["host_id"], "path": "/opt/45", **entry}


def _make_payload(rng):
    return rng.choice([b"", b"one", b"two" * 50])


def _make_downloads(rng):
    project_urls = [(project, None) for project in PROJECTS]
    project_urls += [("agent", "http://example.test//x"), ("agent", "ftp://agent/x")]
    for project, versions in FEED_VERSIONS.items():
        for version in versions:
            tag = version if version.startswith("v") else f"v{version}"
            urls = [
                f"http://example.test/{project}/{tag}/{project}-linux-{build}.zip"
                for build in BUILDS
            ]
            project_urls += [
                (project, url)
                for url in urls
                for _ in range(rng.choice([0, 1, 1, 2, 3]))
            ]
    artifacts, digest_texts = [], []
    for artifact_id, (project, url) in enumerate(project_urls):
        content = _make_archive(rng, project)
        fetched_at = _make_event_time(rng)
        artifacts.append(
            {
                "artifact_id": artifact_id,
                "url": url,
                "fetched_at": fetched_at,
                "content": content,
            }
        )
        checksum = sha256(content or b"")
        text = rng.choice(
            [f"MD5= aa\n\n \r\nSHA2-256= {checksum}\n"] * 15
            + [
                f"SHA256= {checksum}= tail",
                f"SHA256= {checksum.upper()}",
                f"SHA256= {checksum}\r\n",
                f"SHA256={checksum}",
            ]
            + [
                f"SHA256= {checksum}\nSHA3-256= ff",
                "Not Found\n\n",
                "Not Found\r\n",
                "",
                None,
            ]
        )
        delay = rng.choice(
            [timedelta(0)] * 4
            + [timedelta(minutes=10), timedelta(minutes=-10), timedelta(0, 600, 1)]
        )
        digest_artifact_id = artifact_id if rng.random() < 0.95 else artifact_id + 5000
        digest_texts.append(
            {
                "artifact_id": digest_artifact_id,
                "fetched_at": fetched_at + delay,
                "digest_text": text,
            }
        )
    return artifacts, digest_texts


def _make_archive(rng, project):
    names = [
        project,
        "geoip.dat",
        "geosite.dat",
        *(
            f"systemd/system/{project}{unit_suffix}.service"
            for unit_suffix in ("", "@")
        ),
    ]
    names = [name for name in names if rng.random() < 0.9]
    names += [
        name
        for name in (f"{project}ctl", "systemd/", "geoip.dat", "läs mig")
        if rng.random() < 0.3
    ]
    members = [
        (name, b"" if name.endswith("/") else _make_payload(rng))
        for name in rng.sample(names, len(names))
    ]
    valid_zip = build_zip(
        members, rng.choice([zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED])
    )
    bad_crc_zip = build_zip(
        [*members, ("last", b"marker")], zipfile.ZIP_STORED
    ).replace(b"marker", b"market")
    return rng.choice(
        [valid_zip] * 25
        + [
            valid_zip[:-9],
            bad_crc_zip,
            build_zip(members, zipfile.ZIP_BZIP2),
            build_zip([]),
            b"",
            None,
        ]
    )


def _make_response(rng, response_id):
    project = rng.choice(PROJECTS)
    fetched_at = _make_event_time(rng)
    tag = rng.choice(FEED_VERSIONS[project] or [""])
    assets = [
        {
            "name": f"{project}-linux-{build}.zip",
            "size": rng.choice([22, 0, 900, -1, "22", 22.0, None, 2**70]),
        }
        for build in BUILDS
    ]
    assets += [
        {"name": 5, "size": 1},
        {"name": "", "size": 1},
        {"size": 1},
        '{"name": "text"}',
        [{"name": "x"}],
        None,
    ]
    valid_body = json.dumps(
        {
            "id": 1,
            "tag_name": tag,
            "assets": rng.choice([assets] * 6 + [[], "[]", {"name": "x"}]),
        }
    )
    body = rng.choice(
        [valid_body] * 12
        + [
            valid_body[:-2],
            valid_body + " x",
            valid_body.replace("tag_", "tag\r_"),
            valid_body.replace("tag_", "tag\\u005f"),
        ]
        + [
            f'{{"tag_name": "{tag}", "tag_name": "v1"}}',
            f'{{"a": {{"tag_name": "{tag}"}}}}',
            '{"tag_name": 5}',
        ]
        + [
            '{"tag_name": "v1,2"}',
            '{"tag_name": "v\\u0031"}',
            '{"tag_name": null}',
            '{"tag_name": ""}',
            "<html>",
        ]
    )
    success_statuses = ["HTTP/2 200 "] * 10 + [
        " \tHTTP/1.1  299\tOK",
        "HTTP/2 2\r00",
        "HTTP/2 0200",
    ]
    failure_statuses = [
        "HTTP/2 301",
        "HTTP/2 199",
        "HTTP/2 2000000000",
        "HTTP/2 ２００",
        "HTTP/2",
        "",
    ]
    status = rng.choice(
        success_statuses + failure_statuses
        if FEED_VERSIONS[project]
        else failure_statuses
    )
    raw = rng.choice([f"{status}\r\nvary: a, b\r\n\r\n{body}"] * 12 + [None, ""])
    if FEED_VERSIONS[project] and response_id % 40 == 0:
        fetched_at = timestamp_at(days=30)
        raw = f"HTTP/2 200\r\n\r\n{valid_body}"
    return {
        "response_id": response_id,
        "project": project,
        "fetched_at": fetched_at,
        "raw": raw,
        "received_at": _make_arrival_time(rng, fetched_at),
    }


def _pick_skewed_host(rng, hosts):
    return rng.choice([hosts[0], rng.choice(hosts[:12]), rng.choice(hosts)])


def _make_run(rng, run_id, hosts):
    host = _pick_skewed_host(rng, hosts)
    started_at = _make_event_time(rng)
    return {
        "run_id": run_id,
        "host_id": host["host_id"],
        "project": rng.choice([host["project"]] * 9 + ["silent"]),
        "started_at": started_at,
        "uid": rng.choice([0, 0, 0, 1000, None]),
        "args": rng.choice(
            [
                None,
                [],
                ["-p", "p:1"],
                *(rng.choices(CLI_ARGS, k=size) for size in (1, 2, 3, 5)),
            ]
        ),
        "exit_code": rng.choice([0, 0, 1, -1, None]),
        "received_at": _make_arrival_time(rng, started_at),
    }


def _make_console_lines(rng, run):
    lines = [line for line in CONSOLE_LINES if rng.random() < 0.85]
    for extra_line in rng.choices(
        CONSOLE_LINES + NOISE_LINES, k=rng.choice([0, 1, 2, 12])
    ):
        lines.insert(rng.randrange(len(lines) + 1), extra_line)
    logged_at = run["started_at"]
    for line_no, line in enumerate(lines if rng.random() < 0.95 else [], start=1):
        logged_at += timedelta(
            microseconds=rng.choice(
                [0, 0, 0, 0, 1, 1999, -1999, 30_000_000, 60_000_000]
            )
        )
        yield {
            "run_id": run["run_id"],
            "line_no": line_no,
            "host_id": run["host_id"],
            "logged_at": logged_at,
            "line": line and line.replace("{version}", rng.choice(VERSIONS[:5])),
            "received_at": _make_arrival_time(rng, logged_at),
        }


def _make_transfers(rng, run):
    for url in rng.sample(
        [
            "http://example.test/a/latest",
            "http://example.test/a.zip",
            "a.zip.dgst",
            "a.ZIP",
        ],
        2,
    ):
        started_at = run["started_at"]
        proxy = rng.choice([None, "", "direct", "p:1", "P:1"])
        is_proxy_outage = proxy == "p:1" and started_at.day == 10
        for attempt_no in range(1, rng.choice([2, 2, 3, 4, 7, 8])):
            duration_ms = rng.choice([0, 2000, 2000, 20_000, None])
            if rng.random() < 0.9:
                yield {
                    "run_id": run["run_id"],
                    "url": url,
                    "attempt_no": attempt_no,
                    "proxy": proxy,
                    "started_at": started_at,
                    "duration_ms": duration_ms,
                    "http_status": (
                        503
                        if is_proxy_outage
                        else rng.choice(
                            [200] * 9 + [299, 300, 404, 408, 429, 500, None]
                        )
                    ),
                    "n_bytes": rng.choice([0, 1000, 10**7, None]),
                }
            retry_delay = timedelta(
                seconds=10, microseconds=rng.choice([0, 0, 0, 1, -1])
            )
            started_at += timedelta(milliseconds=duration_ms or 0) + retry_delay


def _make_report(rng, report_id, hosts):
    host = _pick_skewed_host(rng, hosts)
    reported_at = _make_event_time(rng)
    version = rng.choice([VERSIONS[reported_at.day % 5]] * 20 + VERSIONS)
    outputs = [f"Agent {version} (build)\nmore", f" \tAgent\t {version}\r\n"] * 3
    outputs += ["crash", "\nAgent 5", " ", "", None, None]
    return {
        "report_id": report_id,
        "host_id": host["host_id"],
        "project": rng.choice([host["project"]] * 9 + ["agent"]),
        "reported_at": reported_at,
        "old_output": rng.choice(outputs),
        "new_output": rng.choice(outputs),
        "received_at": _make_arrival_time(rng, reported_at),
    }
