"""Test the installer's row-level rules using synthetic inputs and hand-written expected values."""

from __future__ import annotations

from rollwright.functions import paths, text, versions
from rollwright.functions.sql import literal
from rollwright.operators import downloads, feed, runs
from rollwright.plans import activity, files, hosts, installs
from rollwright.plans import versions as version_jobs
from tests.support.tables import (
    BASE_TIME,
    to_arrow_table,
    assert_same_rows,
    timestamp_at,
    collect_rows,
    sha256,
    write_fleet,
    build_zip,
)

SUPPORTED_HOST = dict(
    project="agent",
    kernel="Linux",
    machine="x86_64",
    has_os_release=True,
    run_systemd_dir=True,
)


def evaluate(spark, expression, cases):
    """Evaluate a SQL expression for each case, given as a string for column ``a`` or an ``(a, b)`` tuple."""
    pairs = [case if isinstance(case, tuple) else (case, None) for case in cases]
    values = ", ".join(
        f"(string({literal(a)}), string({literal(b)}))" for a, b in pairs
    )
    results = (
        spark.sql(f"SELECT * FROM VALUES {values} AS cases(a, b)")
        .selectExpr(expression)
        .collect()
    )
    return {case: row[0] for case, row in zip(cases, results)}


def make_rows_with_ids(rows, key="host_id", **shared):
    return [{key: row_id, **shared, **row} for row_id, row in enumerate(rows)]


def collect_sorted(df, *columns):
    rows = sorted(collect_rows(df.select(df.columns[0], *columns)))
    return [row[1:] if len(columns) > 1 else row[1] for row in rows]


def test_release_parts_returns_three_parts_with_patch_after_last_dot(spark):
    cases = {
        "v5.16.1": (5, 16, 1),
        "5.4": (5, 4, 4),
        "5": (5, 0, 5),
        "1.2.3.4": (1, 2, 4),
        "08.09.010": (8, 9, 10),
        "5.0.1-rc1": (5, 0, 1),
        "5.1.0-rc.2": (5, 1, 2),
        "5.1.": (5, 1, 0),
        "vv5": (0, 0, 0),
        "V5.1.2": (0, 1, 2),
        "99999999999999999999.1.2": (0, 1, 2),
        "": (0, 0, 0),
        None: (0, 0, 0),
    }
    assert evaluate(spark, versions.release_parts("a"), cases) == cases


def test_supersedes_compares_release_to_installed_version(spark):
    cases = {
        ("v5.10.0", "v5.9.9"): True,
        ("v5.0.0", "v5.0.0-rc1"): False,
        ("v5.0.1-rc1", "v5.0.0"): True,
        ("v4.45.2", "v5.0.0"): False,
        ("v5.1.0-rc.2", "v5.1.0-rc.2"): False,
        ("v5.1.0-rc.2", "v5.1.0-rc.3"): True,
        ("v0.0.1", None): True,
        ("v0.0.0", None): False,
    }
    assert evaluate(spark, versions.supersedes("a", "b"), cases) == cases


def test_whole_words_are_matched_literally(spark):
    cases = {
        ("Features: half vfp edsp", "vfp"): True,
        ("Features: vfpv3", "vfp"): False,
        ("vfpv3 vfp", "vfp"): True,
        ("agent-exporter.service", "agent"): True,
        ("agent_old.service", "agent"): False,
        ("a.b_ aXb", "a.b"): False,
        ("x a\\E( y", "a\\E("): True,
        ("it's", "it's"): True,
    }
    assert evaluate(spark, text.has_word("a", "b"), cases) == cases


def test_resolves_symlink_targets(spark):
    cases = {
        ("/sbin/init", "../lib/systemd"): "/lib/systemd",
        ("/a/b", "./c//d/"): "/a/c/d",
        ("/a/b", "../../../c"): "/c",
        ("/a/b", "/x/../y"): "/y",
        ("/a", ".."): "/",
    }
    assert evaluate(spark, paths.resolve_symlink_target("a", "b"), cases) == cases


def test_response_validation_uses_first_status_and_parses_tag_by_delimiters(spark):
    cases = {
        'HTTP/2 200 \r\n\r\n{"id":1,"tag_name":"5.1.0"}': (200, "v5.1.0", None),
        'HTTP/2 200\r\n\r\n{"tag_name": "v5.1.0", "cut off': (200, "v5.1.0", None),
        'HTTP/2 200\r\n\r\n{"a":{"tag_name":"v5"}}': (200, "vtag_name", None),
        'HTTP/1.1 301 Moved\r\n\r\nHTTP/2 200\r\n\r\n{"tag_name":"v5"}': (
            301,
            None,
            "http_status",
        ),
        "HTTP/2 404 \r\n": (404, None, "http_status"),
        "": (None, None, "http_status"),
        None: (None, None, "fetch_failed"),
        'HTTP/2 200\r\n\r\n{"tag_name":null}': (200, None, "no_tag"),
        'HTTP/2 200\r\n\r\n{"tag_name":"v1","body":"see tag_name"}': (
            200,
            None,
            "ambiguous_tag",
        ),
    }
    rows = make_rows_with_ids([{"raw": raw} for raw in cases], "response_id")
    responses = spark.createDataFrame(to_arrow_table("responses", rows))
    assert collect_sorted(
        feed.validate_responses(responses), "status", "release_version", "reject_reason"
    ) == [*cases.values()]


def test_verification_requires_single_exact_sha256_line(spark):
    checksum = sha256(b"archive")
    cases = {
        f"MD5= aa\nSHA2-256= {checksum}\n": "ok",
        f"SHA256= {checksum.upper()}": "mismatch",
        f"SHA256= {checksum}\r\n": "mismatch",
        f"SHA256= {checksum}\nSHA3-256= {checksum}": "mismatch",
        "MD5= aa": "mismatch",
        "Not Found\n\n": "unsupported",
        None: "no_digest",
    }
    artifacts = to_arrow_table(
        "artifacts",
        make_rows_with_ids(
            [{"content": b"archive"}] * len(cases) + [{}], "artifact_id"
        ),
    )
    digests = to_arrow_table(
        "digest_texts",
        make_rows_with_ids(
            [{"digest_text": digest} for digest in cases], "artifact_id"
        ),
    )
    verified = downloads.with_verification(
        spark.createDataFrame(artifacts), spark.createDataFrame(digests)
    )
    assert collect_sorted(verified, "result") == [*cases.values(), "no_download"]


def test_parses_command_line_arguments(spark):
    cases = {
        (): ("update", None, None, None),
        ("-p", "a", "--proxy", "b"): ("update", None, "b", None),
        ("-p", "-c"): ("update", None, "-c", None),
        ("-c", "-p", "a"): ("check", None, None, None),
        ("-p", "a", "--version", "v4", "ignored"): ("pinned", "v4", "a", None),
        ("-p", "a", "-p"): ("error", None, "a", "missing_value"),
        ("-l", ""): ("error", None, None, "missing_value"),
        ("--remove", ""): ("error", None, None, "extra_words"),
        (None,): ("error", None, None, "unknown_option"),
    }
    installer_runs = spark.createDataFrame(
        to_arrow_table(
            "installer_runs",
            make_rows_with_ids([{"args": args} for args in cases], "run_id"),
        )
    )
    assert collect_sorted(
        runs.with_action(installer_runs), "action", "value", "proxy", "problem"
    ) == [*cases.values()]


def test_normalize_arch_maps_all_machine_names(spark, tmp_path):
    cases = {
        "i386": "32",
        "i686": "32",
        "amd64": "64",
        "x86_64": "64",
        "armv5tel": "arm32-v5",
        "armv6l": "arm32-v6",
    }
    cases |= {
        "armv7": "arm32-v7a",
        "armv7l": "arm32-v7a",
        "armv8": "arm64-v8a",
        "aarch64": "arm64-v8a",
    }
    cases |= {"mips": "mips32", "mipsle": "mips32le", "sparc64": None, "X86_64": None}
    cases |= {
        name: name
        for name in ("mips64", "mips64le", "ppc64", "ppc64le", "riscv64", "s390x")
    }
    data_dir = write_fleet(
        tmp_path,
        hosts=make_rows_with_ids(
            [{"machine": machine} for machine in (*cases, "armv6l", "armv7l")],
            project="agent",
        ),
        fact_lines=make_rows_with_ids(
            [{"line": "Features: vfp"}] * len(cases) + [{"line": "Features: vfpv3"}],
            source="cpuinfo",
        ),
    )
    assert collect_sorted(hosts.normalize_arch(spark, data_dir), "machine") == [
        *cases.values(),
        "arm32-v5",
        "arm32-v5",
    ]


def test_target_uses_latest_accepted_response_even_if_version_is_lower(spark, tmp_path):
    raw_responses = [
        'HTTP/2 200\n\n{"tag_name":"v9.0.0"}',
        'HTTP/2 200\n\n{"tag_name":"v5.0.0"}',
        "HTTP/2 500",
    ]
    responses = [
        {"project": "agent", "raw": raw, "fetched_at": timestamp_at(days=day)}
        for day, raw in enumerate(raw_responses)
    ]
    data_dir = write_fleet(
        tmp_path,
        hosts=make_rows_with_ids([SUPPORTED_HOST]),
        responses=make_rows_with_ids(responses, "response_id"),
    )
    assert collect_rows(version_jobs.resolve_target(spark, data_dir)) == [
        (0, "agent", "v5.0.0", "feed")
    ]


def test_rollout_plan_reports_each_install_outcome(spark, tmp_path, configure):
    cases = [
        ({}, "install"),
        ({"kernel": "Darwin", "machine": "arm64"}, "error:unsupported_os"),
        ({"run_systemd_dir": False, "dockerenv": True}, "error:no_systemd"),
        ({"project": "other"}, "error:no_target"),
        ({"current_version": "5.0.0-rc1"}, "up_to_date"),
        ({"current_version": "5.0.0", "force": True}, "install"),
        ({"current_version": "5.0.0", "pinned_version": "5.0.0"}, "install"),
        ({"pinned_version": "1"}, "error:no_download"),
        ({"pinned_version": "2"}, "error:mismatch"),
        ({"pinned_version": "3"}, "error:bad_archive"),
        ({"local_install": True, "local_artifact_id": 1}, "install"),
        ({"local_install": True}, "error:bad_archive"),
    ]
    archive = build_zip([("agent", b"program")])
    releases = {
        "v5.0.0": (archive, archive),
        "v2": (archive, b"other"),
        "v3": (b"<html>", b"<html>"),
    }
    url = "https://mirror.test/agent/{}/agent-linux-64.zip"
    artifacts = [
        {"url": url.format(tag), "content": content}
        for tag, (content, _) in releases.items()
    ]
    digests = [
        {"digest_text": f"SHA256= {sha256(digest_input)}"}
        for _, digest_input in releases.values()
    ]
    response = {
        "project": "agent",
        "fetched_at": BASE_TIME,
        "raw": 'HTTP/2 200\n{"tag_name":"5.0.0"}',
    }
    data_dir = write_fleet(
        tmp_path,
        hosts=make_rows_with_ids([host for host, _ in cases], **SUPPORTED_HOST),
        host_commands=make_rows_with_ids([{"command": "apt"}] * len(cases)),
        responses=make_rows_with_ids([response], "response_id"),
        artifacts=make_rows_with_ids(artifacts, "artifact_id", fetched_at=BASE_TIME),
        digest_texts=make_rows_with_ids(digests, "artifact_id"),
    )
    configure({"spark.rollwright.baseUrl": "https://mirror.test/"})
    assert collect_sorted(installs.rollout_plan(spark, data_dir), "outcome") == [
        outcome for _, outcome in cases
    ]


def test_reconcile_files_assigns_action_to_each_path(spark, tmp_path):
    existing_paths = [
        "/usr/local/bin/agentctl",
        "/usr/local/share/agent/.undat",
        "/var/log/agent",
        "/etc/systemd/system/agent.service.d/10-donot_touch_single_conf.conf",
    ]
    data_dir = write_fleet(
        tmp_path,
        hosts=make_rows_with_ids(
            [{}, {"jsons_path": "/etc/agent.d/"}], **SUPPORTED_HOST
        ),
        observed_files=[
            {"host_id": 1, "path": path, "kind": "file"} for path in existing_paths
        ],
    )
    actions = [{}, {}]
    for host_id, path_id, _, action, *_ in sorted(
        collect_rows(files.reconcile_files(spark, data_dir))
    ):
        actions[host_id].setdefault(action, []).append(path_id)
    assert actions[0] == {
        "write": [1, 3, 4, 5, 7, 8, *range(20, 29)],
        "none": [2, 6, *range(9, 20), 29, 30],
    }
    assert actions[1] == {
        "write": [1, 3, *range(9, 20), 23, 24, 25, 26, 29, 30],
        "remove": [2, 27],
        "skip_pinned": [4, 5],
        "keep": [6, 20],
        "none": [7, 8, 21, 22, 28],
    }


def make_release_tables(*members):
    """Build tables where v2 is the latest agent release, with ``members`` in its archive, and v3 is an invalid zip."""
    contents = {
        2: build_zip([(name, b"made up") for name in members]),
        3: b"not an archive",
    }
    return {
        "responses": [
            {
                "response_id": 1,
                "project": "agent",
                "fetched_at": BASE_TIME,
                "raw": 'HTTP/2 200\n"tag_name":"2"',
            }
        ],
        "artifacts": [
            {
                "artifact_id": n,
                "url": f"http://example.test/agent/v{n}/agent-linux-64.zip",
                "content": content,
            }
            for n, content in contents.items()
        ],
        "digest_texts": [
            {"artifact_id": n, "digest_text": f"SHA256= {sha256(content)}"}
            for n, content in contents.items()
        ],
    }


def test_prerequisites_depend_on_install_stage_reached(spark, tmp_path):
    cases = [
        ({}, "tput curl unzip"),
        ({"current_version": "2"}, "tput curl"),
        ({"project": "unheard"}, "tput curl"),
        ({"pinned_version": "9"}, "tput curl"),
        ({"pinned_version": "3"}, "tput curl unzip"),
        ({"local_install": True, "local_artifact_id": 2}, "tput unzip"),
        ({"local_install": True}, "tput unzip"),
        ({"kernel": "Darwin"}, ""),
    ]
    data_dir = write_fleet(
        tmp_path,
        hosts=make_rows_with_ids([host for host, _ in cases], **SUPPORTED_HOST),
        host_commands=make_rows_with_ids([{}] * len(cases), command="apt"),
        **make_release_tables("agent"),
    )
    expected = [
        (host_id, tool)
        for host_id, (_, tools) in enumerate(cases)
        for tool in tools.split()
    ]
    assert_same_rows(
        installs.rollout_prerequisites(spark, data_dir).select("host_id", "command"),
        expected,
    )


def test_detects_preflight_failures_and_unconfigured_instances(spark, tmp_path):
    loaded_units = [[], ["agent@a.service"], ["agent@a.service", " agent@b.service"]]
    loaded_units += [["● agent@c.service"], ["● agent@a.service"]]
    lines = [
        {"host_id": n, "listing": "running", "line": line}
        for n, units in enumerate(loaded_units)
        for line in units * 2
    ]
    data_dir = write_fleet(
        tmp_path,
        hosts=make_rows_with_ids(
            [{"pids": "7"}] * 4 + [{}, {"current_version": "2"}], **SUPPORTED_HOST
        ),
        host_commands=make_rows_with_ids([{}] * 6, command="apt"),
        unit_lines=lines
        + make_rows_with_ids([{}] * 6, listing="files", line="agent.service enabled"),
        observed_files=make_rows_with_ids(
            [{}] * 6, path="/usr/local/etc/agent/a.json", kind="file"
        ),
        **make_release_tables(
            "agent",
            "geoip.dat",
            "systemd/system/agent.service",
            "systemd/system/agent@.service",
        ),
    )
    verdicts = [
        ("ok", "broken"),
        ("ok", "broken"),
        ("several_units", "stop_fails"),
        ("not_a_unit", "stop_fails"),
    ]
    verdicts += [(None, "broken")]
    expected = [
        (host_id, ["geosite.dat"], *verdict) for host_id, verdict in enumerate(verdicts)
    ]
    assert_same_rows(
        installs.rollout_preflight(spark, data_dir).drop("artifact_id"), expected
    )
    unconfigured = files.unconfigured_instances(spark, data_dir).select(
        "host_id", "unit"
    )
    assert_same_rows(unconfigured, [(2, "agent@b.service"), (3, "agent@c.service")])


def test_preflight_verdicts_for_archive_missing_data_file(spark, tmp_path):
    marker = "/usr/local/share/agent/.undat"
    config = "/usr/local/etc/agent"
    cases = {
        "broken": [config],
        "partial": ["/usr/local/share/agent/geosite.dat"],
        "wrong_service": [marker],
        "blank_config": [marker],
        "ready": [marker, config],
    }
    similarly_named_unit = {
        "host_id": 2,
        "listing": "running",
        "line": "my-agent@a.service loaded",
    }
    data_dir = write_fleet(
        tmp_path / "in",
        hosts=make_rows_with_ids([{"pids": "7"}] * 5, **SUPPORTED_HOST),
        host_commands=make_rows_with_ids([{}] * 5, command="apt"),
        unit_lines=[
            similarly_named_unit,
            *make_rows_with_ids(
                [{}] * 5, listing="files", line="agent.service enabled"
            ),
        ],
        observed_files=[
            dict(host_id=n, path=p, kind="file")
            for n, host_paths in enumerate(cases.values())
            for p in host_paths
        ],
        **make_release_tables(
            "agent",
            "geoip.dat",
            "systemd/system/agent.service",
            "systemd/system/agent@.service",
        ),
    )
    for _ in ("first run", "rerun"):
        verdicts = installs.rollout_preflight(spark, data_dir, str(tmp_path / "out"))
        assert_same_rows(verdicts.select("host_id", "verdict"), list(enumerate(cases)))


def test_instance_requires_config_referenced_by_exec_start(spark, tmp_path):
    cases = [
        ("run -config /etc/%i/%i.json -confdir /none", "/etc/a/a.json", "ok"),
        ("-confdir /etc/%i// -v", "/etc/a", "ok"),
        ("-confdir /etc", "/etc", "missing"),
        ("-config /etc/%i", "/etc/a", "missing"),
        ("-config=/etc/a/a.json", None, "unknown"),
        ("-config /etc/a/a.json\nExecStart=other", None, "bad_command"),
        (None, None, "no_template"),
    ]
    all_hosts = [{}] * len(cases)
    templates = [
        {"content": f"ExecStart=agent {options}"} for options, *_ in cases[:-1]
    ]
    data_dir = write_fleet(
        tmp_path,
        hosts=make_rows_with_ids(all_hosts, **SUPPORTED_HOST),
        unit_lines=[
            row
            for line in (
                " ●\tagent@a.service failed",
                "●agent@b.service",
                "agent@.service",
                "● ● agent@c.service",
            )
            for row in make_rows_with_ids(all_hosts, listing="running", line=line)
        ],
        observed_files=make_rows_with_ids(
            templates, path="/etc/systemd/system/agent@.service", kind="file"
        )
        + make_rows_with_ids(all_hosts, path="/etc/a/a.json", kind="link")
        + make_rows_with_ids(all_hosts, path="/etc/a", kind="dir"),
    )
    expected = [(host_id, "a", *case[1:]) for host_id, case in enumerate(cases)]
    assert_same_rows(files.instance_config_check(spark, data_dir), expected)


def test_logging_new_version_implies_work_folder_cleanup(spark, tmp_path):
    unpacked = "info: unpacked into /tmp/a"
    completed = "info: now at v2"
    run_logs = [
        [unpacked],
        [unpacked, "removed: /tmp/a"],
        [unpacked, completed],
        [completed, unpacked],
    ]
    lines = [
        {"run_id": run_id, "line_no": line_no, "line": line}
        for run_id, messages in enumerate(run_logs)
        for line_no, line in enumerate(messages)
    ]
    result = activity.abandoned_work_folders(
        spark, write_fleet(tmp_path, run_lines=lines)
    )
    assert_same_rows(result.select("run_id", "folder"), [(0, "/tmp/a"), (3, "/tmp/a")])
