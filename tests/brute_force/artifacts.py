"""Reference implementations of the archive, digest and mirror jobs."""

from __future__ import annotations

import io
import zipfile
import zlib
from collections import Counter
from datetime import timedelta
from functools import cache
from itertools import pairwise

from tests.brute_force.base import (
    build_archive_url,
    first,
    group_by,
    indexed,
    job,
    keyed,
    add_v_prefix,
)
from tests.brute_force.feeds import answers, get_latest_download, releases_of
from tests.brute_force.hosts import BUILD_BY_ARCH, get_host_build, get_rejection_reason
from tests.brute_force.versions import get_host_target
from tests.support.tables import sha256


def _read_zip_entries(content):
    with zipfile.ZipFile(io.BytesIO(content), metadata_encoding="utf-8") as archive:
        for entry in archive.infolist():
            if entry.compress_type not in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED):
                raise ValueError(entry.filename)
            yield entry.filename, archive.read(entry)


@cache
def entries_of(t, artifact_id):
    """Return an artifact's ``(name, bytes)`` entries, or None if it is unknown or unreadable."""
    matches = indexed(t, "artifacts", "artifact_id").get(artifact_id)
    try:
        return (
            list(_read_zip_entries(matches[0].content))
            if matches and matches[0].content
            else None
        )
    except (ValueError, EOFError, zipfile.BadZipFile, zlib.error):
        return None


def get_archive_files(t, artifact_id):
    entries = entries_of(t, artifact_id)
    return (
        None
        if entries is None
        else {name: data for name, data in entries if not name.endswith("/")}
    )


def get_archive_layout(t, artifact_id, project):
    files = get_archive_files(t, artifact_id)
    if files is None:
        return None, None
    units = [f"systemd/system/{project}.service", f"systemd/system/{project}@.service"]
    missing = [
        name
        for name in (project, "geoip.dat", "geosite.dat", *units)
        if name not in files
    ]
    return missing, f"{project}ctl" in files


@job("artifact_id member_no name size_bytes sha256")
def unpack_archives(t):
    for row in t.artifacts:
        for member_no, (name, data) in enumerate(
            entries_of(t, row.artifact_id) or [], start=1
        ):
            if not name.endswith("/"):
                yield row.artifact_id, member_no, name, len(data), sha256(data)


@job("artifact_id project layout missing_members has_helper")
def archive_layout_check(t):
    for row in t.artifacts:
        url_parts = (row.url or "").split("/")
        if (
            url_parts[:3] == ["http:", "", "example.test"]
            and len(url_parts) > 4
            and url_parts[3]
        ):
            missing, has_helper = get_archive_layout(t, row.artifact_id, url_parts[3])
            layout = first(
                ("unreadable", missing is None),
                ("incomplete", missing),
                otherwise="complete",
            )
            yield row.artifact_id, url_parts[3], layout, missing, has_helper


@job("artifact_id line_no algorithm digest is_256")
def digest_catalog(t):
    for row in t.digest_texts:
        for line_no, line in enumerate((row.digest_text or "").split("\n"), start=1):
            if line.strip(" \t\r"):
                yield row.artifact_id, line_no, *[*line.split("= "), ""][
                    :2
                ], "256=" in line


@job("artifact_id expected actual result")
def verify_artifacts(t):
    digest_texts = {row.artifact_id: row.digest_text for row in t.digest_texts}
    digest_lines = group_by(
        [line for line in digest_catalog(t) if line.is_256],
        lambda line: line.artifact_id,
    )
    for row in t.artifacts:
        text = digest_texts.get(row.artifact_id)
        expected = (
            None
            if text is None
            else "\n".join(line.digest for line in digest_lines[row.artifact_id])
        )
        actual = None if row.content is None else sha256(row.content)
        result = first(
            ("no_download", actual is None),
            ("no_digest", expected is None),
            ("unsupported", (text or "").rstrip("\n") == "Not Found"),
            ("mismatch", expected != actual),
            otherwise="ok",
        )
        yield row.artifact_id, expected, actual, result


def get_verification_result(t, artifact_id):
    return keyed(verify_artifacts, t)[artifact_id].result


@job("artifact_id result digest_fetched_at")
def stream_verify_downloads(t):
    digest_fetch_times = {row.artifact_id: row.fetched_at for row in t.digest_texts}
    for row in t.artifacts:
        if row.url is None:
            continue
        digest_fetched_at = digest_fetch_times.get(row.artifact_id)
        if digest_fetched_at and abs(digest_fetched_at - row.fetched_at) <= timedelta(
            minutes=10
        ):
            yield row.artifact_id, get_verification_result(
                t, row.artifact_id
            ), digest_fetched_at
        else:
            yield row.artifact_id, (
                "no_download" if row.content is None else "no_digest"
            ), None


@job("host_id artifact_name url digest_url available artifact_id")
def match_artifacts(t):
    for host in t.hosts:
        machine = get_host_build(t, host)
        url = build_archive_url(host.project, get_host_target(t, host)[0], machine)
        name = machine and f"{host.project}-linux-{machine}.zip"
        download = get_latest_download(t, url)
        yield host.host_id, name, url, url and f"{url}.dgst", bool(
            download
        ), download and download.artifact_id


def get_host_artifact_id(t, host):
    return keyed(match_artifacts, t)[host.host_id].artifact_id


def get_installed_archive_url(t, host):
    return build_archive_url(
        host.project, add_v_prefix(host.current_version), get_host_build(t, host)
    )


def get_verified_downloads(t, url):
    verified = [
        row
        for row in indexed(t, "artifacts", "url").get(url, [])
        if get_verification_result(t, row.artifact_id) == "ok"
    ]
    return (
        []
        if url is None
        else sorted(verified, key=lambda row: (row.fetched_at, row.artifact_id))
    )


def _get_published_artifact_id(t, url):
    verified = get_verified_downloads(t, url)
    return verified[-1].artifact_id if verified else None


@job("url status artifact_id sha256 size_bytes n_rejected")
def verified_mirror_publish(t):
    for url, downloads in indexed(t, "artifacts", "url").items():
        if verified := get_verified_downloads(t, url):
            content = verified[-1].content
            yield url, "published", verified[-1].artifact_id, sha256(content), len(
                content
            ), len(downloads) - len(verified)
        elif url is not None:
            yield url, "withheld", None, None, None, len(downloads)


@job("artifact_id url changed_at previous_artifact_id sha256 previous_sha256")
def artifact_mutations(t):
    for url in indexed(t, "artifacts", "url"):
        for old, new in pairwise(get_verified_downloads(t, url)):
            if old.content != new.content:
                yield new.artifact_id, url, new.fetched_at, old.artifact_id, sha256(
                    new.content
                ), sha256(old.content)


@job("project release_version machine problem older_copy_ok is_latest n_hosts")
def artifact_coverage_gaps(t):
    host_counts = Counter(
        (host.project, get_host_build(t, host))
        for host in t.hosts
        if not get_rejection_reason(t, host)
    )
    for (project, machine), n_hosts in host_counts.items():
        for release in releases_of(t, project):
            url = build_archive_url(project, release.release_version, machine)
            download = get_latest_download(t, url)
            status = (
                get_verification_result(t, download.artifact_id)
                if download
                else "never_fetched"
            )
            if status != "ok":
                yield *release[:2], machine, status, bool(
                    get_verified_downloads(t, url)
                ), release.is_latest, n_hosts


@job("artifact_id keep reason size_bytes")
def mirror_retention(t):
    local_ids = {host.local_artifact_id for host in t.hosts if host.local_install}
    target_ids = {get_host_artifact_id(t, host) for host in t.hosts}
    installed_ids = {
        _get_published_artifact_id(t, get_installed_archive_url(t, host))
        for host in t.hosts
    }
    latest_fetched_at = max((row.fetched_at for row in t.artifacts), default=None)
    for row in t.artifacts:
        reason = first(
            ("local", row.artifact_id in local_ids),
            ("target", row.artifact_id in target_ids),
            ("installed", row.artifact_id in installed_ids),
            ("recent", latest_fetched_at - row.fetched_at <= timedelta(days=14)),
        )
        yield row.artifact_id, bool(reason), reason, len(row.content or b"")


@job("project release_version machine name previous_version change size_delta")
def release_member_diff(t):
    for project in answers(t):
        for old_version, new_version in pairwise(
            release.release_version for release in releases_of(t, project)
        ):
            for machine in set(BUILD_BY_ARCH.values()):
                old_files, new_files = (
                    get_archive_files(
                        t,
                        _get_published_artifact_id(
                            t, build_archive_url(project, tag, machine)
                        ),
                    )
                    for tag in (old_version, new_version)
                )
                if old_files is None or new_files is None:
                    continue
                for name in old_files.keys() | new_files.keys():
                    if old_files.get(name) != new_files.get(name):
                        change = first(
                            ("added", name not in old_files),
                            ("removed", name not in new_files),
                            otherwise="changed",
                        )
                        size_delta = len(new_files.get(name, b"")) - len(
                            old_files.get(name, b"")
                        )
                        yield project, new_version, machine, name, old_version, change, size_delta
