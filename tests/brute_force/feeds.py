"""Brute-force reference implementations of the feed response and release jobs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import timedelta
from functools import cache
from itertools import groupby

from tests.brute_force.base import (
    first,
    group_by,
    indexed,
    job,
    parse_json_object,
    keyed,
    most_frequent,
    parts,
    second_field_of_first_line,
    add_v_prefix,
)


@job("response_id project fetched_at status n_tags tag release_version reject_reason")
def extract_releases(t):
    for response in t.responses:
        text = (response.raw or "").replace("\r", "")
        status_token = second_field_of_first_line(text) or ""
        status = int(status_token) if re.fullmatch("[0-9]{1,9}", status_token) else None
        tag_fields = [field for field in re.split("[,\n]", text) if "tag_name" in field]
        tag = (
            "".join(tag_fields[0].split('"')[3:4]) or None
            if len(tag_fields) == 1
            else None
        )
        reason = first(
            ("fetch_failed", response.raw is None),
            ("http_status", status is None or not 200 <= status <= 299),
            ("ambiguous_tag", len(tag_fields) > 1),
            ("no_tag", tag is None),
        )
        version = None if reason else add_v_prefix(tag)
        yield response.response_id, response.project, response.fetched_at, status, len(
            tag_fields
        ), tag, version, reason


@cache
def answers(t):
    """Return the parsed responses grouped by project, oldest first."""
    sorted_responses = sorted(
        extract_releases(t), key=lambda row: (row.fetched_at, row.response_id)
    )
    return group_by(sorted_responses, lambda row: row.project)


@cache
def accepted(t, project):
    return [row for row in answers(t).get(project, []) if row.release_version]


def feed_version(t, project):
    return accepted(t, project)[-1].release_version if accepted(t, project) else None


def get_latest_download(t, url):
    downloads = indexed(t, "artifacts", "url").get(url, []) if url else []
    return max(
        downloads, key=lambda row: (row.fetched_at, row.artifact_id), default=None
    )


def _parse_response_body(t, response_id):
    raw = indexed(t, "responses", "response_id")[response_id][0].raw
    return parse_json_object(raw[raw.index("{") :]) if "{" in raw else None


@job("project release_version first_seen last_seen n_responses is_latest")
def release_feed_ingest(t):
    for project in answers(t):
        for version, rows in group_by(
            accepted(t, project), lambda row: row.release_version
        ).items():
            is_latest = version == feed_version(t, project)
            yield project, version, rows[0].fetched_at, rows[-1].fetched_at, len(
                rows
            ), is_latest


@cache
def releases_of(t, project):
    releases = [row for row in release_feed_ingest(t) if row.project == project]
    return sorted(releases, key=lambda row: (row.first_seen, row.release_version))


@job("project release_version response_id fetched_at last_polled_at last_reject_reason")
def stream_latest_release(t):
    for project, rows in answers(t).items():
        accepted_rows = [
            (row.release_version, row.response_id, row.fetched_at)
            for row in accepted(t, project)
        ]
        yield project, *(accepted_rows[-1] if accepted_rows else [None] * 3), rows[
            -1
        ].fetched_at, rows[-1].reject_reason


@job(
    "project window_start n_responses n_accepted n_fetch_failed n_http_status n_bad_tag"
)
def stream_feed_health(t):
    windows = defaultdict(Counter)
    for row in t.responses:
        if row.received_at - row.fetched_at <= timedelta(hours=24):
            latest_start = row.fetched_at.replace(
                hour=row.fetched_at.hour // 6 * 6, minute=0, second=0, microsecond=0
            )
            for hours in (0, 6, 12, 18):
                reason = keyed(extract_releases, t)[row.response_id].reject_reason
                windows[row.project, latest_start - timedelta(hours=hours)][reason] += 1
    for key, counts in windows.items():
        yield *key, counts.total(), counts[None], counts["fetch_failed"], counts[
            "http_status"
        ], counts["no_tag"] + counts["ambiguous_tag"]


@job(
    "response_id project fetched_at previous_version release_version direction seen_before"
)
def feed_version_changes(t):
    for project in answers(t):
        seen, previous = set(), None
        for row in accepted(t, project):
            current = row.release_version
            if previous and current != previous:
                directions = ("forward", parts(current) > parts(previous)), (
                    "backward",
                    parts(current) < parts(previous),
                )
                direction = first(*directions, otherwise="sideways")
                yield row.response_id, project, row.fetched_at, previous, current, direction, current in seen
            seen.add(current)
            previous = current


@job("project first_response_id started_at recovered_at n_responses main_reason")
def feed_outages(t):
    for project, rows in answers(t).items():
        runs = [
            list(group)
            for _, group in groupby(rows, lambda row: row.reject_reason is None)
        ]
        for run, next_run in zip(runs, [*runs[1:], None]):
            if run[0].reject_reason and len(run) > 1:
                reason = most_frequent(row.reject_reason for row in run)
                recovered_at = next_run and next_run[0].fetched_at
                yield project, run[0].response_id, run[0].fetched_at, recovered_at, len(
                    run
                ), reason


@job("response_id project text_tag json_tag kind")
def tag_rule_disagreements(t):
    for row in extract_releases(t):
        if 200 <= (row.status or 0) <= 299:
            value = (_parse_response_body(t, row.response_id) or {}).get("tag_name")
            json_tag = value if isinstance(value, str) and value else None
            if json_tag != row.tag:
                kind = first(
                    ("text_only", not json_tag),
                    ("json_only", not row.tag),
                    otherwise="different",
                )
                yield row.response_id, row.project, row.tag, json_tag, kind


@job("project release_version name declared_size stored_size finding")
def release_asset_audit(t):
    latest_assets = {}
    for project in answers(t):
        for row in accepted(t, project):
            if (body := _parse_response_body(t, row.response_id)) is not None:
                latest_assets[project, row.release_version] = body.get("assets")
    for (project, version), assets in latest_assets.items():
        asset_objects = (
            [asset for asset in assets if isinstance(asset, dict)]
            if isinstance(assets, list)
            else []
        )
        named_assets = [
            asset for asset in asset_objects if isinstance(asset.get("name"), str)
        ]
        for name, entries in group_by(
            named_assets, lambda asset: asset["name"]
        ).items():
            sizes = [entry.get("size") for entry in entries]
            declared_size = max(
                (size for size in sizes if type(size) is int and abs(size) < 2**63),
                default=None,
            )
            download = get_latest_download(
                t, f"http://example.test/{project}/{version}/{name}"
            )
            stored_size = (
                len(download.content)
                if download and download.content is not None
                else None
            )
            finding = first(
                ("not_stored", stored_size is None),
                ("ok", stored_size == declared_size),
                otherwise="size_differs",
            )
            yield project, version, name, declared_size, stored_size, finding
