"""The tables as lists of rows, and the rules that several jobs share."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict, namedtuple
from functools import cache, wraps

from tests.support.tables import read_rows

JOBS = {}


class Tables:
    """``tables.<name>`` is a table without its copies, ``tables.raw(name)`` the table as stored."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir

    def __getattr__(self, name):
        rows = list({repr(row): row for row in self.raw(name)}.values())
        setattr(self, name, rows)
        return rows

    def raw(self, name):
        return read_rows(self.data_dir, name)


def job(columns: str):
    """Register a generator of rows as the expected result of the job of the same name."""

    def register(rows):
        row_type = namedtuple("Row", columns)

        @cache
        @wraps(rows)
        def result(tables):
            return [row_type(*row) for row in rows(tables)]

        result.columns = list(row_type._fields)
        JOBS[rows.__name__] = result
        return result

    return register


@cache
def keyed(result, tables):
    """A job's rows by their first column."""
    return {row[0]: row for row in result(tables)}


@cache
def indexed(tables, name, column):
    """A table's rows grouped by one column."""
    return group_by(getattr(tables, name), lambda row: getattr(row, column))


def get_host_rows(tables, name, host):
    return indexed(tables, name, "host_id").get(host.host_id, [])


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def first(*cases, otherwise=None):
    """The label of the first ``(label, condition)`` that holds."""
    return next((label for label, holds in cases if holds), otherwise)


def most_frequent(values):
    counts = Counter(values)
    return min(counts, key=lambda value: (-counts[value], value), default=None)


def lower_median(values):
    return sorted(values)[(len(values) - 1) // 2] if values else None


def fields(line):
    return [field for field in line.replace("\t", " ").split(" ") if field]


def second_field_of_first_line(text):
    words = fields(text.replace("\r", "").split("\n")[0])
    return words[1] if len(words) > 1 else None


def has_word(line, word):
    return bool(line) and bool(
        re.search(rf"(?<!\w){re.escape(word)}(?!\w)", line, re.ASCII)
    )


def add_v_prefix(version):
    return "v" + version.removeprefix("v") if version else None


def parts(version):
    pieces = (version or "").removeprefix("v").split(".")
    numbers = [
        int(re.match("[0-9]*", piece)[0] or 0)
        for piece in (pieces[0], [*pieces, ""][1], pieces[-1])
    ]
    return tuple(number if number < 2**63 else 0 for number in numbers)


def parse_installed_version(version):
    return parts((version or "").split("-")[0])


def is_newer(release, installed):
    differs = release.removeprefix("v") != (installed or "").removeprefix("v")
    return differs and parts(release) > parse_installed_version(installed)


def build_archive_url(project, version, machine):
    return (
        f"http://example.test/{project}/{version}/{project}-linux-{machine}.zip"
        if version and machine
        else None
    )


def parse_json_object(text):
    """The text as a dict in which the first of equal keys counts, or None unless it is one JSON object."""

    def refuse(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            text,
            parse_constant=refuse,
            object_pairs_hook=lambda pairs: dict(reversed(pairs)),
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None
