"""Check JSON and ZIP parsing against Python's parsers. All inputs are synthetic, and most are deliberately corrupted."""

from __future__ import annotations

import io
import random
import struct
import zipfile

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollwright.functions.documents import parse_strict_object, get_top_level_string
from rollwright.functions.large_json import reduce_objects
from rollwright.operators import zipfiles
from rollwright.plans import feeds, files
from tests.brute_force.base import parse_json_object
from tests.support.tables import (
    assert_same_rows,
    timestamp_at,
    sha256,
    write_fleet,
    build_zip,
)

VALID_ARCHIVE = build_zip(
    [("agent", b"program" * 20), ("systemd/", b""), ("systemd/läs", b"unit")]
)
VALID_ARCHIVE_MEMBERS = [
    (1, "agent", 140, sha256(b"program" * 20)),
    (3, "systemd/läs", 4, sha256(b"unit")),
]


def get_member_tuples(content):
    (members,) = zipfiles.list_members(pa.array([content], pa.binary())).to_pylist()
    return members and [tuple(member.values()) for member in members]


def test_fuzzed_json_parsing_matches_strict_parser(spark):
    rng = random.Random(1)
    values = [
        '"5"',
        "5",
        "5.10",
        "-1e3",
        '"true"',
        "true",
        "null",
        '"a\\"b\\\\"',
        '"\\u00e9"',
    ]
    values += ['"{}"', '{"k": "x"}', '["k"]']
    texts = {
        '{"k": 1e999}',
        '{"k": "' + "long, " * 50_000 + '"}',
        '{"k": "5' + "\\n" * 50_000 + '", "j": 1}',
    }
    while len(texts) < 6000:
        chars = list(
            f'{{"j": {rng.choice(values)}, "k": {rng.choice(values)}, "k": {rng.choice(values)}}}'
        )
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(chars) + 1)
            chars[position : position + rng.randrange(2)] = rng.choice(
                ["", *"{}[]\",:\\'0 \t\n\x00/e+."]
            )
        texts.add("".join(chars))
    expected = []
    for text in texts:
        parsed = parse_json_object(text)
        value = (parsed or {}).get("k")
        expected.append(
            (text, parsed is not None, value if isinstance(value, str) else None)
        )
    documents_df = spark.createDataFrame(pa.table({"text": list(texts)}))
    actual_df = documents_df.selectExpr(
        "text",
        f"{parse_strict_object('text')} IS NOT NULL AS valid",
        f"{get_top_level_string('text', 'k')} AS k",
    )
    assert_same_rows(actual_df, expected)
    reduced = reduce_objects(pa.array(list(texts))).to_pylist()
    assert [text and parse_json_object(text) for text in reduced] == [
        parse_json_object(text) for text in texts
    ]


def test_audits_accept_large_and_deeply_nested_json(spark, tmp_path):
    edge_case_fields = [
        '"n": ' + "7" * 1001,
        f'"{"k" * 50_001}": 1',
        '"deep": ' + "[" * 999 + "]" * 999,
    ]
    edge_case_fields += [
        '"deeper": ' + '{"a":' * 20_000 + "1" + "}" * 20_000,
        '"broken": ' + "[" * 999 + "]" * 998,
    ]
    bodies = [
        f'{{{field}, "tag_name": "\\u0076{n}", "assets": [{{"name": "a", "size": {n}}}]}}'
        for n, field in enumerate(edge_case_fields)
    ]
    data_dir = write_fleet(
        tmp_path,
        hosts=[{"host_id": n, "project": "agent"} for n in range(5)],
        observed_files=[
            {
                "host_id": n,
                "path": "/usr/local/etc/agent/a.json",
                "kind": "file",
                "content": body,
            }
            for n, body in enumerate(bodies)
        ],
        responses=[
            {
                "response_id": n,
                "project": "agent",
                "fetched_at": timestamp_at(),
                "raw": f"HTTP/2 200\r\n\r\n{body}",
            }
            for n, body in enumerate(bodies)
        ],
    )
    states_df = files.config_audit(spark, data_dir).select("host_id", "state")
    assert_same_rows(states_df, enumerate(["custom"] * 4 + ["invalid"]))
    tags_df = feeds.tag_rule_disagreements(spark, data_dir).select(
        "response_id", "json_tag"
    )
    assert_same_rows(tags_df, enumerate(["v0", "v1", "v2", "v3", None]))
    assert_same_rows(
        feeds.release_asset_audit(spark, data_dir).select("declared_size"),
        [(n,) for n in range(4)],
    )


def test_directory_entries_are_numbered_but_not_listed():
    assert get_member_tuples(VALID_ARCHIVE) == VALID_ARCHIVE_MEMBERS


def test_empty_archive_is_readable():
    assert get_member_tuples(build_zip([])) == []


@pytest.mark.parametrize("comment", [b"", b"built on a Tuesday"])
def test_truncated_archives_are_unreadable(comment):
    full_archive = VALID_ARCHIVE[:-2] + struct.pack("<H", len(comment)) + comment
    assert get_member_tuples(full_archive) == VALID_ARCHIVE_MEMBERS
    assert {
        get_member_tuples(full_archive[:length]) for length in range(len(full_archive))
    } == {None}


def test_deflate_stream_without_final_block_is_unreadable():
    content = bytearray(build_zip([("agent", b"program")]))
    content[content.index(b"agent") + len(b"agent")] &= ~1
    assert get_member_tuples(bytes(content)) is None


def test_unsupported_compression_is_unreadable():
    assert (
        get_member_tuples(build_zip([("agent", b"program")], zipfile.ZIP_LZMA)) is None
    )


@settings(max_examples=2000, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.integers(0, len(VALID_ARCHIVE) - 1),
        st.integers(0, 255),
        min_size=1,
        max_size=3,
    )
)
def test_corrupt_archive_never_raises_or_returns_wrong_content(byte_overrides):
    members = get_member_tuples(
        bytes(
            byte_overrides.get(position, byte)
            for position, byte in enumerate(VALID_ARCHIVE)
        )
    )
    assert {member[2:] for member in members or []} <= {
        member[2:] for member in VALID_ARCHIVE_MEMBERS
    }


def test_reads_zip64_members_larger_than_chunk_size():
    payload = random.Random(1).randbytes(100_000) + bytes(40_000_000)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        with archive.open("big", "w", force_zip64=True) as member:
            member.write(payload)
        archive.writestr("small", b"x")
    assert get_member_tuples(buffer.getvalue())[0] == (
        1,
        "big",
        len(payload),
        sha256(payload),
    )
    batches = zipfiles.unpack(
        iter([pa.record_batch({"artifact_id": [7], "content": [buffer.getvalue()]})])
    )
    assert [batch["content"].to_pylist() for batch in batches] == [[payload], [b"x"]]


def test_member_names_decode_as_utf8_without_utf8_flag():
    assert (
        get_member_tuples(build_zip([("lXXs", b"")]).replace(b"lXXs", "läs".encode()))[
            0
        ][1]
        == "läs"
    )
