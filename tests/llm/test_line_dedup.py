"""Test line deduplication against a single-pass Python reference implementation."""

from __future__ import annotations

import random

from rollwright.llm.line_dedup import dedup_lines, remove_repeated_lines
from tests.llm.support import create_documents_df, make_edge_case_rows
from tests.support.tables import assert_same_rows


def brute_force_line_dedup(rows):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines = text.split("\n") if text else []
        non_blank = [
            (index, line.strip(" \t\r"))
            for index, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        removed_indices = set()
        for window in zip(non_blank, non_blank[1:], non_blank[2:]):
            indices, contents = zip(*window)
            if contents in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(contents)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            text and deduped_text,
            len(lines),
            len(removed_indices),
        )
    return [results[row] for row in rows]


def test_dedup_matches_brute_force_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr("rollwright.llm.frames.BROADCAST_BYTES", 0)
    rng = random.Random(1)
    lines = ["a", "b", "c", "é", " a\r", "", "ab"]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randrange(14)))) for n in range(200)
    ] + make_edge_case_rows("x\ny\nz")
    assert_same_rows(
        dedup_lines(create_documents_df(spark, rows)), brute_force_line_dedup(rows)
    )


def test_merges_overlapping_windows_and_drops_emptied_documents(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "new\na\nb\n\nc\nd\nend"),
        (3, "b\nc\nd\n"),
        (4, "a\nb"),
        (5, None),
        (6, "x\n" * 5),
    ]
    docs_df = create_documents_df(spark, rows)
    deduped_df = remove_repeated_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(1, "a\nb\nc\nd"), (2, "new\nend"), (4, "a\nb"), (5, None), (6, "x\n")]
    assert_same_rows(deduped_df.select("doc_id", "text"), expected)
