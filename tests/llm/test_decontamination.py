"""Test phrase search and decontamination, using a brute-force sliding-window reference."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from rollwright.llm.decontamination import find_contamination
from rollwright.llm.phrase_index import build_index, search_phrases
from tests.llm.support import create_documents_df, make_edge_case_rows, create_test_df
from tests.support.tables import assert_same_rows


def tokenize(text):
    return tuple(
        re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode())
    )


def brute_force_contamination(rows, items, ngram_size):
    ngram_index = {}
    for item_id, text in items:
        for start in (
            range(max(len(tokenize(text)) - ngram_size + 1, 1))
            if tokenize(text)
            else ()
        ):
            ngram_index.setdefault(
                tokenize(text)[start : start + ngram_size], set()
            ).add(item_id)
    for doc_id, text in rows:
        tokens = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(tokens) - length + 1):
                if tokens[start : start + length] in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= ngram_index[tokens[start : start + length]]
        yield doc_id, len(tokens), sorted(matched_positions), sorted(
            matched_item_ids - {None}
        )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_contamination_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr("rollwright.llm.frames.BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    vocabulary = ["the ", "The-", "the ", "é_", "É ", "4\n"]
    rows = [
        (n, "".join(rng.choices(vocabulary, k=rng.randrange(30)))) for n in range(150)
    ] + make_edge_case_rows("short ITEM")
    items = [
        (n, "".join(rng.choices(vocabulary, k=rng.randrange(4, 12)))) for n in range(8)
    ]
    items += [
        items[0],
        (0, "short item"),
        (10, "item"),
        (11, None),
        (12, "?!"),
        (13, "never seen"),
        (None, "4 4 4"),
    ]
    benchmark_df = create_test_df(spark, items, item_id=pa.int64(), text=pa.string())
    actual = [
        (
            doc_id,
            n_words,
            [position for hit in hits for position in range(*hit)],
            item_ids,
        )
        for doc_id, n_words, hits, item_ids in find_contamination(
            create_documents_df(spark, rows), benchmark_df, 5
        ).collect()
    ]
    assert_same_rows(actual, brute_force_contamination(rows, items, 5))


def test_proximity_search_on_full_index(spark):
    texts = ["x a b c", "a x b c", "a x b x c", "b a c", "a x x x b c", "a b"]
    phrases_df = spark.sql(
        "VALUES (1, array('a', 'b', 'c')), (2, array()) AS phrases(phrase_id, words)"
    )
    matches_df = search_phrases(
        build_index(create_documents_df(spark, enumerate(texts))), phrases_df, slop=2
    )
    expected = [(0, 1, 4, 0), (1, 0, 4, 1), (2, 0, 5, 2), (3, 0, 3, 2)]
    assert_same_rows(matches_df.select("_id", "start", "end", "distance"), expected)
