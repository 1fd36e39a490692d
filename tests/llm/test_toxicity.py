"""Test the toxicity model on held-out documents. Nonsense words stand in for toxic terms."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from rollwright.llm.toxicity import (
    THRESHOLD,
    find_toxic_sentences,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    create_test_df,
)
from tests.support.tables import assert_same_rows, collect_rows


def generate_document(rng, is_toxic):
    toxic_phrase = (
        f"{generate_text(rng, 3)} {rng.choice(['Zorb', 'grük'])}{generate_text(rng, 1)}"
        if is_toxic
        else ""
    )
    return f"{generate_text(rng, rng.randrange(80))} {toxic_phrase} {generate_text(rng, rng.randrange(80))}"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (n, generate_document(rng, n % 5 == 0)) for n in range(600)
    ] + make_edge_case_rows("harmless")[:-1]
    duplicated_text = (
        f"{generate_text(rng, 150)} xylophone {generate_document(rng, True)}"
    )
    rows += [(n, f"{duplicated_text} {n}") for n in range(1000, 1200, 5)]
    labels = [(doc_id, int(bool(doc_id) and doc_id % 5 == 0)) for doc_id, _ in rows] + [
        (1, None),
        (9999, 1),
        (5, 0),
    ]
    return train_toxicity(
        create_documents_df(spark, rows),
        create_test_df(spark, labels, doc_id=pa.int64(), toxic=pa.int32()),
    )


def test_classifies_held_out_documents_with_unseen_suffixes(spark, model):
    rng = random.Random(2)
    rows = [(n, generate_document(rng, n % 2 == 0)) for n in range(300)] + [
        (301, "a xylophone")
    ]
    scores = collect_rows(score_toxicity(create_documents_df(spark, rows), model))
    assert {doc_id for doc_id, score in scores if score >= THRESHOLD} == set(
        range(0, 300, 2)
    )


def test_scores_edge_case_rows_and_long_documents_without_truncation(spark, model):
    rows = [
        *make_edge_case_rows("you zorbling"),
        (1, generate_text(random.Random(3), 100_000)),
    ]
    predictions_df = score_toxicity(create_documents_df(spark, rows), model).selectExpr(
        "doc_id", f"score >= {THRESHOLD}", "score > 0"
    )
    assert_same_rows(
        predictions_df,
        [(doc_id, "zorb" in (text or ""), True) for doc_id, text in rows],
    )


def test_toxic_sentences_have_correct_offsets_and_explain_document_score(spark, model):
    text = "Héllo 😀 there. You “zorbling”!\nFine. GRÜKA"
    actual = find_toxic_sentences(
        create_documents_df(spark, [(1, text), (2, None), (3, text)]), model
    ).collect()
    expected = [(14, 31, " You “zorbling”!\n"), (36, 42, " GRÜKA")]
    assert_same_rows(
        [row[:4] for row in actual],
        [(doc_id, *row) for doc_id in (1, 3) for row in expected],
    )
    non_toxic_probability = (
        (1 - actual[0].score)
        * (1 - actual[1].score)
        / (1 - model.score(pa.array([""]))[0])
    )
    assert 1 - model.score(pa.array([text]))[0] == pytest.approx(non_toxic_probability)
