"""Test the label model on labellers of known accuracy, and the quality classifier on synthetic documents."""

from __future__ import annotations

import random

import numpy as np
import pytest

from rollwright.llm.learning import LabelModel
from rollwright.llm.quality import score_quality, train_quality
from tests.llm.support import create_documents_df, make_edge_case_rows, generate_text
from tests.support.tables import assert_same_rows


def generate_document(rng, doc_id):
    """Generate synthetic prose, deliberately corrupted when ``doc_id`` is a multiple of four."""
    words = generate_text(rng, rng.randrange(30, 200)).split()
    corrupted_texts = [
        " >> ".join(words),
        "!!! ".join(words).upper(),
        f"{words[0]} " * len(words),
        "=#= ".join(words),
    ]
    return " ".join(words) if doc_id % 4 else rng.choice(corrupted_texts)


@pytest.mark.parametrize(("by_class", "share"), [(True, 0.8), (False, 0.5)])
def test_label_model_recovers_accuracies_without_ground_truth(by_class, share):
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.8, 0.6, 0.6, 0.55])
    y_true = np.where(rng.random(50_000) < share, 1, -1)
    votes = (
        y_true[:, None]
        * np.where(rng.random((50_000, 5)) < accuracies, 1, -1)
        * (rng.random((50_000, 5)) < 0.8)
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True), by_class)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert np.mean((model.posterior(votes) > 0.5) == (y_true > 0)) > np.mean(
        (votes.sum(axis=1) >= 0) == (y_true > 0)
    )


def test_classifier_separates_held_out_prose_from_corrupted_text(spark):
    rng = random.Random(1)
    edge_case_rows = make_edge_case_rows(generate_text(rng, 60))
    model = train_quality(
        create_documents_df(
            spark, [(n, generate_document(rng, n)) for n in range(600)] + edge_case_rows
        ),
        max_docs=400,
    )
    scored_df = score_quality(
        create_documents_df(
            spark, [(n, generate_document(rng, n)) for n in range(200)] + edge_case_rows
        ),
        model,
    )
    expected = [(n, n % 4 > 0) for n in range(200)] + [
        (doc_id, bool((text or "").split())) for doc_id, text in edge_case_rows
    ]
    assert_same_rows(scored_df.select("doc_id", "keep"), expected)
    assert model.accuracies["running_prose"] > model.accuracies["length"]
