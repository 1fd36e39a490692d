"""Test nearest neighbour search against brute-force inner product search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from rollwright.llm.hnsw import NO_NODE, HnswGraph
from rollwright.llm.neighbours import (
    build_vector_index,
    measure_recall,
    nearest_neighbours,
    search,
    tune_search_params,
)
from tests.llm.support import create_test_df
from tests.support.tables import assert_same_rows, collect_rows


def create_embeddings_df(spark, rows):
    return create_test_df(
        spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32())
    )


def test_restored_graph_has_high_recall_on_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(60, 16))[rng.integers(60, size=3000)] + 0.1 * rng.normal(
        size=(3000, 16)
    )
    original = HnswGraph(vectors, 12)
    restored = HnswGraph(vectors, 12)
    original.insert_all(64)
    restored.restore(original.flatten()[0])
    assert [len(layer) for layer in restored.layers] == [3000, 250, 20]
    assert all(
        len(set(row) - {NO_NODE, node}) == (row != NO_NODE).sum()
        for node, row in enumerate(restored.layers[0])
    )
    ground_truth = np.argsort(-vectors[:100] @ vectors.T)[:, :10]
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(
                    ground_truth, restored.search(vectors[:100], 60)
                )
            ]
        )
        >= 0.95
    )


def test_recall_with_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = (
        rng.normal(size=(3000, 24)) * rng.lognormal(sigma=0.4, size=(3000, 1))
    ).astype(np.float32)
    vectors[::3] = 2 * vectors[0]
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    index = build_vector_index(embeddings_df, shard_rows=600)
    assert index.nodes.selectExpr("sum(size(vec_ids))").first()[0] == 3000
    actual = collect_rows(
        nearest_neighbours(index, embeddings_df.where("vec_id % 20 = 0"))
    )
    inner_products = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(inner_products, -np.inf)
    ground_truth = np.argsort(-inner_products.round(9), kind="stable")[:, :20]
    assert len(actual) == 150 * 20
    assert (
        np.mean([vec_id in ground_truth[query_id] for query_id, _, vec_id, _ in actual])
        >= 0.95
    )
    assert [score for *_, score in actual] == pytest.approx(
        [inner_products[row[0], row[2]] for row in actual], rel=1e-12
    )


def test_search_prunes_most_cells_on_clustered_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(40, 32))[rng.integers(40, size=4000)] + 0.2 * rng.normal(
        size=(4000, 32)
    )
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    index = build_vector_index(embeddings_df, shard_rows=500)
    queries_df = embeddings_df.where("vec_id % 20 = 0")
    ef_search, n_probes = tune_search_params(index, queries_df, trial_queries=50)
    assert 5 * n_probes <= index.n_cells
    exact_df = search(index, queries_df, 20, None, index.n_cells)
    assert (
        measure_recall(search(index, queries_df, 20, ef_search, n_probes), exact_df)
        >= 0.95
    )


def test_handles_edge_case_rows_ties_and_fewer_than_k_candidates(spark):
    rows = [
        (0, [1, 0]),
        (1, [2, 0]),
        (1, [2, 0]),
        (2, [2, 0]),
        (3, [-1, 0]),
        (3, [0, 1]),
    ]
    rows += [(4, [1, 1, 1]), (None, [9, 0])]
    rows += enumerate(
        [None, [], [0, 0], [1, None], [float("nan"), 1], [float("inf"), 1]], start=5
    )
    embeddings_df = create_embeddings_df(spark, rows)
    actual_df = nearest_neighbours(
        build_vector_index(embeddings_df), embeddings_df.where("vec_id NOT IN (2, 3)")
    )
    expected = [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, 0.0),
        (1, 1, 2, 4.0),
        (1, 2, 0, 2.0),
        (1, 3, 3, 0.0),
    ]
    assert_same_rows(actual_df, expected)
