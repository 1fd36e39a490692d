"""Test the Jaccard similarity join and its building blocks against brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollwright.llm import jaccard_join
from rollwright.llm.components import connected_components
from rollwright.llm.divide_skip import InvertedIndex
from rollwright.llm.jaccard_join import (
    SimilarityConfig,
    find_similar_pairs,
    similarity_components,
)
from tests.llm.support import create_documents_df, make_edge_case_rows, generate_text
from tests.support.tables import assert_same_rows, collect_rows


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_groups(sets, percent):
    """Label each set with the lowest index in its connected component of the similarity graph."""
    groups = list(range(len(sets)))
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if a and 100 * len(a & b) >= percent * (len(a) + len(b) - len(a & b)):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return groups


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=1, max_size=25),
    st.sampled_from([30, 75, 90, 100]),
)
def test_divide_skip_matches_brute_force(sets, percent):
    values = np.array([value for elements in sets for value in elements])
    sizes = np.array([len(elements) for elements in sets])
    set_ids = np.arange(len(sets))
    groups = InvertedIndex(values, sizes, np.ones(len(sets), bool), percent).connect(
        set_ids, set_ids
    )
    assert groups.tolist() == brute_force_groups(sets, percent)


def mutate_text(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = generate_text(
            rng, rng.randrange(2)
        ).split()
    return " ".join(words)


def test_similarity_components_match_brute_force_with_small_shards(spark):
    rng = random.Random(1)
    boilerplate = generate_text(rng, 25)
    texts = ["a b", "A\x0bB", "a b c", "É", "é", "a b"]
    # The first text has a Jaccard similarity of exactly 0.75 with the second, and falls below that with the third.
    texts += ["1 2 3 4 5 6 7", "1 2 3 4 5 6 7 8", "8 9 1 2 3 4 5 6 7"]
    for cluster_size in (2, 3, 5, 8, 150):
        original = generate_text(rng, 70)
        texts += [
            mutate_text(rng, original, rng.randrange(6)) for _ in range(cluster_size)
        ]
    for _ in range(60):
        texts += [
            f"{boilerplate} {generate_text(rng, rng.randrange(9))}",
            mutate_text(rng, texts[-1], 2),
        ]
    rows = [
        *zip(rng.sample(range(len(texts)), len(texts)), texts),
        *make_edge_case_rows(generate_text(rng, 20)),
    ]
    sets = [shingles(text) for _, text in rows]
    groups = brute_force_groups(sets, 75)
    ids_by_group = {
        group: [
            row[0]
            for row, row_group in zip(rows, groups)
            if row_group == group and row[0] is not None
        ]
        for group in groups
    }
    expected = [
        (row[0], len(shingle_set), min(ids_by_group[group], default=None))
        for row, shingle_set, group in zip(rows, sets, groups)
    ]
    assert_same_rows(
        similarity_components(
            create_documents_df(spark, rows), SimilarityConfig(shard_shingles=3000)
        ),
        expected,
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rng = random.Random(3)
    texts = [
        mutate_text(rng, text, rng.randrange(4))
        for text in (generate_text(rng, 60), generate_text(rng, 90))
        for _ in range(40)
    ]
    canonical_ids = {
        frozenset(shingles(text)): n for n, text in reversed(list(enumerate(texts)))
    }
    pairs = [
        (*sorted((canonical_ids[a], canonical_ids[b])), len(a & b) / len(a | b))
        for a, b in combinations(canonical_ids, 2)
    ]
    pairs_df, duplicates_df = find_similar_pairs(
        create_documents_df(spark, [*enumerate(texts), (99, None)]),
        SimilarityConfig(shard_shingles=3000),
    )
    expected_pairs = [pair for pair in pairs if pair[2] >= 0.75]
    assert_same_rows(
        pairs_df.selectExpr("least(a, b)", "greatest(a, b)", "jaccard"), expected_pairs
    )
    assignments = [
        (n, canonical_ids[frozenset(shingles(text))]) for n, text in enumerate(texts)
    ]
    assert_same_rows(
        duplicates_df,
        [(n, canonical_id) for n, canonical_id in assignments if n != canonical_id],
    )


def test_large_cluster_and_shared_passage_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    rng = random.Random(2)
    original_route = jaccard_join._route
    metrics = {}

    def spy_route(prefixes_df, labels_df):
        metrics["largest_shard"] = max(
            count for _, count in collect_rows(labels_df.groupBy("shard").count())
        )
        metrics["in_shards"] = labels_df.count()
        metrics["searches"] = (
            (routed_df := original_route(prefixes_df, labels_df)).where("asks").count()
        )
        return routed_df

    monkeypatch.setattr(jaccard_join, "_route", spy_route)
    original = generate_text(rng, 200)
    passage = generate_text(rng, 100)
    near_duplicates = [(n, mutate_text(rng, original, 3)) for n in range(6000)]
    near_misses = [
        (n, f"{passage} {generate_text(rng, 22)}") for n in range(6000, 9000)
    ]
    sizes_df = (
        similarity_components(create_documents_df(spark, near_duplicates + near_misses))
        .groupBy("component_id")
        .count()
    )
    assert_same_rows(sizes_df, [(0, 6000), *((doc_id, 1) for doc_id, _ in near_misses)])
    assert (
        metrics["largest_shard"] < 1000
        and metrics["searches"] < metrics["in_shards"] <= 6000
    )


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain_df = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    edges_df = chain_df.union(spark.range(1000, 3000).selectExpr("id", "1000L")).union(
        spark.sql("VALUES (-1L, -1L)")
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg({"node": "min", "*": "count"})
    )
    assert_same_rows(
        components_df.select("min(node)", "count(1)"), [(0, 301), (1000, 2000)]
    )


def test_rejects_zero_similarity_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)
