"""k-means on sets, with one dimension per distinct element and no limit on cardinality.

Centroids are tables of counts per element, so they are never collected or broadcast, and all sums are over integers.
Initialisation is derived from hashes of the data. The result therefore does not depend on the number of tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from rollwright.functions.sql import exprs, literals, map_lookup
from rollwright.scale.joins import skew_safe_join
from rollwright.sources.scratch import materialize

MAX_ITERATIONS = 10
# Stop at the first iteration that reduces the sum of squared distances by less than this fraction.
TOLERANCE = 0.03

_NUM_RESTARTS = 16


def cluster_sets(
    sets: DataFrame,
    elements: DataFrame,
    sample_weights: dict[int, int],
    n_clusters: int,
    seed: int,
) -> DataFrame:
    """Add ``prediction`` to ``sets`` (``profile``, ``n_hosts``) based on their ``elements`` (``profile``, ``command``).

    ``sample_weights`` maps a small sample of profiles to weights. The sample is clustered to get the initial centroids.
    """
    initial_clusters = _cluster_sample(elements, sample_weights, n_clusters, seed)
    assignments = sets.where(f"profile IN ({literals(sample_weights)})").selectExpr(
        "profile",
        f"{map_lookup('profile', sample_weights)} AS n_hosts",
        f"{map_lookup('profile', initial_clusters)} AS prediction",
    )
    previous_cost = float("inf")
    for _ in range(MAX_ITERATIONS):
        assignments = materialize(
            _reassign_clusters(sets, elements, assignments, n_clusters)
        )
        cost = assignments.selectExpr(
            "double(sum(CAST(n_hosts * distance AS DECIMAL(28, 6))))"
        ).first()[0]
        if cost >= (1 - TOLERANCE) * previous_cost:
            break
        previous_cost = cost
    return assignments.drop("distance")


def _reassign_clusters(
    sets: DataFrame, elements: DataFrame, assignments: DataFrame, n_clusters: int
) -> DataFrame:
    """Assign each set to the nearest current centroid, using |x - m|^2 = |x|^2 - 2 x.m + |m|^2."""
    clusters = range(n_clusters)
    count_exprs = exprs(
        *(f"sum(if(prediction = {k}, n_hosts, 0)) AS n{k}" for k in clusters)
    )
    element_counts = materialize(
        skew_safe_join(elements, assignments, "profile", how="inner")
        .groupBy("command")
        .agg(*count_exprs)
    )
    sizes = assignments.agg(*count_exprs).first()
    squared_norms = element_counts.selectExpr(
        *(f"coalesce(sum(CAST(n{k} AS DECIMAL(14)) * n{k}), 0)" for k in clusters)
    ).first()
    overlaps = skew_safe_join(elements, element_counts, "command").groupBy("profile")
    overlaps = overlaps.agg(
        *exprs("count(*) AS size", *(f"sum(n{k}) AS n{k}" for k in clusters))
    )
    candidates = ", ".join(
        f"struct(size - 2 * n{k} / {sizes[k]} + {int(squared_norms[k]) / sizes[k] ** 2:.17e} AS distance, {k} AS prediction)"
        for k in clusters
        if sizes[k]
    )
    with_overlaps = sets.join(overlaps, "profile", "left").fillna(0)
    return with_overlaps.selectExpr(
        "*", f"array_min(array({candidates})) AS nearest"
    ).select(*sets.columns, "nearest.*")


def _cluster_sample(
    elements: DataFrame, sample_weights: dict[int, int], n_clusters: int, seed: int
) -> dict[int, int]:
    """Return the best clustering from several k-means++ runs on the sample, using only pairwise intersection sizes."""
    profile_index = {
        profile: index for index, profile in enumerate(sorted(sample_weights))
    }
    weights = np.array([sample_weights[profile] for profile in profile_index], float)
    gram_matrix = np.zeros((len(profile_index), len(profile_index)))
    command_profiles = elements.where(
        f"profile IN ({literals(sample_weights)})"
    ).groupBy("command")
    command_profiles = command_profiles.agg(
        *exprs("collect_list(profile) AS profiles")
    ).selectExpr("*", "explode(profiles) AS one")
    for left, right, count in (
        command_profiles.selectExpr("one", "explode(profiles)")
        .groupBy("one", "col")
        .count()
        .collect()
    ):
        gram_matrix[profile_index[left], profile_index[right]] = count
    sizes = np.diag(gram_matrix)[:, None]
    rng = np.random.default_rng(seed)
    trials = []
    pairwise_distances = sizes + sizes.T - 2 * gram_matrix
    for _ in range(_NUM_RESTARTS):
        centroids, seeding_weights = [], weights
        while len(centroids) < n_clusters and seeding_weights.any():
            centroids.append(
                rng.choice(
                    len(seeding_weights), p=seeding_weights / seeding_weights.sum()
                )
            )
            seeding_weights = weights * pairwise_distances[centroids].min(axis=0)
        distances = pairwise_distances[:, centroids]
        for _ in range(MAX_ITERATIONS):
            nearest = distances.argmin(axis=1)
            member_weights = (nearest[:, None] == np.unique(nearest)) * weights[:, None]
            member_weights /= member_weights.sum(axis=0)
            distances = (
                sizes
                - 2 * gram_matrix @ member_weights
                + np.diag(member_weights.T @ gram_matrix @ member_weights)
            )
        trials.append(
            (
                round(weights @ distances.min(axis=1), 6),
                distances.argmin(axis=1).tolist(),
            )
        )
    return dict(zip(profile_index, min(trials)[1]))
