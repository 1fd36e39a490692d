"""Cluster hosts by their available commands and pick one representative host per cluster for release testing.

Hosts with the same commands share a profile, and only profiles are clustered, with one dimension per command.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, xxhash64

from rollwright.functions.sql import exprs, literals, map_lookup
from rollwright.models.k_means import cluster_sets
from rollwright.scale.joins import skew_safe_join
from rollwright.sources.scratch import materialize

# Number of hosts used to initialise k-means, sampled by a hash of their id.
SEED_HOSTS = 256


def cluster_hosts(
    hosts: DataFrame, host_commands: DataFrame, n_clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Return each host's ``cluster``, its squared ``distance`` to the centroid, and whether it ``is_typical``."""
    commands = (
        host_commands.where("command IS NOT NULL")
        .selectExpr("host_id", "command")
        .distinct()
    )
    host_hashes = materialize(
        hosts.selectExpr("host_id")
        .join(_hash_command_sets(commands), "host_id", "left")
        .fillna(0)
    )
    profiles = host_hashes.groupBy("hash_a", "hash_b").agg(
        *exprs("min(host_id) AS profile", "count(*) AS n_hosts")
    )
    profiles = materialize(profiles)
    profile_commands = materialize(
        skew_safe_join(
            commands.withColumnRenamed("host_id", "profile"),
            profiles,
            "profile",
            how="semi",
        )
    )
    assignments = _fill_empty_clusters(
        _predict_clusters(host_hashes, profiles, profile_commands, n_clusters, seed),
        n_clusters,
    )
    distances = materialize(_with_distance(assignments, profile_commands))
    representatives = distances.groupBy("cluster").agg(
        *exprs("min_by(profile, struct(distance, profile)) AS typical_id")
    )
    return skew_safe_join(
        host_hashes,
        skew_safe_join(distances, representatives, "cluster"),
        "hash_a",
        "hash_b",
    ).selectExpr("host_id", "cluster", "distance", "host_id = typical_id AS is_typical")


def _hash_command_sets(commands: DataFrame) -> DataFrame:
    """Compute a 128-bit hash of each host's command set."""
    return commands.groupBy("host_id").agg(
        *exprs(
            "bit_xor(xxhash64(1, command)) AS hash_a",
            "bit_xor(xxhash64(2, command)) AS hash_b",
        )
    )


def _predict_clusters(
    host_hashes: DataFrame,
    profiles: DataFrame,
    profile_commands: DataFrame,
    n_clusters: int,
    seed: int,
) -> DataFrame:
    """Add a cluster ``prediction`` to each profile. With at most ``n_clusters`` profiles, each gets its own cluster."""
    profile_ids = sorted(row.profile for row in profiles.take(n_clusters + 1))
    if len(profile_ids) <= n_clusters:
        position_expr = f"array_position(CAST(array({literals(profile_ids)}) AS ARRAY<BIGINT>), profile)"
        return profiles.selectExpr("*", f"int({position_expr} - 1) AS prediction")
    sampled_hosts = host_hashes.orderBy(
        xxhash64("host_id", lit(seed)), "host_id"
    ).limit(SEED_HOSTS)
    sample_weights = Counter(
        row.profile
        for row in profiles.join(sampled_hosts, ["hash_a", "hash_b"]).collect()
    )
    return cluster_sets(profiles, profile_commands, sample_weights, n_clusters, seed)


def _fill_empty_clusters(found: DataFrame, n_clusters: int) -> DataFrame:
    """Map predictions to ``cluster``, filling empty clusters with the largest profiles without emptying any other."""
    min_profile_by_cluster = dict(
        found.groupBy("prediction").agg(F.min("profile")).collect()
    )
    empty_clusters = [
        cluster
        for cluster in range(n_clusters)
        if cluster not in min_profile_by_cluster
    ]
    candidates = found.where(
        ~col("profile").isin(*min_profile_by_cluster.values())
    ).orderBy(desc("n_hosts"), "profile")
    reassignments = {
        row.profile: cluster
        for row, cluster in zip(candidates.take(len(empty_clusters)), empty_clusters)
    }
    cluster = (
        f"coalesce({map_lookup('profile', reassignments)}, prediction)"
        if reassignments
        else "prediction"
    )
    return found.selectExpr("* EXCEPT (prediction)", f"{cluster} AS cluster")


def _with_distance(assignments: DataFrame, profile_commands: DataFrame) -> DataFrame:
    """Add |x - m|^2 = |x|^2 - 2 x.m + |m|^2, computed from integer counts so it is independent of summation order."""
    cluster_commands = skew_safe_join(
        profile_commands, assignments, "profile", how="inner"
    )
    command_counts = cluster_commands.groupBy("cluster", "command").agg(
        *exprs("CAST(sum(n_hosts) AS DECIMAL(18)) AS n_users")
    )
    overlaps = (
        skew_safe_join(cluster_commands, command_counts, "cluster", "command")
        .groupBy("profile")
        .agg(*exprs("count(*) AS n_commands", "sum(n_users) AS overlap"))
    )
    cluster_stats = (
        assignments.selectExpr("cluster", "n_hosts", "0 AS square")
        .unionByName(
            command_counts.selectExpr(
                "cluster", "0 AS n_hosts", "n_users * n_users AS square"
            )
        )
        .groupBy("cluster")
        .agg(*exprs("CAST(sum(n_hosts) AS DECIMAL(18)) AS n", "sum(square) AS squares"))
    )
    scaled_distance = "coalesce(n_commands * n * n - 2 * overlap * n, 0) + squares"
    return skew_safe_join(
        assignments.join(overlaps, "profile", "left"), cluster_stats, "cluster"
    ).selectExpr(
        *assignments.columns, f"double({scaled_distance}) / double(n * n) AS distance"
    )
