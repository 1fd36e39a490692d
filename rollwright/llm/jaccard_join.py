"""Exact Jaccard similarity self-join on word shingles, using T-occurrence search.

A set of n shingles can only be similar to one that occurs in at least T = ceil(threshold * n) of its inverted lists.

1. Texts with more than n - T shingles unique to them cannot match and are filtered out. The remaining sets are
   deduplicated into one *node* per distinct set.
2. Two similar sets share one of the n - T + 1 rarest shingles of each, their *prefix*. Nodes that share a prefix
   shingle with the same pivot node form a *family* and are assigned to the same *shard*. A large family is split
   across many shards, with a few of its members (hubs) replicated to all of them.
3. Each shard is self-joined with DivideSkip, which labels its local connected components.
4. Each node then queries only the shards where a node with a different label shares one of its prefix shingles, always
   from the smaller component to the larger. The resulting edges merge the local components.

No caps or sampling are applied. The only candidate pairs skipped are those already known to be connected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from rollwright.functions.sql import exprs
from rollwright.llm.arrays import flatten_list_array
from rollwright.llm.components import connected_components
from rollwright.llm.divide_skip import InvertedIndex
from rollwright.llm.frames import (
    KEY_COLUMNS,
    broadcast_or_shuffle_join,
    with_doc_key,
    num_partitions_for,
    checkpoint,
)
from rollwright.llm.shingles import count_unshared_shingles, with_shingles
from rollwright.scale.joins import skew_safe_join

# A node's load is its shingle count plus a fixed overhead, which bounds the number of nodes per shard.
_LOAD_EXPR = "n + 256"
_CELLS_PER_SHARD = 8
_NUM_HUBS = 4
_MIN_PARTITIONS = 24
# Size bounds over nodes that share a prefix shingle, and a filter for whether another node could match any of them.
_SIZE_BOUND_AGGS = ("min(n) AS smallest", "max(reach) AS widest")
_SIZE_FILTER = "smallest <= reach AND n <= widest"


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings: texts match if their ``width``-word shingles have a Jaccard similarity >= ``percent`` / 100.

    ``shard_shingles`` is the approximate number of shingles a task holds at a time. It does not affect results.
    """

    width: int = 5
    percent: int = 75
    shard_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle has at least one word, and the similarity is 1 to 100 percent"
            )

    def prefix_length(self, size: str) -> str:
        """Return a SQL expression for the prefix length, n - T + 1."""
        return f"({size} - ({self.percent} * bigint({size}) + 99) DIV 100 + 1)"


def similarity_components(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ID in its connected component.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width yields one shingle;
    a null or empty text yields none and never matches. Texts are never truncated, and the threshold is inclusive. Each
    row is compared by its own text, even if the row is a duplicate or its ID is null or non-unique. ``component_id`` is
    null only if all IDs in the component are null. Empty input produces empty output.
    """
    sizes, members = _similarity_join(with_doc_key(docs), config)
    singletons = sizes.where("NOT is_open").selectExpr(
        "doc_id", "n AS n_shingles", "doc_id AS component_id"
    )
    component_ids = members.groupBy("component").agg(
        *exprs("min(doc_id) AS component_id")
    )
    labelled = skew_safe_join(members, component_ids, "component", how="inner")
    return singletons.unionByName(
        labelled.selectExpr("doc_id", "n AS n_shingles", "component_id")
    )


def remove_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ID in each component from :func:`similarity_components`, with all columns.

    Null IDs sort last, ties are broken by the lower text hash, and one arbitrary copy of duplicate rows is kept. Rows
    without words are always kept.
    """
    rows = with_doc_key(docs)
    _, members = _similarity_join(rows, config)
    versions = (
        members.where("n > 0").groupBy("component", "doc_id", *KEY_COLUMNS).count()
    )
    sort_key = "struct(doc_id IS NULL AS nameless, _id, _version)"
    joined = skew_safe_join(
        versions,
        versions.groupBy("component").agg(*exprs(f"min({sort_key}) AS keeper")),
        "component",
    )
    duplicates = joined.selectExpr(
        *KEY_COLUMNS, "count", f"{sort_key} = keeper AS keep_one"
    ).where("NOT keep_one OR count > 1")
    duplicates = checkpoint(duplicates.drop("count"))
    result = broadcast_or_shuffle_join(rows, duplicates, *KEY_COLUMNS, how="left_anti")
    keys_to_dedup = duplicates.where("keep_one")
    if not keys_to_dedup.isEmpty():
        result = result.unionByName(
            broadcast_or_shuffle_join(
                rows, keys_to_dedup, *KEY_COLUMNS, how="left_semi"
            ).dropDuplicates(list(KEY_COLUMNS))
        )
    return result.select("_row.*")


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return the edges underlying :func:`similarity_components` and a mapping of duplicates to their representatives.

    Documents with identical shingle sets are represented by their smallest ID. There is one edge (``a``, ``b``,
    ``jaccard``) per pair of similar representatives, and one (``doc_id``, ``representative_id``) row for each remaining
    document. A group of g distinct near duplicates has up to g * g / 2 edges, so prefer components when they suffice.
    """
    _, sets, nodes = _distinct_sets(with_doc_key(docs), config)
    prefixes = checkpoint(_prefixes(nodes, config))
    labels = checkpoint(
        _assign_shards(prefixes, config)
        .where("is_home")
        .selectExpr("node", "shard", "node AS label")
    )

    def search_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("asks")
        is_query = block["asks"].to_numpy()
        node_ids = block["node"].to_numpy()
        shingles, sizes = flatten_list_array(block["shingles"])
        index = InvertedIndex(shingles, sizes, ~is_query, config.percent)
        matches = [
            (query, *match)
            for query in np.flatnonzero(is_query)
            for match in index.search(query, node_ids)
        ]
        query, row, overlap = np.array(matches, np.int64).reshape(-1, 3).T
        ids = block["representative_id"]
        jaccard = overlap / (sizes[query] + sizes[row] - overlap)
        pairs = pa.table({"a": ids.take(row), "b": ids.take(query), "jaccard": jaccard})
        return pairs.filter(node_ids[row] < node_ids[query])

    edges = _blocks(nodes, prefixes, labels, config).applyInArrow(
        search_block, "a bigint, b bigint, jaccard double"
    )
    mapping = skew_safe_join(
        sets.select("doc_id", "high", "low"), nodes, "high", "low", how="inner"
    )
    return edges, mapping.select("doc_id", "representative_id").where(
        "NOT doc_id <=> representative_id"
    )


def _similarity_join(
    rows: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each ID's set size ``n`` and candidate flag ``is_open``, and each candidate row's ``component``."""
    sizes, sets, nodes = _distinct_sets(rows, config)
    prefixes = checkpoint(_prefixes(nodes, config))
    labels = checkpoint(
        _search_within_shards(nodes, _assign_shards(prefixes, config), config)
    )
    components = connected_components(
        _search_across_shards(_blocks(nodes, prefixes, labels, config), config)
    )
    node_components = skew_safe_join(
        labels, components.withColumnRenamed("node", "label"), "label"
    ).select("node", "label", "component")
    node_components = nodes.select("high", "low", "node").join(
        node_components, "node", "left"
    )
    members = skew_safe_join(sets.drop("shingles"), node_components, "high", "low")
    return sizes, checkpoint(
        members.selectExpr(
            "doc_id",
            *KEY_COLUMNS,
            "n",
            "coalesce(component, label, node, row) AS component",
        )
    )


def _distinct_sets(
    rows: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the prefilter results, each candidate row's set, and one ``node`` per distinct set (``high``, ``low``)."""
    sizes = _prefilter_candidates(rows, config)
    candidate_ids = sizes.where("is_open").selectExpr(
        "coalesce(doc_id, 0) AS _id", "doc_id IS NULL AS nameless"
    )
    rows = rows.selectExpr("doc_id", *KEY_COLUMNS, "text", "doc_id IS NULL AS nameless")
    sets = with_shingles(
        broadcast_or_shuffle_join(
            rows, candidate_ids, "_id", "nameless", how="left_semi"
        ),
        config.width,
    )
    hash_exprs = ["xxhash64(0, shingles) AS high", "xxhash64(1, shingles) AS low"]
    sets = checkpoint(
        sets.selectExpr(
            "*",
            "bigint(size(shingles)) AS n",
            *hash_exprs,
            "monotonically_increasing_id() AS row",
        )
    )
    node_aggs = exprs(
        "min(row) AS node",
        "min(doc_id) AS representative_id",
        "any_value(shingles) AS shingles",
    )
    return (
        sizes,
        sets,
        checkpoint(sets.where("n > 0").groupBy("high", "low", "n").agg(*node_aggs)),
    )


def _prefilter_candidates(rows: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Flag IDs that could have a match. Null or duplicate IDs always pass, as their per-row counts are ambiguous."""
    sets = with_shingles(rows.select("doc_id", "text"), config.width)
    sizes = checkpoint(sets.selectExpr("doc_id", "size(shingles) AS n"))
    n_buckets = num_partitions_for(
        sizes.agg(F.sum("n")).first()[0], 2 * config.shard_shingles, _MIN_PARTITIONS
    )
    ids = sizes.groupBy("doc_id").agg(
        *exprs("bigint(max(n)) AS n", "count(doc_id) != 1 AS is_ambiguous")
    )
    overlap_filter = f"n > 0 AND coalesce(n_unshared, 0) < {config.prefix_length('n')}"
    counts = ids.join(
        count_unshared_shingles(rows, config.width, n_buckets), "doc_id", "left"
    )
    return checkpoint(
        counts.selectExpr("doc_id", "n", f"is_ambiguous OR {overlap_filter} AS is_open")
    )


def _prefixes(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each node's prefix shingles that also occur in another node, with its shingle rarity score, ``oddness``.

    Two sets can overlap only on their rarest common shingle and those after it. ``reach`` is the largest set size for
    which that overlap meets the threshold. It prunes pairs that share a passage but differ too much elsewhere.
    """
    postings = nodes.selectExpr("node", "n", "explode(shingles) AS shingle")
    shared = skew_safe_join(
        postings,
        postings.groupBy("shingle").count().where("count > 1"),
        "shingle",
        how="inner",
    )
    shingle_aggs = exprs(
        "sort_array(collect_list(struct(count, shingle))) AS held",
        "count(*) AS n_shared",
    )
    node_shingles = (
        shared.repartition("node")
        .groupBy("node", "n")
        .agg(*shingle_aggs, *exprs("-sum(ln(count)) / n AS oddness"))
    )
    shared_prefix_length = (
        f"int(greatest({config.prefix_length('n')} - (n - n_shared), 0))"
    )
    prefix_expr = f"posexplode(slice(held.shingle, 1, {shared_prefix_length})) AS (place, shingle)"
    max_size_expr = f"bigint(n_shared - place) * {100 + config.percent} DIV {config.percent} - n AS reach"
    return node_shingles.selectExpr("*", prefix_expr).selectExpr(
        "node", "n", "oddness", "shingle", max_size_expr
    )


def _assign_shards(prefixes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each candidate node a primary ``shard`` (``is_home``) and replicate hubs across their family's shards."""
    shingle_stats = prefixes.groupBy("shingle")
    shingle_stats = shingle_stats.agg(
        *exprs(
            "min(struct(oddness, node)) AS typical",
            "count(*) AS n_holders",
            *_SIZE_BOUND_AGGS,
        )
    )
    candidates = skew_safe_join(
        prefixes, shingle_stats.where("n_holders > 1"), "shingle", how="inner"
    ).where(_SIZE_FILTER)
    members = checkpoint(
        candidates.groupBy("node", "n", "oddness").agg(
            *exprs("min(typical).node AS family")
        )
    )
    n_shards = num_partitions_for(
        members.selectExpr(f"sum({_LOAD_EXPR})").first()[0],
        config.shard_shingles,
        _MIN_PARTITIONS,
    )

    cell_load = max(config.shard_shingles // _CELLS_PER_SHARD, 1)
    n_cells = f"least(ceil(sum({_LOAD_EXPR}) / {cell_load}), ceil(count(*) / {4 * _NUM_HUBS})) AS n_cells"
    cells = skew_safe_join(
        members, members.groupBy("family").agg(*exprs(n_cells)), "family", how="inner"
    )
    cells = cells.selectExpr("*", "pmod(xxhash64(node), n_cells) AS cell")
    primaries = cells.selectExpr(
        "*", f"pmod(pmod(xxhash64(family), {n_shards}) + cell, {n_shards}) AS shard"
    )
    split_members = primaries.where("n_cells > 1")
    hubs = (
        split_members.where(f"cell < {_NUM_HUBS}")
        .groupBy("family", "cell")
        .agg(*exprs("min(struct(oddness, node)) AS hub"))
    )
    replicas = skew_safe_join(
        split_members.select("family", "shard").distinct(), hubs, "family", how="inner"
    )
    assignments = primaries.selectExpr("shard", "oddness", "node", "true AS is_home")
    return assignments.union(replicas.selectExpr("shard", "hub.*", "false"))


def _search_within_shards(
    nodes: DataFrame, assignments: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each assigned ``node`` with its primary ``shard`` and ``label``, a node in the same local component."""

    def search_shard(shard: pa.Table) -> pa.Table:
        # Sort replicas first so that a family gets the same label in all of its shards.
        shard = shard.sort_by(
            [(name, "ascending") for name in ("is_home", "oddness", "node")]
        )
        row_indices = np.arange(len(shard))
        index = InvertedIndex(
            *flatten_list_array(shard["shingles"]),
            np.ones(len(shard), bool),
            config.percent,
        )
        labelled = shard.append_column(
            "label", shard["node"].take(index.connect(row_indices, row_indices))
        )
        return labelled.select(["node", "shard", "label"]).filter(shard["is_home"])

    assigned_nodes = skew_safe_join(
        assignments, nodes.select("node", "shingles"), "node", how="inner"
    )
    return assigned_nodes.groupBy("shard").applyInArrow(
        search_shard, "node bigint, shard bigint, label bigint"
    )


def _blocks(
    nodes: DataFrame, prefixes: DataFrame, labels: DataFrame, config: SimilarityConfig
) -> GroupedData:
    """Split each shard's query nodes into bounded blocks, each grouped with all of the shard's indexed nodes."""
    assignments = checkpoint(_route(prefixes, labels))
    n_blocks = f"ceil(sum({_LOAD_EXPR}) / {config.shard_shingles}) AS n_blocks"
    assignments = skew_safe_join(
        assignments,
        assignments.where("asks").groupBy("shard").agg(*exprs(n_blocks)),
        "shard",
        how="inner",
    )
    block_expr = "explode(if(asks, array(pmod(xxhash64(node), n_blocks)), sequence(0, n_blocks - 1))) AS block"
    assignments = assignments.selectExpr("shard", block_expr, "node", "label", "asks")
    assigned_nodes = broadcast_or_shuffle_join(
        nodes.select("node", "representative_id", "shingles"),
        checkpoint(assignments),
        "node",
        how="inner",
    )
    return assigned_nodes.groupBy("shard", "block")


def _search_across_shards(blocks: GroupedData, config: SimilarityConfig) -> DataFrame:
    """Return edges (``a``, ``b``) between labels that connect all local components with a similar pair of members."""

    def search_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("asks")
        is_query = block["asks"].to_numpy()
        labels, components = np.unique(block["label"].to_numpy(), return_inverse=True)
        index = InvertedIndex(
            *flatten_list_array(block["shingles"]), ~is_query, config.percent
        )
        merged = index.connect(components, np.flatnonzero(is_query))
        return pa.table({"a": labels[components], "b": labels[merged]}).filter(
            components != merged
        )

    return blocks.applyInArrow(search_block, "a bigint, b bigint")


def _route(prefixes: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the nodes each shard must index and the nodes that must query it (flagged by ``asks``)."""
    ranks = labels.groupBy("label").agg(
        *exprs("struct(-count(*) AS smallness, label) AS rank")
    )
    postings = prefixes.join(
        skew_safe_join(labels, ranks, "label", how="inner"), "node"
    )
    rank_ranges = (
        postings.groupBy("shingle")
        .agg(*exprs("min(rank) AS first", "max(rank) AS last"))
        .where("first != last")
    )
    shared_postings = checkpoint(
        skew_safe_join(postings, rank_ranges, "shingle", how="inner")
    )
    indexed = shared_postings.where("rank < last")
    queries = shared_postings.where("rank > first").drop("shard")
    routing_table = indexed.groupBy("shingle", "shard").agg(
        *exprs("min(rank) AS best", *_SIZE_BOUND_AGGS)
    )
    routes = skew_safe_join(queries, routing_table, "shingle", how="inner").where(
        f"best < rank AND {_SIZE_FILTER}"
    )
    columns = ["shard", "node", "n", "label"]
    return (
        routes.selectExpr(*columns, "true AS asks")
        .union(indexed.selectExpr(*columns, "false"))
        .distinct()
    )
