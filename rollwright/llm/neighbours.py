"""Approximate nearest neighbour search by inner product, with one HNSW graph per shard.

Vectors are assigned to cells by direction, and each cell is hash-partitioned into shards of bounded size, so large
clusters do not cause skew. The index is a table with one row per node and its neighbours as a flat array. Queries are
routed to the shards of their nearest cells in blocks of bounded size, and a top-k window merges the per-shard results.
The number of cells to probe and the beam width are both tuned by measuring recall against brute-force search.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from rollwright.functions.sql import exprs
from rollwright.llm.arrays import (
    sizes_to_offsets,
    flatten_list_array,
    concat_ranges,
    is_run_start,
    to_list_array,
)
from rollwright.llm.cells import CoarseQuantizer
from rollwright.llm.frames import broadcast_or_shuffle_join, checkpoint
from rollwright.llm.hnsw import NO_NODE, HnswGraph

_SHARD_KEY = ("dimension", "cell", "part")
_NODE_SCHEMA = "dimension int, cell int, part bigint, node int, vec_ids array<bigint>, vector {}, neighbours array<int>"
_RESULT_SCHEMA = pa.schema(
    [
        ("query_id", pa.int64()),
        ("vec_id", pa.int64()),
        ("score", pa.float64()),
        ("cell", pa.int32()),
    ]
)
_MIN_CELLS = 4
_SAMPLE_ROWS_PER_CELL = 16
_QUERIES_PER_BLOCK = 2048
# Each query block is searched in batches whose beams hold about this many nodes in total.
_NODES_PER_STEP = 2**14


@dataclass(frozen=True)
class VectorIndex:
    """A sharded index: ``nodes`` stores ``n_shards`` graphs, and ``parts`` has each cell's shard count, ``n_parts``.

    Identical vectors within a shard are deduplicated into one node with multiple ids.
    """

    nodes: DataFrame
    parts: DataFrame
    cells: CoarseQuantizer
    n_cells: int
    n_shards: int
    degree: int


def build_vector_index(
    embeddings: DataFrame,
    shard_rows: int = 16_384,
    degree: int = 16,
    beam_width: int = 64,
    sample_rows: int = 8192,
) -> VectorIndex:
    """Index all valid (``vec_id``, ``embedding``) rows, fitting the coarse quantizer on ``sample_rows`` of them.

    A row is invalid if its id is null, or its vector is null, empty, all zeros or contains a null or non-finite
    value. Vectors of different dimensions go in separate graphs and are never compared. Empty input gives an empty index.
    """
    vectors = _filter_valid_embeddings(embeddings)
    n_cells = (
        min(2 * embeddings.count() // shard_rows, sample_rows // _SAMPLE_ROWS_PER_CELL)
        + _MIN_CELLS
    )
    sample = vectors.orderBy(xxhash64("vec_id", "vector")).limit(sample_rows).toArrow()
    quantizer = CoarseQuantizer.fit(sample["vector"].combine_chunks(), n_cells)
    assigned = checkpoint(
        vectors.distinct().withColumn("cell", _nearest_cells(quantizer, 1)[0])
    )
    shard_counts = checkpoint(
        assigned.groupBy("dimension", "cell").agg(
            *exprs(f"ceil(count(*) / {shard_rows}) AS n_parts")
        )
    )
    n_shards = shard_counts.agg(F.sum("n_parts")).first()[0] or 1

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        unique_vectors, inverse = np.unique(
            _to_matrix(shard), axis=0, return_inverse=True
        )
        order = np.random.default_rng(0).permutation(len(unique_vectors))
        node_ids = np.argsort(order)[inverse.ravel()]
        graph = HnswGraph(unique_vectors[order], degree)
        graph.insert_all(beam_width)
        return pa.table(
            {
                **{name: shard[name][: len(order)] for name in _SHARD_KEY},
                "node": np.arange(len(order), dtype=np.int32),
                "vec_ids": to_list_array(
                    shard["vec_id"].to_numpy()[np.argsort(node_ids, stable=True)],
                    np.bincount(node_ids),
                ),
                "vector": to_list_array(
                    unique_vectors[order].ravel(),
                    np.full(len(order), unique_vectors.shape[1]),
                ),
                "neighbours": to_list_array(*graph.flatten()),
            }
        )

    shards = broadcast_or_shuffle_join(
        assigned, shard_counts, "dimension", "cell", how="inner"
    )
    shards = shards.selectExpr("*", "pmod(xxhash64(vec_id, vector), n_parts) AS part")
    # An explicit partition count stops Spark from coalescing shards that are small but expensive to process.
    shards = shards.repartition(4 * n_shards, *_SHARD_KEY).groupBy(*_SHARD_KEY)
    nodes = shards.applyInArrow(
        build_shard_graph, _NODE_SCHEMA.format(dict(vectors.dtypes)["vector"])
    )
    return VectorIndex(
        checkpoint(nodes), shard_counts, quantizer, n_cells, n_shards, degree
    )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    target_recall: float = 0.95,
    trial_queries: int = 200,
) -> DataFrame:
    """Run :func:`search` with the parameters chosen by :func:`tune_search_params`."""
    return search(
        index,
        queries,
        k,
        *tune_search_params(index, queries, k, target_recall, trial_queries),
    )


def tune_search_params(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    target_recall: float = 0.95,
    trial_queries: int = 200,
) -> tuple[int | None, int]:
    """Tune ``(beam_width, n_probes)`` to reach ``target_recall`` on up to ``trial_queries`` queries sampled by hash.

    A quarter of the allowed recall loss is budgeted for unprobed cells. The beam width is then doubled until the target
    is met. If 64 times the initial width is not enough, the width is None, which means a full scan of the probed shards.
    """
    sample = (
        _filter_valid_embeddings(queries)
        .orderBy(xxhash64("vector", "vec_id"))
        .limit(trial_queries)
    )
    sample = checkpoint(
        sample.select(
            "*",
            col("vector").alias("embedding"),
            _nearest_cells(index.cells, index.n_cells),
        )
    )
    ground_truth = checkpoint(_search_cells(index, sample, k, None, index.n_cells))
    with_cells = ground_truth.join(
        sample.selectExpr("vec_id AS query_id", "cells"), "query_id"
    )
    n_probes = (
        with_cells.selectExpr(
            f"ceil(percentile(array_position(cells, cell), {1 - (1 - target_recall) / 4}))"
        ).first()[0]
        or 1
    )
    for beam_width in (max(3 * k, 32) * 2**doublings for doublings in range(7)):
        if (
            measure_recall(
                _search_cells(index, sample, k, beam_width, n_probes), ground_truth
            )
            >= target_recall
        ):
            return beam_width, n_probes
    return None, n_probes


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    beam_width: int | None,
    n_probes: int,
) -> DataFrame:
    """Return the top ``k`` neighbours found per query: ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Each query probes its ``n_probes`` nearest cells, falling back to all cells if those have too few rows.
    ``beam_width`` is the number of candidate nodes kept per shard; None scans the whole shard. The score is the inner
    product of the original vectors in double precision, and ties go to the smaller ``vec_id``. Rows that share an id
    count as one item, which is never its own neighbour and is listed once with its best score. Invalid queries (see
    :func:`build_vector_index`) return no rows, and a query with fewer than ``k`` candidates returns all of them.
    """
    valid_queries = _filter_valid_embeddings(queries)
    results = _search_cells(index, valid_queries, k, beam_width, n_probes)
    if n_probes < index.n_cells:
        results = checkpoint(results)
        complete_ids = results.where(f"rank = {k}").select("query_id")
        incomplete_queries = valid_queries.join(
            complete_ids.toDF("vec_id"), "vec_id", "anti"
        )
        if not incomplete_queries.isEmpty():
            results = results.join(complete_ids, "query_id", "semi")
            results = results.unionByName(
                _search_cells(index, incomplete_queries, k, beam_width, index.n_cells)
            )
    return results.drop("cell")


def measure_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return recall against ``ground_truth``, or 1 if it is empty. Ties with the last true neighbour count as hits."""
    thresholds = ground_truth.groupBy("query_id").agg(
        *exprs("min(score) AS bar", "count(*) AS n_true")
    )
    hits = (
        thresholds.join(results, "query_id", "left")
        .groupBy("query_id", "n_true")
        .agg(*exprs("count_if(score >= bar) AS n"))
    )
    return hits.selectExpr("coalesce(try_divide(sum(n), sum(n_true)), 1D)").first()[0]


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Drop invalid rows. Float vectors stay in single precision until scoring, which takes half the space."""
    element_type = (
        "float"
        if embeddings.select("embedding").dtypes[0][1] == "array<float>"
        else "double"
    )
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"cast(embedding AS array<{element_type}>) AS vector",
    )
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    return vectors.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    ).selectExpr("*", "size(vector) AS dimension")


def _nearest_cells(quantizer: CoarseQuantizer, n_cells: int) -> Column:
    def find_nearest(vectors: pa.Array) -> pa.Array:
        return quantizer.nearest(vectors, n_cells)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it in filters inferred from its result.
    return (
        arrow_udf(find_nearest, "array<int>")
        .asNondeterministic()("vector")
        .alias("cells")
    )


def _search_cells(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    beam_width: int | None,
    n_probes: int,
) -> DataFrame:
    if k < 1:
        raise ValueError("k is at least 1")
    unique_queries = queries.select("vec_id", "vector", "dimension").distinct()
    routed = checkpoint(
        unique_queries.select("*", _nearest_cells(index.cells, n_probes))
    )
    probes = routed.selectExpr("* EXCEPT (cells)", "explode(cells) AS cell")
    cell_loads = probes.groupBy("dimension", "cell").agg(
        *exprs(f"ceil(count(*) / {_QUERIES_PER_BLOCK}) AS n_blocks")
    )
    cell_loads = checkpoint(cell_loads.join(index.parts, ["dimension", "cell"]))
    n_tasks = cell_loads.selectExpr("sum(n_blocks * n_parts)").first()[0] or 1
    probes, nodes = (
        broadcast_or_shuffle_join(df, cell_loads, "dimension", "cell", how="inner")
        for df in (probes, index.nodes)
    )
    probes = probes.selectExpr(
        "*",
        "explode(sequence(0, n_parts - 1)) AS part",
        "pmod(xxhash64(vector, vec_id), n_blocks) AS block",
    )
    nodes = nodes.selectExpr("*", "explode(sequence(0, n_blocks - 1)) AS block")
    task_key = [*_SHARD_KEY, "block"]
    nodes, probes = (
        df.drop("n_parts", "n_blocks").repartition(2 * n_tasks, *task_key)
        for df in (nodes, probes)
    )
    results = nodes.groupBy(*task_key).cogroup(probes.groupBy(*task_key))
    results = results.applyInArrow(
        _make_block_searcher(index.degree, k, beam_width),
        from_arrow_schema(_RESULT_SCHEMA),
    )
    best_scores = results.groupBy("query_id", "vec_id").agg(
        *exprs("max(score) AS score", "max_by(cell, score) AS cell")
    )
    rank = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return best_scores.selectExpr("query_id", rank, "vec_id", "score", "cell").where(
        f"rank <= {k}"
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return flatten_list_array(table["vector"])[0].reshape(len(table), -1)


def _make_block_searcher(
    degree: int, k: int, beam_width: int | None
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search_block(nodes: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(nodes) or not len(queries):
            return _RESULT_SCHEMA.empty_table()
        nodes = nodes.sort_by("node")
        vectors, (ids, n_ids) = _to_matrix(nodes).astype(float), flatten_list_array(
            nodes["vec_ids"]
        )
        graph = HnswGraph(vectors, degree)
        graph.restore(flatten_list_array(nodes["neighbours"])[0])
        n_candidates = min(max(beam_width or 0, 2 * k + 2), len(nodes))
        batch_size = max(1, _NODES_PER_STEP // n_candidates)
        results = []
        for start in range(0, len(queries), batch_size):
            batch = queries.slice(start, batch_size)
            query_vectors = _to_matrix(batch).astype(float)
            if beam_width:
                candidates = graph.search(query_vectors, n_candidates)
            else:
                candidates = np.argpartition(
                    -(query_vectors @ vectors.T), n_candidates - 1, axis=1
                )[:, :n_candidates]
            query_idx = np.nonzero(candidates != NO_NODE)[0]
            node_idx = candidates[candidates != NO_NODE]
            # Sum left to right so identical vectors get identical scores in every shard.
            scores = np.cumsum(query_vectors[query_idx] * vectors[node_idx], axis=1)[
                :, -1
            ]
            n_selected = np.minimum(n_ids[node_idx], k + 1)
            vec_ids = ids[concat_ranges(sizes_to_offsets(n_ids)[node_idx], n_selected)]
            query_idx = np.repeat(query_idx, n_selected)
            results.append(
                _top_k_per_query(
                    k,
                    batch["vec_id"].to_numpy()[query_idx],
                    vec_ids,
                    np.repeat(scores, n_selected),
                )
            )
        combined = pa.concat_tables(results)
        return combined.append_column(
            "cell", pa.repeat(nodes["cell"][0], len(combined))
        )

    return search_block


def _top_k_per_query(
    k: int, query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    """Return the ``k`` highest-scoring distinct ids for each query, excluding self-matches."""
    order = np.lexsort((-scores, vec_ids, query_ids))
    order = order[
        (is_run_start(query_ids[order]) | is_run_start(vec_ids[order]))
        & (query_ids != vec_ids)[order]
    ]
    order = order[np.lexsort((-scores[order], query_ids[order]))]
    order = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return pa.table(
        [query_ids[order], vec_ids[order], scores[order]], _RESULT_SCHEMA.names[:3]
    )
