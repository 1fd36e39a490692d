"""Bin-pack document pieces into training sequences with an island-model grouping genetic algorithm.

Pieces are hash-partitioned into shards of bounded size, so each shard has the length distribution of the whole corpus.
Each shard is optimized by several islands, one Spark group per island. Between epochs, a shuffle migrates each island's
fittest packing to the next island. The search uses only lengths; tokens are joined to their placements at the end.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollwright.functions.sql import exprs
from rollwright.llm.frames import num_partitions_for, checkpoint
from rollwright.llm.genetic import Island

_PACKING_SCHEMA = "shard bigint, island int, lengths array<int>, bins array<int>, cost array<bigint>, is_elite boolean"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. ``generations`` and ``population`` apply per island and epoch."""

    shard_pieces: int = 8192
    islands: int = 3
    epochs: int = 3
    generations: int = 40
    population: int = 3
    seed: int = 0


def pack_sequences(
    pieces: DataFrame, capacity: int = 2048, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Pack rows by ``length``, adding or overwriting the ``sequence_id`` and ``offset`` columns.

    No sequence exceeds ``capacity``, pieces are contiguous from offset 0, and no shard uses more sequences than
    best-fit decreasing would. Every row, including duplicates, is assigned exactly once, and pieces of equal length
    are interchangeable. Both columns are null if the length is null or outside 1 to ``capacity``. Empty input returns
    an empty DataFrame.
    """
    items = pieces.drop("sequence_id", "offset").selectExpr(
        "struct(*) AS _row", "bigint(length) AS length"
    )
    items = checkpoint(items.selectExpr("*", "monotonically_increasing_id() AS item"))
    short_items = items.where(f"length BETWEEN 1 AND {capacity - 1}").selectExpr(
        "item", "int(length) AS length"
    )
    n_shards = num_partitions_for(short_items.count(), config.shard_pieces)
    shards = short_items.groupBy(expr(f"pmod(xxhash64(item), {n_shards}) AS shard"))
    shards = shards.agg(
        *exprs("sort_array(collect_list(struct(length, item)), false) AS items")
    )

    best_packings = shards.join(_find_best_packings(shards, capacity, config), "shard")
    binned = best_packings.selectExpr(
        "shard",
        "inline(zip_with(items, bins, (it, bin) -> struct(it.item, it.length, bin)))",
    )
    bin_window = "OVER (PARTITION BY shard, bin ORDER BY item)"
    placements = binned.selectExpr(
        "item",
        f"min(item) {bin_window} AS sequence_id",
        f"sum(length) {bin_window} - length AS offset",
    )
    return items.join(placements, "item", "left").selectExpr(
        "_row.*",
        f"if(length = {capacity}, item, sequence_id) AS sequence_id",
        f"if(length = {capacity}, 0L, offset) AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its pieces' concatenated token ``ids``, ``doc_ids`` and ``offsets``."""
    sequences = packed_pieces.where("sequence_id IS NOT NULL").groupBy("sequence_id")
    sequences = sequences.agg(
        *exprs(
            "sum(length) AS length",
            "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces",
        )
    )
    return sequences.selectExpr(
        "sequence_id",
        "length",
        "aggregate(pieces.ids, X'', (before, more) -> concat(before, more)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _find_best_packings(
    shards: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return each shard's bin assignments (``bins``) from the lowest-cost packing across its islands."""
    packings = shards.selectExpr(
        "shard",
        f"explode(sequence(0, {config.islands - 1})) AS island",
        "items.length AS lengths",
        "cast(NULL AS array<int>) AS bins",
        "false AS is_elite",
    )
    destinations = f"explode(if(is_elite, array(island, (island + 1) % {config.islands}), array(island)))"
    for epoch in range(config.epochs):
        islands = packings.withColumn("island", expr(destinations)).groupBy(
            "shard", "island"
        )
        packings = islands.applyInArrow(
            _make_epoch_runner(epoch, capacity, config), _PACKING_SCHEMA
        )
    return (
        packings.where("is_elite")
        .groupBy("shard")
        .agg(*exprs("min_by(bins, struct(cost, island)) AS bins"))
    )


def _make_epoch_runner(
    epoch: int, capacity: int, config: EvolutionConfig
) -> Callable[[pa.Table], pa.Table]:
    def run_epoch(packings: pa.Table) -> pa.Table:
        shard_id = packings["shard"][0]
        island_id = packings["island"][0]
        rng = np.random.default_rng(
            [config.seed, epoch, shard_id.as_py(), island_id.as_py()]
        )
        island = Island(
            packings["lengths"][0].values.to_numpy(), capacity, config.population, rng
        )
        initial_packings = [
            bins.values.to_numpy() for bins in packings["bins"].drop_null()
        ]
        # Sort so that a retried task produces the same offspring.
        for packing in sorted(initial_packings, key=np.ndarray.tobytes):
            island.admit(packing)
        if not initial_packings:
            island.populate()
        island.evolve(config.generations)
        costs, survivors = zip(*island.population)
        return pa.table(
            {
                **{
                    name: packings[name].take([0] * len(costs))
                    for name in ("shard", "island", "lengths")
                },
                "bins": pa.array([packing.astype(np.int32) for packing in survivors]),
                "cost": pa.array(costs, pa.list_(pa.int64())),
                "is_elite": np.arange(len(costs)) == 0,
            }
        )

    return run_epoch
