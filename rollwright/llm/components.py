"""Distributed connected components using randomized graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollwright.functions.sql import exprs
from rollwright.llm.frames import checkpoint
from rollwright.scale.joins import skew_safe_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges (``a``, ``b``) to a representative of its ``component``, ignoring self-loops.

    Each iteration merges a node into the node with the lowest random rank within two hops. This collapses a star in
    one iteration and shrinks a path to about a third of its length, so the number of iterations is logarithmic.
    """
    contractions = []
    while not (edges := checkpoint(_symmetrize_edges(edges))).isEmpty():
        rank = f"xxhash64({len(contractions)}, target), target"
        min_rank_agg = exprs(f"min_by(target, struct({rank})) AS target")
        one_hop_targets = (
            edges.selectExpr("a", "explode(array(a, b)) AS target")
            .groupBy("a")
            .agg(*min_rank_agg)
        )
        two_hop_targets = skew_safe_join(
            edges, one_hop_targets.withColumnRenamed("a", "b"), "b", how="inner"
        )
        contractions.append(checkpoint(two_hop_targets.groupBy("a").agg(*min_rank_agg)))
        for _ in ("one end", "the other"):
            edges = skew_safe_join(
                edges, contractions[-1], "a", how="inner"
            ).selectExpr("b AS a", "target AS b")
    if not contractions:
        return edges.toDF("node", "component")
    components = contractions.pop().toDF("node", "component")
    for contraction in reversed(contractions):
        joined_df = skew_safe_join(
            contraction, components.withColumnRenamed("node", "target"), "target"
        )
        components = joined_df.selectExpr(
            "a AS node", "coalesce(component, target) AS component"
        )
    return components


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
        .distinct()
    )
