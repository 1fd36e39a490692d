"""Per-shard hierarchical navigable small-world (HNSW) graph for inner-product search (Malkov and Yashunin, 2018).

Nodes are numbered in random order and each layer holds a prefix of the layer below, so node 0 is the entry point and
each layer is a plain matrix of neighbour IDs. Insertion and search are vectorised over batches.
"""

from __future__ import annotations

import numpy as np

from rollwright.llm.arrays import sizes_to_offsets, is_run_start

NO_NODE = -1

_BATCH_SIZE = 256
# Each search step expands 1 / _EXPANSION_DIVISOR of the beam at once.
_EXPANSION_DIVISOR = 8


class HnswGraph:
    """HNSW graph with up to ``2 * degree`` neighbours per node in ``layers[0]`` and ``degree`` in higher layers."""

    def __init__(self, vectors: np.ndarray, degree: int):
        self.vectors = (vectors / np.abs(vectors).max()).astype(np.float32)
        self.degree = degree
        self.layers = [np.full((len(vectors), 2 * degree), NO_NODE, np.int32)]
        while len(self.layers[-1]) >= 2 * degree:
            self.layers.append(
                np.full((len(self.layers[-1]) // degree, degree), NO_NODE, np.int32)
            )

    def insert_all(self, beam_width: int) -> None:
        """Insert all vectors, in batches that are small relative to the current graph."""
        n_inserted = 1
        while n_inserted < len(self.vectors):
            nodes = np.arange(
                n_inserted,
                min(
                    n_inserted + min(_BATCH_SIZE, 1 + n_inserted // 4),
                    len(self.vectors),
                ),
            )
            self._insert(nodes, beam_width)
            n_inserted += len(nodes)

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return up to ``beam_width`` approximate nearest neighbours per query, padded with ``NO_NODE``."""
        queries = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        beam = np.zeros((len(queries), 1), np.int32)
        for layer in reversed(self.layers):
            beam, _ = self._beam_search(
                layer,
                queries,
                beam,
                beam_width if layer is self.layers[0] else self.degree,
            )
        return beam

    def flatten(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of each node's neighbours, bottom layer first, and the entry count per node."""
        sizes, layer_positions = self._flat_layout()
        flat = np.empty(sizes.sum(), np.int32)
        for layer, positions in zip(self.layers, layer_positions):
            flat[positions] = layer
        return flat, sizes

    def restore(self, flat: np.ndarray) -> None:
        """Restore the edges from the output of :meth:`flatten`."""
        self.layers = [flat[positions] for positions in self._flat_layout()[1]]

    def _flat_layout(self) -> tuple[np.ndarray, list[np.ndarray]]:
        sizes = sum(
            (np.arange(len(self.vectors)) < len(layer)) * layer.shape[1]
            for layer in self.layers
        )
        node_offsets = sizes_to_offsets(sizes)
        layer_offsets = sizes_to_offsets([layer.shape[1] for layer in self.layers])
        spans = zip(self.layers, layer_offsets, layer_offsets[1:])
        return sizes, [
            node_offsets[: len(layer), None] + np.arange(start, end)
            for layer, start, end in spans
        ]

    def _insert(self, nodes: np.ndarray, beam_width: int) -> None:
        beam = np.zeros((len(nodes), 1), np.int32)
        for layer in reversed(self.layers):
            new_nodes = nodes[nodes < len(layer)]
            beam, scores = self._beam_search(
                layer, self.vectors[nodes], beam, beam_width if len(new_nodes) else 4
            )
            if len(new_nodes):
                # Nodes in the same batch are not yet reachable through the graph, so compare them directly.
                batch_scores = self.vectors[new_nodes] @ self.vectors[new_nodes].T
                batch_scores[np.triu_indices(len(new_nodes))] = -np.inf
                candidates = np.hstack(
                    [
                        beam[: len(new_nodes)],
                        np.broadcast_to(new_nodes, batch_scores.shape),
                    ]
                )
                candidates, scores = _top_k(
                    beam_width,
                    np.hstack([scores[: len(new_nodes)], batch_scores]),
                    candidates,
                )[::-1]
                layer[new_nodes, : self.degree] = self._diverse(
                    candidates, scores, self.degree
                )
                self._link_back(layer, new_nodes)

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse edges to the new nodes, pruning any neighbour list that overflows."""
        rows, columns = np.nonzero(layer[new_nodes] != NO_NODE)
        order = np.argsort(layer[new_nodes[rows], columns], kind="stable")
        sources = new_nodes[rows[order]]
        targets = layer[new_nodes[rows[order]], columns[order]]
        ranks = np.arange(len(targets)) - np.searchsorted(targets, targets)
        for start_rank in range(0, ranks.max(initial=0) + 1, self.degree):
            in_batch = (ranks >= start_rank) & (ranks < start_rank + self.degree)
            nodes, row = np.unique(targets[in_batch], return_inverse=True)
            incoming = np.full((len(nodes), self.degree), NO_NODE, np.int32)
            incoming[row, ranks[in_batch] - start_rank] = sources[in_batch]
            candidates = -np.sort(-np.hstack([layer[nodes], incoming]))
            layer[nodes] = candidates[:, : layer.shape[1]]
            overflows = candidates[:, layer.shape[1]] != NO_NODE
            nodes = nodes[overflows]
            candidates = candidates[overflows]
            scores = (self.vectors[candidates] @ self.vectors[nodes, :, None])[:, :, 0]
            layer[nodes] = self._diverse(
                candidates,
                np.where(candidates != NO_NODE, scores, -np.inf),
                layer.shape[1],
            )

    def _diverse(
        self, candidates: np.ndarray, scores: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select candidates closer to the node than to any already selected neighbour, then backfill with the rest."""
        order = np.argsort(-scores, axis=1, kind="stable")
        scores = np.take_along_axis(scores, order, 1)
        candidates = np.where(
            np.isfinite(scores), np.take_along_axis(candidates, order, 1), NO_NODE
        )
        vectors = self.vectors[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        pruned = candidates == NO_NODE
        for i in range(candidates.shape[1] - 1):
            pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~pruned[:, i, None]
        selected = np.take_along_axis(
            candidates, np.argsort(pruned, axis=1, kind="stable")[:, :max_degree], 1
        )
        return np.pad(
            selected,
            ((0, 0), (0, max_degree - selected.shape[1])),
            constant_values=NO_NODE,
        )

    def _beam_search(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Track the ``beam_width`` best visited nodes per query, expanding them until none is left unexpanded."""
        # The last column is a sentinel for NO_NODE and is always marked visited.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = True
        beam_width = min(beam_width, len(layer))
        beam = np.full((len(queries), beam_width), NO_NODE, np.int32)
        scores = np.full(beam.shape, -np.inf, np.float32)
        pending = np.zeros(beam.shape, bool)
        active, candidates = np.arange(len(queries)), entry_points
        while len(active):
            candidates = np.sort(candidates, axis=1)
            is_new = is_run_start(candidates.ravel()).reshape(candidates.shape)
            is_new[:, 0] = True
            is_new &= ~visited[active[:, None], candidates]
            query_indices = active[np.nonzero(is_new)[0]]
            nodes = candidates[is_new]
            visited[query_indices, nodes] = True
            products = np.full(candidates.shape, -np.inf, np.float32)
            products[is_new] = np.einsum(
                "ij,ij->i", queries.take(query_indices, 0), self.vectors.take(nodes, 0)
            )
            merge_pairs = (
                (scores, products),
                (beam, np.where(is_new, candidates, NO_NODE)),
                (pending, is_new),
            )
            scores[active], beam[active], pending[active] = _top_k(
                beam_width,
                *(np.hstack([current[active], new]) for current, new in merge_pairs),
            )
            active = active[pending[active].any(axis=1)]
            positions = np.broadcast_to(
                np.arange(beam_width), (len(active), beam_width)
            )
            priority = np.where(pending[active], scores[active], -np.inf)
            priority, positions = _top_k(
                max(1, beam_width // _EXPANSION_DIVISOR), priority, positions
            )
            pending[active[:, None], positions] = False
            candidates = np.where(
                np.isfinite(priority)[:, :, None],
                layer[beam[active[:, None], positions]],
                NO_NODE,
            )
            candidates = candidates.reshape(
                len(active), positions.shape[1] * layer.shape[1]
            )
        return beam, scores


def _top_k(k: int, scores: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    """Return the ``k`` highest scores per row, unsorted, and the corresponding entries of each of ``arrays``."""
    k = min(k, scores.shape[1])
    positions = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return [np.take_along_axis(values, positions, 1) for values in (scores, *arrays)]
