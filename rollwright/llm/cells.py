"""Cluster vectors into cells by cosine similarity so that queries can prune distant shards."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rollwright.llm.arrays import flatten_list_array

_K_MEANS_ITERATIONS = 10


@dataclass(frozen=True)
class CoarseQuantizer:
    """Unit-norm cell centroids (``centres``) by vector dimension. A dimension without centroids maps to cell 0."""

    centres: dict[int, np.ndarray]

    @classmethod
    def fit(cls, sample: pa.ListArray, n_cells: int) -> CoarseQuantizer:
        """Fit spherical k-means, initializing the centroids from the first vectors in the sample.

        Cells are allocated to each vector dimension in proportion to its share of the sample.
        """
        centroids_by_dim = {}
        for _, vectors in _group_by_dimension(sample):
            centroids = vectors[: -(-n_cells * len(vectors) // len(sample))]
            for _ in range(_K_MEANS_ITERATIONS):
                # Give the previous centroid a tiny weight so that an empty cell keeps its position.
                sums = 1e-6 * centroids
                np.add.at(sums, (vectors @ centroids.T).argmax(axis=1), vectors)
                centroids = _l2_normalize(sums)
            centroids_by_dim[vectors.shape[1]] = centroids
        return cls(centroids_by_dim)

    def nearest(self, vectors: pa.ListArray, k: int) -> pa.ListArray:
        """Return up to ``k`` cell IDs for each vector, nearest first."""
        nearest_cells = [[0]] * len(vectors)
        for rows, unit_vectors in _group_by_dimension(vectors):
            if (centroids := self.centres.get(unit_vectors.shape[1])) is not None:
                for row, cells in zip(
                    rows,
                    np.argsort(-unit_vectors @ centroids.T, kind="stable")[
                        :, :k
                    ].tolist(),
                ):
                    nearest_cells[row] = cells
        return pa.array(nearest_cells, pa.list_(pa.int32()))


def _group_by_dimension(vectors: pa.ListArray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the row indices and L2-normalized vectors for each distinct dimension."""
    dims = flatten_list_array(vectors)[1]
    groups = (np.flatnonzero(dims == dim) for dim in np.unique(dims))
    return [
        (
            rows,
            _l2_normalize(
                flatten_list_array(vectors.take(rows))[0].reshape(len(rows), -1)
            ),
        )
        for rows in groups
    ]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
