"""T-occurrence search over the posting lists of one shard, using DivideSkip (Li, Lu and Lu, 2008)."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np

from rollwright.llm.arrays import (
    sizes_to_offsets,
    mix64,
    sizes_to_segment_ids,
    is_run_start,
)

# Coefficient from the paper for the cost of probing a list relative to merging it.
_PROBE_COST = 0.0085

# (start, end, weight): the offsets of a posting list and the number of query shingles that share it.
WeightedList = tuple[int, int, int]


class InvertedIndex:
    """Inverted index over sequentially numbered shingle sets. Any set can be a query; only ``is_indexed`` sets match.

    Adjacent shingles of near duplicates occur in exactly the same sets, so identical posting lists are searched as a
    single weighted list.
    """

    def __init__(
        self,
        shingles: np.ndarray,
        sizes: np.ndarray,
        is_indexed: np.ndarray,
        percent: int,
    ):
        self._sizes = sizes.astype(np.int64)
        self._bounds = sizes_to_offsets(sizes)
        self._listed, self._percent = is_indexed, percent
        order = np.argsort(shingles, kind="stable")
        set_ids = sizes_to_segment_ids(sizes)[order]
        run_offsets = np.append(
            np.flatnonzero(is_run_start(shingles[order])), len(order)
        )
        fingerprints = np.add.reduceat(
            mix64(set_ids) * is_indexed[set_ids], run_offsets[:-1]
        )
        _, first_indices, list_ids = np.unique(
            fingerprints, return_index=True, return_inverse=True
        )
        posting_offsets = sizes_to_offsets(is_indexed[set_ids])[run_offsets]
        self._postings = memoryview(set_ids[is_indexed[set_ids]])
        self._starts = posting_offsets[first_indices]
        self._ends = posting_offsets[first_indices + 1]
        self._list_of = np.empty(len(order), np.int64)
        self._list_of[order] = np.repeat(list_ids, np.diff(run_offsets))

    def connect(self, cluster_ids: np.ndarray, query_ids: np.ndarray) -> np.ndarray:
        """Merge each query's cluster with the clusters of earlier similar sets, keeping the lower cluster ID.

        Sets already in the query's cluster are skipped in the posting lists, so a large cluster of near duplicates
        costs one match per member rather than one per pair.
        """
        cluster_ids = cluster_ids.copy()
        for query_id in query_ids.tolist():
            for set_id, _ in self.search(query_id, cluster_ids):
                low, high = sorted((cluster_ids[set_id], cluster_ids[query_id]))
                cluster_ids[cluster_ids == high] = low
        return cluster_ids

    def search(
        self, query_id: int, cluster_ids: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (set ID, overlap) for each similar set that precedes the query and is outside its cluster.

        The caller may merge clusters in ``cluster_ids`` during iteration.
        """
        query_size = int(self._sizes[query_id])
        sizes = self._sizes[:query_id]
        percent = self._percent
        is_eligible = self._listed[:query_id] & (
            100 * np.minimum(sizes, query_size)
            >= percent * np.maximum(sizes, query_size)
        )
        candidates = np.flatnonzero(
            is_eligible & (cluster_ids[:query_id] != cluster_ids[query_id])
        )
        if not len(candidates):
            return

        def next_candidate(set_id: int) -> int | None:
            position = candidates.searchsorted(set_id)
            return int(candidates[position]) if position < len(candidates) else None

        threshold = -(-percent * query_size // 100)
        short_lists, long_lists = self._divide(query_id, threshold)
        long_weight = sum(weight for _, _, weight in long_lists)
        for set_id, short_overlap in self._merge_skip(
            short_lists, threshold - long_weight, next_candidate
        ):
            min_overlap = -(
                -percent * (query_size + int(sizes[set_id])) // (100 + percent)
            )
            if (
                slack := self._probe(
                    long_lists, set_id, short_overlap + long_weight - min_overlap
                )
            ) >= 0:
                yield set_id, min_overlap + slack
                candidates = candidates[
                    cluster_ids[candidates] != cluster_ids[query_id]
                ]

    def _divide(
        self, query_id: int, threshold: int
    ) -> tuple[list[WeightedList], list[WeightedList]]:
        """Split the query's posting lists into (short, long), with the long lists' total weight below ``threshold``."""
        list_ids, weights = np.unique(
            self._list_of[self._bounds[query_id] : self._bounds[query_id + 1]],
            return_counts=True,
        )
        starts = self._starts[list_ids]
        ends = self._ends[list_ids]
        order = np.argsort(starts - ends, kind="stable")
        max_length = max(int((ends - starts).max()), 1)
        max_long_weight = min(
            threshold - 1, threshold / (_PROBE_COST * math.log2(max_length) + 1)
        )
        n_long = int(
            np.searchsorted(np.cumsum(weights[order]), max_long_weight, side="right")
        )
        posting_lists = list(
            zip(starts[order].tolist(), ends[order].tolist(), weights[order].tolist())
        )
        return posting_lists[n_long:], posting_lists[:n_long][::-1]

    def _merge_skip(
        self,
        posting_lists: list[WeightedList],
        min_weight: int,
        next_candidate: Callable[[int], int | None],
    ) -> Iterator[tuple[int, int]]:
        """Yield (set ID, total weight) for each candidate whose posting lists total at least ``min_weight``.

        List heads are popped until their weights reach ``min_weight``. No set before the last popped head can
        qualify, so the popped lists skip ahead to it.
        """
        postings = self._postings
        heap = []
        popped = posting_lists
        target = next_candidate(0)
        while target is not None:
            for cursor, end, weight in popped:
                cursor = bisect_left(postings, target, cursor, end)
                if cursor < end:
                    heappush(heap, (postings[cursor], cursor, end, weight))
            if not heap:
                return
            min_set_id = set_id = heap[0][0]
            popped, popped_weight = [], 0
            while heap and (popped_weight < min_weight or heap[0][0] == set_id):
                set_id, cursor, end, weight = heappop(heap)
                popped.append((cursor, end, weight))
                popped_weight += weight
            if popped_weight < min_weight:
                return
            target = next_candidate(set_id)
            if min_set_id == target:
                yield set_id, popped_weight
                target = next_candidate(set_id + 1)

    def _probe(self, posting_lists: list[WeightedList], set_id: int, slack: int) -> int:
        """Binary search each list for the set, deducting its weight on a miss. Stop once ``slack`` is negative."""
        for start, end, weight in posting_lists:
            if slack < 0:
                break
            position = bisect_left(self._postings, set_id, start, end)
            if position == end or self._postings[position] != set_id:
                slack -= weight
        return slack
