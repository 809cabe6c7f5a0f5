"""T-occurrence search over a task-local inverted index.

MergeSkip and DivideSkip are from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for
Approximate String Searches" (ICDE 2008).
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left

import numpy as np

from beaconlake.llm.arrays import run_start_mask, offsets_to_run_ids
from beaconlake.llm.shingles import Hashes

# The paper's cost coefficient, which controls how many posting lists are treated as long.
MU = 0.0085


class InvertedIndex:
    """Maps each shingle to a sorted posting list of the sets that contain it."""

    def __init__(self, sets: Hashes):
        self.sizes = np.diff(sets.offsets)
        order = np.argsort(sets.keys, kind="stable")
        keys = sets.keys[order]
        set_ids = offsets_to_run_ids(sets.offsets)[order]
        is_list_start = run_start_mask(keys)
        self._shingles = keys[is_list_start]
        self._starts = np.flatnonzero(is_list_start)
        self._members = set_ids.tolist()
        # Flatten the posting lists into one sorted array so a single call can probe many of them.
        self._postings = (np.cumsum(is_list_start) - 1) * len(self.sizes) + set_ids

    def search(self, query: np.ndarray, min_overlaps: np.ndarray) -> np.ndarray:
        """Return the sets ``i`` that share at least ``min_overlaps[i]`` shingles with ``query``.

        Only the first ``len(min_overlaps)`` sets are searched.
        """
        feasible = min_overlaps <= np.minimum(
            self.sizes[: len(min_overlaps)], len(query)
        )
        no_matches = np.zeros(0, np.int64)
        if not feasible.any():
            return no_matches
        threshold = int(min_overlaps[feasible].min())
        list_ids, starts, ends = self._lists_of(query, len(min_overlaps))
        if len(list_ids) < threshold:
            return no_matches

        max_length = ends[-1] - starts[-1]
        n_long = min(threshold - 1, int(threshold / (MU * math.log2(max_length) + 1)))
        n_short = len(list_ids) - n_long
        merged = self._merge_skip(starts[:n_short], ends[:n_short], threshold - n_long)
        candidates, overlaps = np.array(merged, np.int64).reshape(-1, 2).T
        can_match = feasible[candidates] & (
            overlaps + n_long >= min_overlaps[candidates]
        )
        candidates = candidates[can_match]
        overlaps = overlaps[can_match]

        probes = list_ids[n_short:, None] * len(self.sizes) + candidates
        found = self._postings.take(
            np.searchsorted(self._postings, probes), mode="clip"
        )
        return candidates[
            overlaps + (found == probes).sum(axis=0) >= min_overlaps[candidates]
        ]

    def _lists_of(self, query: np.ndarray, n_sets: int) -> tuple[np.ndarray, ...]:
        """Return the query's posting list ids and bounds for sets < ``n_sets``, shortest first."""
        list_ids = np.searchsorted(self._shingles, query)
        list_ids = list_ids[self._shingles.take(list_ids, mode="clip") == query]
        starts = self._starts[list_ids]
        ends = np.searchsorted(self._postings, list_ids * len(self.sizes) + n_sets)
        order = np.argsort(ends - starts)[np.count_nonzero(ends == starts) :]
        return list_ids[order], starts[order], ends[order]

    def _merge_skip(
        self, starts: np.ndarray, ends: np.ndarray, threshold: int
    ) -> list[tuple]:
        """Return ``(set_id, count)`` for each set in at least ``threshold`` posting lists."""
        set_ids, matches = self._members, []
        heap = [
            (set_ids[pos], pos, end) for pos, end in zip(starts.tolist(), ends.tolist())
        ]
        heapq.heapify(heap)
        while len(heap) >= threshold:
            min_id, popped = heap[0][0], []
            while heap and heap[0][0] == min_id:
                popped.append(heapq.heappop(heap))
            if len(popped) >= threshold:
                matches.append((min_id, len(popped)))
                target = min_id + 1
            else:
                # Skip ahead: no set id below the new heap minimum can appear in enough lists.
                popped += [
                    heapq.heappop(heap) for _ in range(threshold - 1 - len(popped))
                ]
                target = heap[0][0]
            for _, pos, end in popped:
                if (pos := bisect_left(set_ids, target, pos, end)) < end:
                    heapq.heappush(heap, (set_ids[pos], pos, end))
        return matches
