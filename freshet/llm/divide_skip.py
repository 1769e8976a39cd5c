"""T-occurrence search over the inverted index of a single shard, using DivideSkip.

Finds the sets that appear in at least T of a query's posting lists. The longest lists are excluded
from the merge, the short ones are merged with a heap that skips sets that cannot reach the
threshold, and each remaining candidate is looked up in the long lists by binary search
(Li, Lu and Lu, ICDE 2008).
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np

from freshet.llm.batches import offsets_to_segment_ids

# Cost of a binary search probe relative to a heap operation, as measured in the paper.
_PROBE_COST = 0.0085


def required_overlap(size_sum: np.ndarray | int, min_percent: int) -> np.ndarray | int:
    """Return the minimum overlap for two sets of this combined size to meet the Jaccard threshold."""
    return -(-min_percent * size_sum // (100 + min_percent))


class InvertedIndex:
    """Maps each shingle in a shard to a posting list of set IDs, assigned by ascending set size."""

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray) -> None:
        self.sizes = np.diff(offsets)
        self._shingles, list_ids = np.unique(shingles, return_inverse=True)
        # Store all posting lists in one sorted array so a single call can probe many lists.
        self._entries = np.sort(
            list_ids * len(self.sizes) + offsets_to_segment_ids(offsets)
        )
        self._postings = memoryview(self._entries % len(self.sizes))
        list_bases = np.arange(len(self._shingles) + 1) * len(self.sizes)
        self._starts = np.searchsorted(self._entries, list_bases)

    def _merge_skip(
        self, list_ids: np.ndarray, thresholds: np.ndarray, candidate_mask: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, count)`` for each candidate whose list count meets its threshold.

        ``thresholds`` must be non-decreasing in set ID.
        """
        postings = self._postings
        bounds = zip(
            self._starts[list_ids].tolist(), self._starts[list_ids + 1].tolist()
        )
        heap = [(postings[pos], pos, end) for pos, end in bounds]
        heapify(heap)
        while heap:
            top = heap[0][0]
            target = candidate_mask.find(1, top)
            if target < 0 or len(heap) < (threshold := thresholds[target]):
                return
            popped = []
            while heap and heap[0][0] < max(target, top + 1):
                popped.append(heappop(heap))
            if target == top and len(popped) >= threshold:
                yield top, len(popped)
                target += 1
            elif target == top:
                while len(popped) < threshold - 1:
                    popped.append(heappop(heap))
                target = heap[0][0]
            for _, pos, end in popped:
                if (pos := bisect_left(postings, target, pos, end)) < end:
                    heappush(heap, (postings[pos], pos, end))

    def search(
        self, query: np.ndarray, min_overlaps: np.ndarray, candidate_mask: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, overlap)`` for each candidate that meets its minimum query overlap.

        ``candidate_mask`` holds one flag per set. The caller may clear flags during iteration.
        """
        if (first_candidate := candidate_mask.find(1)) < 0:
            return
        list_ids = np.searchsorted(self._shingles, query)
        list_ids = list_ids[self._shingles.take(list_ids, mode="clip") == query]
        if len(list_ids) < (threshold := min_overlaps[first_candidate]):
            return
        lengths = self._starts[list_ids + 1] - self._starts[list_ids]
        list_ids = list_ids[np.argsort(-lengths)]
        n_long = min(
            int(threshold / (_PROBE_COST * math.log2(lengths.max()) + 1)), threshold - 1
        )
        long_list_bases = np.sort(list_ids[:n_long]) * len(self.sizes)
        for set_id, count in self._merge_skip(
            list_ids[n_long:], min_overlaps - n_long, candidate_mask
        ):
            probes = long_list_bases + set_id
            found = self._entries.take(
                np.searchsorted(self._entries, probes), mode="clip"
            )
            overlap = count + np.count_nonzero(found == probes)
            if overlap >= min_overlaps[set_id]:
                yield set_id, overlap
