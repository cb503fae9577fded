"""T-occurrence search over a small inverted index using DivideSkip (Li, Lu and Lu, 2008).

Finds the sets that appear in at least T of a query's posting lists. The longest lists, with a total weight below T,
are excluded from the merge. The short lists are merged with a heap, skipping entries that cannot qualify. Only
candidates that appear often enough in the short lists are looked up in the long lists, by binary search.
"""

from bisect import bisect_left
from collections.abc import Iterator
from heapq import heappop, heappush
from math import log2

import numpy as np

from tastemill.llm.arrays import offsets_to_segment_ids, splitmix64

# Cost of a binary search probe relative to a heap operation. Determines how many lists are treated as long.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Inverted index over sets stored as a flat ``elements`` array delimited by ``offsets``.

    Near duplicates share many elements with identical posting lists, so each distinct list is stored once and weighted.
    """

    def __init__(self, offsets: np.ndarray, elements: np.ndarray):
        self._sets = len(offsets) - 1
        segment_ids = offsets_to_segment_ids(offsets)
        unique_elements, element_ids = np.unique(elements, return_inverse=True)
        fingerprints = np.zeros(len(unique_elements), np.uint64)
        np.add.at(fingerprints, element_ids, splitmix64(segment_ids))
        _, element_to_list, self._weights = np.unique(
            fingerprints, return_inverse=True, return_counts=True
        )

        self._postings = np.unique(
            element_to_list[element_ids] * self._sets + segment_ids
        )
        list_ids, set_ids = np.divmod(self._postings, self._sets)
        self._members = set_ids.tolist()
        self._offsets = np.searchsorted(list_ids, np.arange(len(self._weights) + 1))
        self._lengths = np.diff(self._offsets)
        longest_first = np.lexsort((-self._lengths[list_ids], set_ids))
        self._lists_of = np.split(
            list_ids[longest_first],
            np.cumsum(np.bincount(set_ids, minlength=self._sets))[:-1],
        )

    def search(
        self, query_id: int, min_overlap: int, candidates: list[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, overlap)`` for the sorted ``candidates`` that overlap the query by >= ``min_overlap``."""
        list_ids = self._lists_of[query_id]
        max_long_weight = min(
            min_overlap / (_PROBE_COST * log2(self._lengths[list_ids[0]]) + 1),
            min_overlap - 1,
        )
        num_long = np.searchsorted(
            np.cumsum(self._weights[list_ids]), max_long_weight, side="right"
        )
        long_keys = list_ids[:num_long] * self._sets
        long_weights = self._weights[list_ids[:num_long]]
        for candidate, overlap in self._merge(
            list_ids[num_long:], min_overlap - int(long_weights.sum()), candidates
        ):
            keys = long_keys + candidate
            overlap += int(
                long_weights
                @ (
                    self._postings.take(self._postings.searchsorted(keys), mode="clip")
                    == keys
                )
            )
            if overlap >= min_overlap:
                yield candidate, overlap

    def _merge(
        self, list_ids: np.ndarray, min_weight: int, candidates: list[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, weight)`` for candidates whose posting lists have a total weight >= ``min_weight``."""
        # Each posting list cursor is (current set ID, position, end offset, weight).
        fields = (
            self._offsets[list_ids],
            self._offsets[list_ids + 1],
            self._weights[list_ids],
        )
        to_advance = [
            (0, *cursor) for cursor in zip(*(field.tolist() for field in fields))
        ]
        heap, candidate_idx = [], 0
        while candidate_idx < len(candidates):
            target_id = candidates[candidate_idx]
            for _, pos, end, weight in to_advance:
                if (pos := bisect_left(self._members, target_id, pos, end)) < end:
                    heappush(heap, (self._members[pos], pos, end, weight))
            to_advance = []
            total_weight = 0
            pivot_id = target_id
            while heap and (total_weight < min_weight or heap[0][0] <= pivot_id):
                to_advance.append(heappop(heap))
                total_weight = total_weight + to_advance[-1][3]
                pivot_id = max(pivot_id, to_advance[-1][0])
            if total_weight < min_weight:
                return
            if to_advance[0][0] == pivot_id == target_id:
                yield target_id, total_weight
                pivot_id += 1
            # Skip to the pivot, since no remaining set ID below it can reach the minimum weight.
            candidate_idx = bisect_left(candidates, pivot_id, candidate_idx)
