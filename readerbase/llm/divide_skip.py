"""T-occurrence search over inverted lists using DivideSkip (Li, Lu and Lu, 2008)."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from readerbase.llm.arrays import lengths_to_segment_ids, run_start_mask
from readerbase.llm.texts import mix_hashes

# The paper's coefficient for the cost trade-off between merging a list and probing it.
MU = 0.0085
# A list longer than this that also contains most of the sets is replaced by its complement.
LONG_LIST_THRESHOLD = 32

# Sorted set ids, and a weight: the number of elements that occur in exactly those sets.
WeightedList = tuple[list[int], int]


def build_inverted_lists(
    elements: np.ndarray, sizes: np.ndarray
) -> tuple[list[list[WeightedList]], np.ndarray]:
    """Return the inverted lists (longest first) and adjusted size of each concatenated set.

    In a cluster of near-duplicates, almost every list would contain almost every set, so the list
    of an element that occurs in most sets is complemented. This changes the set sizes but preserves
    the symmetric difference of any two sets, which is all the similarity check needs from the index.
    """
    order = np.argsort(elements, kind="stable")
    postings = lengths_to_segment_ids(sizes)[order]
    starts = np.flatnonzero(run_start_mask(elements[order]))
    ends = np.append(starts[1:], len(postings))
    signatures = np.add.reduceat(
        mix_hashes(mix_hashes(postings.astype(np.uint64) + 1)), starts
    )
    _, unique_indices, weights = np.unique(
        signatures, return_index=True, return_counts=True
    )

    lists, sizes = [], sizes.astype(np.int64)
    for start, end, weight in zip(
        starts[unique_indices], ends[unique_indices], weights.tolist()
    ):
        set_ids = postings[start:end]
        if len(set_ids) > max(LONG_LIST_THRESHOLD, len(sizes) // 2):
            sizes[set_ids] -= weight
            set_ids = np.delete(np.arange(len(sizes)), set_ids)
            sizes[set_ids] += weight
        if len(set_ids) > 1:
            lists.append((set_ids.tolist(), weight))

    lists_by_set = [[] for _ in sizes]
    for entry in sorted(lists, key=lambda entry: -len(entry[0])):
        for set_id in entry[0]:
            lists_by_set[set_id].append(entry)
    return lists_by_set, sizes


def divide_skip(
    lists: Sequence[WeightedList], threshold: int, within: range
) -> Iterator[tuple[int, int]]:
    """Yield ``(set_id, weight)`` for sets in ``within`` whose total weight reaches ``threshold``.

    ``lists`` must be sorted longest first, and ``threshold`` must be positive. The long lists alone
    cannot reach the threshold, so merging the short lists produces every candidate.
    """
    if not lists:
        return
    max_long_weight = min(
        threshold - 1, threshold / (MU * math.log2(len(lists[0][0])) + 1)
    )
    long_lists, short_lists, long_weight = [], [], 0
    for entry in lists:
        if long_weight + entry[1] <= max_long_weight:
            long_lists.append(entry)
            long_weight += entry[1]
        else:
            short_lists.append(entry)

    for candidate, short_weight in merge_skip(
        short_lists, threshold - long_weight, within
    ):
        upper_bound = short_weight + long_weight
        for set_ids, weight in reversed(long_lists):
            pos = bisect_left(set_ids, candidate)
            if pos == len(set_ids) or set_ids[pos] != candidate:
                upper_bound -= weight
                if upper_bound < threshold:
                    break
        else:
            yield candidate, upper_bound


def merge_skip(
    lists: Sequence[WeightedList], threshold: int, within: range
) -> Iterator[tuple[int, int]]:
    """Run a T-occurrence search as a heap merge, skipping sets that cannot reach ``threshold``."""

    def seek(list_index: int, target: int) -> tuple[int, int]:
        set_ids = lists[list_index][0]
        pos = bisect_left(set_ids, target)
        return set_ids[pos] if pos < len(set_ids) else within.stop, list_index

    heap = [seek(list_index, within.start) for list_index in range(len(lists))]
    heapify(heap)
    while heap and (candidate := heap[0][0]) < within.stop:
        popped, weight = [], 0
        while heap and (
            heap[0][0] == candidate or weight + lists[heap[0][1]][1] < threshold
        ):
            popped.append(heappop(heap)[1])
            weight += lists[popped[-1]][1]
        if weight >= threshold:
            yield candidate, weight
            target = candidate + 1
        elif heap:
            target = heap[0][0]
        else:
            return
        for list_index in popped:
            heappush(heap, seek(list_index, target))
