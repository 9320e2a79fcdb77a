"""T-occurrence search: the sets that share at least T members with a query.

An inverted list per member holds the sets that have it. The search merges
only a query's shorter lists with a heap, skipping sets that cannot reach the
count any more, and looks the sets found up in the longer lists by binary
search (DivideSkip).
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np

#: Weight of a binary search against a heap step, by which lists count as long.
PROBE_COST = 0.01
#: Short lists of more ids than this together are merged by one vectorised sort, not a heap.
HEAP_IDS = 1_000


def merge_skip(lists: list[list[int]], least: int) -> Iterator[tuple[int, int]]:
    """(id, number of lists with it) for ids on ``least`` of the sorted lists or more."""
    at = [0] * len(lists)
    heap = [(ids[0], k) for k, ids in enumerate(lists)]
    heapify(heap)
    while len(heap) >= least:
        top, taken = heap[0][0], []
        while heap and heap[0][0] == top:
            taken.append(heappop(heap)[1])
        if len(taken) >= least:
            yield top, len(taken)
            target = top + 1
        else:
            while heap and len(taken) < least - 1:
                taken.append(heappop(heap)[1])
            if not heap:
                return
            target = heap[0][0]
        for k in taken:
            at[k] = bisect_left(lists[k], target, at[k])
            if at[k] < len(lists[k]):
                heappush(heap, (lists[k][at[k]], k))


def divide_skip(lists: list[np.ndarray], least: int, wanted: Callable[[np.ndarray], np.ndarray] = lambda ids: ids >= 0
                ) -> tuple[np.ndarray, np.ndarray]:
    """Ids on at least ``least`` of the sorted lists, and the number of lists with each.

    ``wanted`` tells which of the ids found on the short lists to search the
    long lists for.
    """
    lists = sorted(lists, key=len, reverse=True)
    n_long = min(least - 1, int(least / (PROBE_COST * math.log2(len(lists[0]) + 1) + 1)))
    short = lists[n_long:]
    if sum(map(len, short)) <= HEAP_IDS:
        merged = merge_skip([ids.tolist() for ids in short], least - n_long)
        ids, counts = np.array(list(merged), np.int64).reshape(-1, 2).T
    else:
        ids, counts = np.unique(np.concatenate(short), return_counts=True)
        ids, counts = ids[counts >= least - n_long], counts[counts >= least - n_long]
    keep = wanted(ids)
    ids, counts = ids[keep], counts[keep]
    for left, long in zip(range(n_long, 0, -1), lists):
        reach = counts + left >= least
        if not reach.all():
            ids, counts = ids[reach], counts[reach]
        if not len(ids):
            break
        counts = counts + (long[np.minimum(np.searchsorted(long, ids), len(long) - 1)] == ids)
    reach = counts >= least
    return ids[reach], counts[reach]


def spanning_links(sets: list[np.ndarray], labels: list[int], percent: int, split: int | None = None
                   ) -> list[tuple[int, int]]:
    """Links that connect the sets as all links would, as pairs of positions.

    Two sets (of distinct members) are linked when the shared members are
    ``percent`` of all their members or more. ``labels`` are known components:
    sets of one label count as connected already. Each set is searched among
    those before it; sets that it is connected to meanwhile are passed over. With
    ``split``, the sets from there on are searched among those before it only.
    """
    first: dict[int, int] = {}
    parent = [first.setdefault(label, k) for k, label in enumerate(labels)]

    def root(k: int) -> int:
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    def unconnected(ids: np.ndarray, here: int) -> np.ndarray:
        return np.array([root(k) != here for k in ids.tolist()], bool)

    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    members = np.concatenate(sets)
    order = np.argsort(members, kind="stable")
    owners = np.repeat(np.arange(len(sets)), sizes)[order]  # the inverted lists, one after the other
    begins = np.flatnonzero(np.diff(members[order], prepend=~members[order[:1]]))
    place = np.empty(len(members), np.int64)
    place[order] = np.arange(len(members))
    begin = begins[np.searchsorted(begins, place, "right") - 1]

    if split is not None:
        early = np.concatenate([[0], np.cumsum(owners < split)])
        place = begin + early[place] - early[begin]

    links = []
    for k in range(split or 1, len(sets)):
        own = slice(ends[k] - sizes[k], ends[k])
        from_, to = begin[own], place[own]  # the part of each list before this set
        filled = np.flatnonzero(to > from_)
        least = max(1, -(-percent * int(sizes[k]) // 100))
        if len(filled) < least:
            continue
        lists = [owners[a:b] for a, b in zip(from_[filled], to[filled])]
        here = root(k)
        for other, shared in zip(*divide_skip(lists, least, lambda ids: unconnected(ids, here))):
            if 100 * shared >= percent * (sizes[k] + sizes[other] - shared) and root(other) != root(k):
                links.append((k, int(other)))
                parent[root(k)] = root(other)
    return links
