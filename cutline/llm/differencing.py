"""Multiway number partitioning by the differencing method of Karmarkar and Karp (1982)."""

import heapq

import numpy as np


def pack_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item to a window, keeping loads balanced and within ``capacity``.

    Starts from a lower bound on the number of windows and adds more while any is over capacity.
    """
    min_windows = max(
        -(-int(sizes.sum()) // capacity), np.count_nonzero(2 * sizes > capacity)
    )
    n_windows, step = min_windows, 1
    while n_windows < len(sizes):
        window_ids = partition_by_differencing(sizes, n_windows)
        if _rebalance_windows(sizes, window_ids, capacity):
            return window_ids
        n_windows, step = n_windows + step, step + 1
    return np.arange(len(sizes))


def partition_by_differencing(sizes: np.ndarray, n_parts: int) -> np.ndarray:
    """Split ``sizes`` into ``n_parts`` with near-equal sums and return each item's part index.

    Each item starts as its own partial partition. The two with the largest spread are merged so
    that their imbalances offset: the smallest part of one is paired with the largest of the other.
    """
    # A partial partition lists its non-empty parts as (sum, members), in ascending order of sum.
    heap = [(-size, i, [(size, [i])]) for i, size in enumerate(sizes.tolist())]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tie_break, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(heap)
        n_merged = max(0, len(first) + len(second) - n_parts)
        pairs = zip(first[:n_merged], reversed(second[:n_merged]))
        merged = [(left[0] + right[0], left[1] + right[1]) for left, right in pairs]
        parts = sorted(second[n_merged:] + first[n_merged:] + merged)
        min_sum = parts[0][0] if len(parts) == n_parts else 0
        heapq.heappush(heap, (min_sum - parts[-1][0], tie_break, parts))
    part_ids = np.empty(len(sizes), np.int64)
    for part_id, (_, members) in enumerate(heap[0][2]):
        part_ids[members] = part_id
    return part_ids


def _rebalance_windows(
    sizes: np.ndarray, window_ids: np.ndarray, capacity: int
) -> bool:
    """Swap items in overloaded windows for smaller ones, in place. Return whether all then fit."""
    loads = np.bincount(window_ids, sizes).astype(np.int64)
    while loads[fullest := loads.argmax()] > capacity:
        members = np.flatnonzero(window_ids == fullest)
        deltas = sizes[members, None] - sizes
        # Pick the swap that most reduces the sum of squared loads. The sum strictly decreases,
        # which guarantees termination.
        gain = deltas * (loads[fullest] - loads[window_ids] - deltas)
        outgoing, incoming = divmod(int(gain.argmax()), len(sizes))
        if gain[outgoing, incoming] <= 0:
            return False
        loads[fullest] -= deltas[outgoing, incoming]
        loads[window_ids[incoming]] += deltas[outgoing, incoming]
        window_ids[members[outgoing]], window_ids[incoming] = (
            window_ids[incoming],
            fullest,
        )
    return True
