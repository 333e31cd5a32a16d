"""Suffix array construction for a single shard using prefix doubling."""

import numpy as np

from cutline.llm.arrays import count_remaining_in_row, run_starts


def sort_suffixes(
    symbols: np.ndarray, offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of all rows by their first ``depth`` symbols, which must be non-negative.

    Suffixes end at row boundaries. Returns the suffix array and the rank of each position;
    suffixes that are equal up to ``depth`` share a rank. As in Larsson and Sadakane (2007), each
    doubling step sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    suffix_lengths = count_remaining_in_row(offsets)
    keys, prefix_length = _pack_prefixes(symbols, suffix_lengths, depth)
    suffix_array = np.argsort(keys)
    slots = np.arange(size)
    tied = suffix_array
    keys = keys[suffix_array]
    ranks = np.empty(size, np.int64)
    while True:
        is_group_start = run_starts(keys)
        ranks[tied] = np.maximum.accumulate(slots * is_group_start)
        is_unresolved = ~(is_group_start & np.roll(is_group_start, -1)) & (
            suffix_lengths[tied] >= prefix_length
        )
        slots = slots[is_unresolved]
        tied = tied[is_unresolved]
        if prefix_length >= depth or not len(tied):
            return suffix_array, ranks
        step = min(prefix_length, depth - prefix_length)
        next_ranks = (ranks.take(tied + step, mode="clip") + 1) * (
            suffix_lengths[tied] > step
        )
        keys = ranks[tied] * (size + 1) + next_ranks
        key_order = np.argsort(keys, kind="stable")
        keys = keys[key_order]
        tied = tied[key_order]
        prefix_length = prefix_length + step
        suffix_array[slots] = tied


def _pack_prefixes(
    symbols: np.ndarray, suffix_lengths: np.ndarray, depth: int
) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading symbols into an int64; return the keys and symbols per key."""
    shifted = symbols.astype(np.int64) + 1
    bits_per_symbol = int(shifted.max(initial=1)).bit_length()
    prefix_length = max(1, min(63 // bits_per_symbol, depth))
    keys = shifted.copy()
    for offset in range(1, prefix_length):
        keys <<= bits_per_symbol
        keys[:-offset] |= shifted[offset:] * (suffix_lengths[:-offset] > offset)
    return keys, prefix_length
